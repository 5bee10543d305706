"""Graph analytics on sales: client identity resolution by shared name, and product PageRank by purchase sequence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import sum_or_zero
from saleslake.functions.text import has_text, normalize_text
from saleslake.functions.times import HOUR, period_index
from saleslake.operators.bronze import timed_sales
from saleslake.operators.components import connected_components
from saleslake.operators.joins import fits_broadcast, lookup_join
from saleslake.operators.ordering import split_hot_keys, with_previous_row
from saleslake.session import cached, materialize, get_shuffle_partitions

# Number of PageRank iterations run as one Spark job between checkpoints.
STEPS_PER_CHECKPOINT = 4
# Below this many edges per task, scheduling overhead exceeds the processing time of an iteration.
EDGES_PER_TASK = 200_000


def identity_groups(bronze: DataFrame) -> DataFrame:
    """Group client ids that are transitively connected by a shared name and country.

    Return each id with its group's minimum id, size, sale count and total spend.
    """
    name_variants = materialize(
        bronze.filter(F.isnotnull("client_id"))
        .groupBy("client_id", "client_nom", "pays")
        .agg(F.count("*").alias("sales"), F.sum("montant").alias("spend"))
    )
    match_key = F.to_json(F.array(normalize_text("client_nom"), normalize_text("pays")))
    matchable = name_variants.filter(has_text("client_nom") & has_text("pays"))
    aliases = materialize(matchable.select("client_id", match_key.alias("name")))
    # Linking each id to the minimum id for its match key yields the same components as linking all pairs.
    id_bounds = aliases.groupBy("name").agg(
        F.min("client_id").alias("anchor"), F.max("client_id").alias("greatest")
    )
    shared_keys = id_bounds.filter(F.col("anchor") < F.col("greatest")).drop("greatest")
    components = connected_components(
        lookup_join(aliases, shared_keys, "name", "inner").select("client_id", "anchor")
    )

    client_totals = name_variants.groupBy("client_id").agg(
        F.sum("sales").alias("sales"), F.sum("spend").alias("spend")
    )
    labelled = materialize(
        client_totals.join(
            components.toDF("client_id", "label"), "client_id", "left"
        ).withColumn("label", F.coalesce("label", "client_id"))
    )
    groups = labelled.groupBy("label").agg(
        F.min("client_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("sales").alias("group_achats"),
        F.sum("spend").alias("group_depense"),
    )
    return lookup_join(labelled.select("client_id", "label"), groups, "label").drop(
        "label"
    )


def journey_rank(bronze: DataFrame) -> DataFrame:
    """Rank products by weighted PageRank on the graph of transitions between each client's consecutive purchases."""
    purchases = timed_sales(bronze, "client_id", "produit_id").select(
        "client_id", "timestamp_event", "produit_id"
    )
    order = ["timestamp_event", "produit_id"]
    regular_df, hot_df = split_hot_keys(purchases, "client_id")
    previous = F.lag(F.struct(order)).over(
        Window.partitionBy("client_id").orderBy(order)
    )
    transitions = regular_df.withColumn("previous", previous).unionByName(
        with_previous_row(
            hot_df.distinct(),
            keys=["client_id"],
            order=order,
            block=period_index("timestamp_event", HOUR),
        )
    )
    # A first or repeated purchase becomes a zero-weight self-loop, which keeps the product in the graph.
    source = F.coalesce("previous.produit_id", "produit_id")
    edges = transitions.groupBy(
        source.alias("source"), F.col("produit_id").alias("target")
    ).agg(F.count_if(source != F.col("produit_id")).alias("weight"))
    return page_rank(edges).withColumnRenamed("node", "produit_id")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and PageRank ``score`` per ``node`` of ``edges`` (source, target, weight).

    Scores sum to 1, and their L1 distance from the converged scores is at most approximately ``tolerance``.
    """
    edges = materialize(edges)
    in_edges = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("arriving")
    )
    out_edges = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("leaving")
    )
    nodes = materialize(
        in_edges.unionByName(out_edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            sum_or_zero("arriving").alias("weight_in"),
            sum_or_zero("leaving").alias("weight_out"),
        )
    )
    positive_edges = (
        edges.filter(F.col("weight") > 0)
        .withColumnRenamed("source", "node")
        .join(nodes, "node")
    )
    links = positive_edges.select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("chance"),
    )
    # Zero-probability self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0D AS chance", "weight_out = 0 AS is_dead_end"
    )
    transitions = links.unionByName(self_loops, allowMissingColumns=True)

    # With either join strategy, each iteration transfers only scores and never reshuffles the transitions.
    if fits_broadcast(nodes):
        transitions = transitions.repartition(
            edges.count() // EDGES_PER_TASK + 1, "target"
        )
        strategy = "broadcast"
    else:
        transitions = transitions.repartition(
            get_shuffle_partitions(edges.sparkSession), "node"
        )
        strategy = "merge"
    with cached(transitions):
        return nodes.join(
            _run_power_iteration(nodes, transitions, strategy, damping, tolerance),
            "node",
        )


def _run_power_iteration(
    nodes: DataFrame,
    transitions: DataFrame,
    join_strategy: str,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` by power iteration.

    The teleport term is updated only at checkpoints. This does not change the converged result, because any
    constant teleport term yields the same scores up to a scale factor.
    """
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("weight_out") == 0)
    ).first()
    scores = nodes.select("node", F.lit(1 / max(num_nodes, 1)).alias("score"))
    dangling_mass = num_dangling / max(num_nodes, 1)
    delta = 1.0
    while num_nodes and delta > tolerance:
        teleport = (1 - damping + damping * dangling_mass) / num_nodes
        iteration_aggs = [
            (teleport + F.sum(F.col("chance") * F.col("score"))).alias("score"),
            F.max(
                F.when(F.col("node") == F.col("target"), F.col("at_checkpoint"))
            ).alias("at_checkpoint"),
            F.max("is_dead_end").alias("is_dead_end"),
        ]
        scores = scores.withColumn("at_checkpoint", F.col("score"))
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = transitions.join(
                scores.drop("is_dead_end").hint(join_strategy), "node"
            )
            scores = contributions.groupBy(F.col("target").alias("node")).agg(
                *iteration_aggs
            )
        scores = materialize(scores)
        total, dangling_total, delta = scores.agg(
            F.sum("score"),
            sum_or_zero(F.when(F.col("is_dead_end"), F.col("score"))),
            F.sum(F.abs(F.col("score") - F.col("at_checkpoint"))),
        ).first()
        scores = scores.select("node", (F.col("score") / total).alias("score"))
        dangling_mass = dangling_total / total
    return scores
