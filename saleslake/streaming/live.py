"""Streaming outputs that are updated on every micro-batch, without waiting for windows to close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.money import HIGH_VALUE_THRESHOLD
from saleslake.functions.times import utc_date
from saleslake.operators.bronze import timed_sales
from saleslake.operators.joins import lookup_join
from saleslake.session import cached, get_shuffle_partitions
from saleslake.sources.conditions import build_partition_predicate
from saleslake.sources.tables import Delivery, MutableTable, Table, create_empty_df
from saleslake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_foreach_batch,
)

ONE_TIME_BUYER_COLUMNS = [
    "client_id",
    "client_nom",
    "pays",
    "segment",
    "timestamp_event",
    "montant",
]


def find_price_violations(sales: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Return an alert for each sale whose unit price is outside its category's price band (batch or streaming)."""
    priced_df = sales.filter(F.isnotnull("montant") & (F.col("quantite") > 0))
    is_below = F.col("montant") < F.col("prix_min") * F.col("quantite")
    is_above = F.col("montant") > F.col("prix_max") * F.col("quantite")
    return (
        lookup_join(priced_df, price_bands, "categorie", "inner")
        .filter(is_below | is_above)
        .select(
            "vente_id",
            "client_id",
            "produit_id",
            "timestamp_event",
            "categorie",
            "quantite",
            "montant",
            (F.col("montant") / F.col("quantite")).alias("prix_unitaire"),
            F.when(is_below, F.col("prix_min"))
            .otherwise(F.col("prix_max"))
            .alias("prix_limite"),
            F.when(is_below, "below").otherwise("above").alias("violation"),
        )
    )


def start_category_revenue(
    sales: DataFrame,
    catalogue: Table,
    totals: MutableTable,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain sales and revenue per day and category in ``totals``, including arbitrarily late sales.

    The category is looked up in the catalogue, which is reloaded for each batch, and falls back to the sale's own.
    The output table is the only state.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        product_totals_df = _aggregate_category_totals(
            batch_df.select(
                utc_date("timestamp_event").alias("sale_date"),
                "produit_id",
                "categorie",
                F.lit(1).alias("nb_achats"),
                F.col("quantite").alias("total_quantite"),
                F.col("montant").alias("ca_total"),
                F.col("montant").alias("max_vente"),
            ),
            "produit_id",
        )
        catalogue_df = catalogue.read().select(
            F.col("id").alias("produit_id"), F.col("categorie").alias("listed")
        )
        joined_df = product_totals_df.join(catalogue_df, "produit_id", "left")
        return joined_df.withColumn(
            "categorie", F.coalesce("listed", "categorie")
        ).drop("produit_id", "listed")

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        totals.rewrite(
            None,
            lambda existing_df: _aggregate_category_totals(
                existing_df.unionByName(aggregate_batch(batch_df))
            ),
            delivery,
        )

    input_df = timed_sales(sales).select(
        "timestamp_event", "produit_id", "categorie", "quantite", "montant"
    )
    totals.ensure(
        aggregate_batch(create_empty_df(sales.sparkSession, input_df.schema)).schema
    )
    return start_foreach_batch(input_df, process_batch, checkpoint, trigger)


def _aggregate_category_totals(totals_df: DataFrame, *extra_keys: str) -> DataFrame:
    return totals_df.groupBy("sale_date", "categorie", *extra_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("nb_achats", "total_quantite", "ca_total")
        ),
        F.max("max_vente").alias("max_vente"),
    )


def start_one_time_buyers(
    sales: DataFrame,
    buyers: MutableTable,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    threshold: float = HIGH_VALUE_THRESHOLD,
    num_buckets: int = 32,
) -> StreamingQuery:
    """Maintain in ``buyers`` the clients whose only sale exceeds ``threshold``, deleting any who buy again.

    Per-client sale counts are kept in checkpointed state. The table is hash-partitioned by client into
    ``num_buckets`` buckets, a number that must not change across restarts. Each batch reads only the buckets of its
    own clients, and rewrites only those with inserts or deletes.
    """
    sale_details = F.struct(*ONE_TIME_BUYER_COLUMNS[1:])
    clients_df = (
        timed_sales(sales, "client_id")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("sales"),
            F.max(F.when(F.col("montant") > threshold, sale_details)).alias("sale"),
        )
        .select(
            "client_id",
            "sales",
            "sale.*",
            F.pmod(F.hash("client_id"), num_buckets).alias("bucket"),
        )
    )
    buyers.ensure(clients_df.drop("sales").schema, "bucket")

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        # Spark cannot cache a micro-batch that reports an output ordering; coalesce clears it without a shuffle.
        with cached(
            batch_df.coalesce(get_shuffle_partitions(batch_df.sparkSession))
        ) as changes_df:
            inserts_df = changes_df.filter(F.col("sales") == 1).drop("sales")
            deletes_df = (
                buyers.read()
                .filter(build_partition_predicate(changes_df, "bucket"))
                .join(changes_df, "client_id", "semi")
            )
            partition_predicate = build_partition_predicate(
                inserts_df.unionByName(deletes_df), "bucket"
            )
            buyers.rewrite(
                partition_predicate,
                lambda existing_df: existing_df.join(
                    changes_df, "client_id", "anti"
                ).unionByName(inserts_df),
                delivery,
            )

    # Clients with no high-value sale never qualify for the table, so they need no insert or delete.
    return start_foreach_batch(
        clients_df.filter(F.isnotnull("montant")),
        process_batch,
        checkpoint,
        trigger,
        "update",
    )
