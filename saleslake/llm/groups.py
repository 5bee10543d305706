"""Connected components of linked rows, each identified by its smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.components import component_labels
from saleslake.operators.joins import aggregate_for_skew_join
from saleslake.sources.scratch import Scratch


def build_distinct_nodes(
    df: DataFrame, id_column: str, content_columns: list[str], scratch: Scratch
) -> DataFrame:
    """Deduplicate on ``content_columns``, adding a ``node`` id, the minimum id (``first_id``) and a ``copies`` count.

    Duplicates are collapsed by map-side aggregation, so they add no cost downstream.
    """
    deduplicated = df.groupBy(content_columns).agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("copies")
    )
    return scratch.store(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )


def group_linked_nodes(
    nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the component ``label``, smallest id (``group_id``) and ``size`` for each ``node`` in ``links``.

    ``links`` must already be materialized.
    """
    labelled = scratch.store(
        component_labels(links, scratch).join(nodes.select("node", "first_id"), "node")
    )
    groups = aggregate_for_skew_join(
        labelled,
        "label",
        F.min("first_id").alias("group_id"),
        F.count("*").alias("size"),
    )
    return labelled.drop("first_id").join(groups, "label")
