"""Join helpers that broadcast tables based on their measured size and otherwise salt hot keys to handle skew."""

import logging
from contextlib import AbstractContextManager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from saleslake.session import forced_settings, get_shuffle_partitions

logger = logging.getLogger(__name__)

BROADCAST_LIMIT_SETTING = "spark.saleslake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Keys found in at least this fraction of rows are salted, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.002


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, which must have a flat schema, is small enough in memory to broadcast.

    The size is computed from the rows, because compressed file size is a poor estimate for long, repetitive strings.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    fixed_bytes = F.lit(16 + 12 * len(df.columns)).cast("bigint")
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if ``df`` fits the broadcast limit, or a sort-merge join hint otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark only auto-broadcasts tables that AQE shuffle statistics show to be small.

    Static estimates use compressed file sizes, assume 20 bytes per string and ignore the rows added by an explode.
    With them, Spark may collect fifty times the session's broadcast threshold on the driver.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(aqe_key, None) or spark.conf.get(static_key)
    return forced_settings(spark, {static_key: "-1", aqe_key: threshold})


def disable_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that disables automatic broadcast joins, for jobs in which all tables grow with the input.

    The session's threshold only bounds the row data of a single table. It bounds neither the resulting hash table,
    which is several times larger, nor how many of those a job with many joins holds until garbage collection.
    """
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return forced_settings(spark, dict.fromkeys(threshold_keys, "-1"))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Enrich ``facts`` with the columns of ``lookup``, joined on ``key``; ``how`` is "left" or "inner".

    A lookup table too large to broadcast falls back to a salted shuffle join. Facts with hot or null keys are spread
    across all tasks, and the matching lookup row is replicated for each salt. Hot keys cannot be detected up front
    in a stream, so all of its keys are salted, using fewer salt values.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    logger.info(
        "The table looked up by %s is too large to broadcast, so it is joined by shuffle.",
        key,
    )
    num_salts = get_shuffle_partitions(facts.sparkSession)
    if facts.isStreaming:
        is_hot = F.lit(True)
        num_salts = min(num_salts, 16)
    else:
        hot_keys = [
            value
            for value in facts.stat.freqItems([key], HOT_KEY_FRACTION).first()[0]
            if value is not None
        ]
        is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salted_lookup = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_facts.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregate by the numeric ``key`` in a way that lets Spark apply skew join optimization to a later join.

    Spark cannot split skewed partitions when a join reuses an aggregation's shuffle. Deriving the key from an
    aggregate hides the existing partitioning from the optimizer, at the cost of an extra shuffle of one row per key.
    """
    return (
        df.groupBy(F.col(key).alias("_group"))
        .agg(F.min(key).alias(key), *aggs)
        .drop("_group")
    )


def null_safe_join_condition(left: str, right: str, columns: list[str]) -> Column:
    """Build a null-safe equality condition on ``columns`` between the DataFrames aliased ``left`` and ``right``."""
    return reduce(
        and_,
        (
            F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
            for name in columns
        ),
    )


def with_group_totals(df: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    """Add group aggregates to each row, using a join because a window would move each group into a single task."""
    group_totals = df.groupBy(keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    joined = df.alias("rows").join(
        group_totals.alias("groups"), null_safe_join_condition("rows", "groups", keys)
    )
    return joined.select("rows.*", *(f"groups.{name}" for name in aggs))
