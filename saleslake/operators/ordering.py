"""Running aggregates and lag over window partitions too large for one task.

A standard window sorts each partition in a single task, which fails for a client with a third of all sales or for a
global ranking of clients. Here each partition is split into contiguous blocks that are sorted independently. Only
one summary row per block is sorted across the partition, to carry values forward from the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.joins import lookup_join
from saleslake.session import materialize

HOT_KEY_ROWS_SETTING = "spark.saleslake.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is rare enough for a standard window and hot-key rows that need blocks.

    Rows are counted per key first, so only the few hot keys incur the overhead of blocks. Keys must not be null.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    counts = df.groupBy(key).agg(F.count("*").alias("_busy_rows"))
    hot_keys = materialize(counts.filter(F.col("_busy_rows") > threshold))
    if hot_keys.isEmpty():
        return df, df.limit(0)
    flagged = lookup_join(df, hot_keys, key)
    is_hot = F.isnotnull("_busy_rows")
    return flagged.filter(~is_hot).select(df.columns), flagged.filter(is_hot).select(
        df.columns
    )


def with_previous_row(
    df: DataFrame,
    *,
    order: Sequence[Column | str],
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row in the window partition, or null for the first row.

    Rows are partitioned by ``keys``, and ``order`` must have no ties within a partition. ``block`` must be
    non-decreasing in that order; the hour of a timestamp is a typical choice.
    """
    current_row = F.struct(*(name for name in df.columns if name not in keys))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = df.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(current_row).over(block_window),
            "_last_in_block": F.last(current_row).over(full_block_window),
        }
    )
    previous_block_last_row = F.lag("_last_in_block").over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    block_first_rows = lagged.filter(F.isnull("previous")).withColumn(
        "previous", previous_block_last_row
    )
    return (
        lagged.filter(F.isnotnull("previous"))
        .unionByName(block_first_rows)
        .select(*df.columns, "previous")
    )


def with_preceding_aggregates(
    df: DataFrame,
    *,
    order: Sequence[Column | str],
    block: Column,
    keys: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running sums and maxima over each window partition, excluding the current row.

    Partitions and blocks are as in ``with_previous_row``, but keys must not be null. The first row of a partition
    gets sums of 0 and null maxima.
    """
    aggs = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    with_block = df.withColumn("_block", block)
    block_key = [*keys, "_block"]

    preceding_rows = (
        Window.partitionBy(block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = with_block.withColumns(
        {name: agg(value).over(preceding_rows) for name, (agg, value) in aggs.items()}
    )

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggs = with_block.groupBy(block_key).agg(
        *(agg(value).alias(name) for name, (agg, value) in aggs.items())
    )
    prefix_aggs = block_aggs.select(
        *block_key,
        *(
            agg(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name, (agg, _) in aggs.items()
        ),
    )

    combined = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")
        for name in sums or {}
    }
    combined |= {name: F.greatest(name, f"_carried_{name}") for name in maxima or {}}
    return (
        local_aggs.join(prefix_aggs, block_key)
        .withColumns(combined)
        .select(*df.columns, *aggs)
    )


def with_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``block``, for sort orders that have no natural block.

    Range boundaries are sampled, so the result is materialized: all downstream reads must see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def top_n_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order`` with a leading ``row_no`` rank. Each task emits only its local top n."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), *df.columns
    )
