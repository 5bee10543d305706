"""Silver table repair jobs: full rebuild, date-range backfill and upsert of late-arriving sales.

If a stream writes to the table, repairs are limited to windows that the stream has closed. Open windows are still in
the state store and would be duplicated when the stream emits them.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.functions.times import DAY, utc_midnight, sql_timestamp_literal
from saleslake.operators.silver import (
    DEFAULT_WINDOW_CONFIG,
    WindowRules,
    merge_windows,
    aggregate_silver,
)
from saleslake.schemas import (
    MERGEABLE_SILVER_SCHEMA,
    MERGEABLE_SILVER_PARTITION_COLUMN,
    SILVER_SCHEMA,
)
from saleslake.session import materialize
from saleslake.sources.conditions import build_partition_predicate
from saleslake.sources.tables import Delivery, MutableTable, TableError


def rebuild_silver(
    bronze_df: DataFrame,
    silver: MutableTable,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
    before: datetime | None = None,
) -> None:
    """Rebuild Silver from ``bronze_df``, including late sales, and create the table if needed.

    Windows starting at or after ``before`` are left to a stream started with that timestamp as its ``since``.
    An existing table keeps its schema and partitioning. Readers see the old rows until the rebuild commits.
    """
    predicate = f"window_start < {sql_timestamp_literal(before)}" if before else "true"
    if not silver.exists():
        silver.create_from(
            _build_sorted_windows(bronze_df, config, SILVER_SCHEMA, predicate)
        )
    elif silver.stream_watermark():
        _overwrite_windows(bronze_df, silver, predicate, config)
    else:
        silver.rewrite(
            None,
            lambda existing_df: _build_sorted_windows(
                bronze_df, config, existing_df.schema, predicate
            ),
        )


def backfill_silver(
    bronze_df: DataFrame,
    silver: MutableTable,
    first_day: date,
    last_day: date,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
) -> None:
    """Recompute only the windows starting between ``first_day`` and ``last_day``, inclusive."""
    start = utc_midnight(first_day)
    end = utc_midnight(last_day + DAY)
    predicate = f"window_start >= {sql_timestamp_literal(start)} AND window_start < {sql_timestamp_literal(end)}"
    if silver.partition_by == MERGEABLE_SILVER_PARTITION_COLUMN:
        predicate = f"{MERGEABLE_SILVER_PARTITION_COLUMN} BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    sales_df = bronze_df.filter(
        (F.col("timestamp_event") >= start)
        & (F.col("timestamp_event") < end + config.length)
    )
    _overwrite_windows(sales_df, silver, predicate, config)


def upsert_silver(
    sales_df: DataFrame,
    silver: MutableTable,
    delivery: Delivery,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
) -> None:
    """Upsert ``sales_df`` into a mergeable Silver table in a single commit, regardless of lateness.

    An already committed ``delivery`` is skipped. The whole batch is rejected if any sale falls in a window that the
    table's stream has not closed.
    """
    if silver.schema.names != MERGEABLE_SILVER_SCHEMA.names:
        raise TableError(
            f"{silver.path} is not a mergeable Silver table. Create it as one and rebuild it."
        )
    updates_df = materialize(
        aggregate_silver(sales_df, config, MERGEABLE_SILVER_SCHEMA)
    )
    if (watermark := silver.stream_watermark()) and not updates_df.filter(
        F.col("window_end") > watermark
    ).isEmpty():
        raise TableError(
            f"The stream of {silver.path} has not closed the windows after {watermark}. Ingest their sales."
        )
    predicate = build_partition_predicate(updates_df, MERGEABLE_SILVER_PARTITION_COLUMN)
    silver.rewrite(
        predicate,
        lambda existing_df: merge_windows(
            existing_df, updates_df, delivery.label, config
        ),
        delivery,
    )


def _overwrite_windows(
    sales_df: DataFrame, silver: MutableTable, predicate: str, config: WindowRules
) -> None:
    """Overwrite windows matching the SQL ``predicate`` in a single commit, skipping any still open in a stream."""
    if watermark := silver.stream_watermark():
        predicate = (
            f"({predicate}) AND window_end <= {sql_timestamp_literal(watermark)}"
        )
    silver.rewrite(
        predicate,
        lambda existing_df: _build_sorted_windows(
            sales_df, config, existing_df.schema, predicate
        ),
    )


def _build_sorted_windows(
    sales_df: DataFrame, config: WindowRules, schema: StructType, predicate: str
) -> DataFrame:
    """Build the windows matching ``predicate``, sorted by start time within each partition.

    Sorting lets report queries skip nearly all pages using Parquet statistics.
    """
    return (
        aggregate_silver(sales_df, config, schema)
        .filter(predicate)
        .sortWithinPartitions("window_start")
    )
