"""Build SQL predicates from a DataFrame's values, for partition pruning and data skipping on large tables."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.times import HOUR, to_micros, period_index

# More ranges than this would take longer to plan and evaluate than they save.
MAX_RANGES = 32


def build_partition_predicate(df: DataFrame, column: str) -> str:
    """Build a predicate restricting a date or numeric partition ``column`` to its non-null values in ``df``."""
    partition_values = sorted(
        value
        for (value,) in df.select(F.col(column).cast("string"))
        .dropna()
        .distinct()
        .collect()
    )
    literals = [
        f"CAST('{value}' AS {df.schema[column].dataType.simpleString()})"
        for value in partition_values
    ]
    return f"{column} IN ({', '.join(literals)})" if partition_values else "false"


def build_time_range_predicate(
    df: DataFrame,
    timestamp_col: Column | str,
    column: str,
    margin: timedelta = timedelta(0),
) -> str:
    """Build a predicate restricting ``column`` to within ``margin`` of the hours of ``timestamp_col`` in ``df``.

    Ranges are merged across the shortest gaps to stay within ``MAX_RANGES``, so the predicate may match extra rows.
    """
    hours_df = (
        df.select(period_index(timestamp_col, HOUR).alias("hour")).dropna().distinct()
    )
    hours = sorted(hour for (hour,) in hours_df.collect())
    if not hours:
        return "false"
    gaps = sorted(
        (gap for gap in pairwise(hours) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [hours[0], hours[-1], *(hour for gap in gaps[: MAX_RANGES - 1] for hour in gap)]
    )
    range_predicates = (
        f"{column} >= timestamp_micros({to_micros(first_hour * HOUR - margin)})"
        f" AND {column} < timestamp_micros({to_micros((last_hour + 1) * HOUR + margin)})"
        for first_hour, last_hour in zip(bounds[::2], bounds[1::2])
    )
    return f"({' OR '.join(range_predicates)})"
