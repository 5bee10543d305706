"""SCD Type 2 history of each client's country and segment, derived from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.text import lower_trim, has_text
from saleslake.functions.times import utc_date
from saleslake.operators.bronze import timed_sales
from saleslake.operators.ordering import split_hot_keys
from saleslake.session import materialize


def attribute_history(bronze: DataFrame) -> DataFrame:
    """Build consecutive validity periods for each client's lowercased country and segment.

    Timestamp ties resolve to the greatest (country, segment) pair. Reverting to an earlier pair starts a new period.
    For hot keys, periods are computed per day in separate tasks and then merged.
    """
    attrs = F.struct(
        lower_trim("pays").alias("pays"), lower_trim("segment").alias("segment")
    )
    regular_df, hot_df = (
        df.filter(has_text("pays") & has_text("segment")).select(
            "client_id", "timestamp_event", attrs.alias("pair")
        )
        for df in split_hot_keys(timed_sales(bronze, "client_id"), "client_id")
    )
    regular_periods = _build_validity_periods(
        regular_df.repartition("client_id"), ["client_id"]
    )
    daily_periods = _build_validity_periods(
        hot_df.withColumn("day", utc_date("timestamp_event")), ["client_id", "day"]
    )
    return regular_periods.unionByName(
        _merge_periods_across_days(materialize(daily_periods))
    ).select(
        "client_id",
        F.col("version_no").cast("int"),
        "pair.*",
        "valid_from",
        "valid_to",
        "nb_achats",
    )


def _build_validity_periods(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Build validity periods per ``keys`` group, numbered from 1. Each group's last period has a null ``valid_to``."""
    by_timestamp = sales.groupBy(
        *keys, F.col("timestamp_event").alias("valid_from")
    ).agg(F.max("pair").alias("pair"), F.count("*").alias("nb_achats"))
    window_spec = Window.partitionBy(keys).orderBy("valid_from")
    flagged = by_timestamp.withColumns(
        {
            "is_change": ~F.col("pair").eqNullSafe(F.lag("pair").over(window_spec)),
            "valid_to": F.lead("valid_from").over(window_spec),
        }
    )
    return _merge_by_version(
        flagged.withColumn("version_no", F.count_if("is_change").over(window_spec)),
        keys,
    )


def _merge_periods_across_days(daily_periods: DataFrame) -> DataFrame:
    """Renumber each client's daily periods sequentially and merge those that continue across day boundaries."""
    day_summaries = daily_periods.groupBy("client_id", "day").agg(
        F.count("*").alias("nb_periods"),
        F.min("valid_from").alias("start"),
        F.min_by("pair", "version_no").alias("first_pair"),
        F.max_by("pair", "version_no").alias("last_pair"),
    )
    client_window = Window.partitionBy("client_id").orderBy("day")
    is_continuation = F.col("first_pair").eqNullSafe(
        F.lag("last_pair").over(client_window)
    )
    version_offsets = day_summaries.withColumn(
        "nb_new", F.col("nb_periods") - is_continuation.cast("int")
    ).select(
        "client_id",
        "day",
        (F.sum("nb_new").over(client_window) - F.col("nb_periods")).alias("offset"),
        F.lead("start").over(client_window).alias("next_start"),
    )
    renumbered = daily_periods.join(version_offsets, ["client_id", "day"]).withColumns(
        {
            "version_no": F.col("version_no") + F.col("offset"),
            "valid_to": F.coalesce("valid_to", "next_start"),
        }
    )
    return _merge_by_version(renumbered, ["client_id"])


def _merge_by_version(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive ``periods`` with the same ``version_no`` into one row."""
    return periods.groupBy(*keys, "version_no", "pair").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("nb_achats").alias("nb_achats"),
    )
