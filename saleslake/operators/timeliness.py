"""Bronze ingestion latency metrics and the impact of late data on the Silver stream.

Rows with the same ``date_ingestion`` form a batch.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import sum_or_zero
from saleslake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    collect_timestamp,
    to_micros,
    period_index,
    period_start,
    shift_timestamp,
    utc_date,
)
from saleslake.operators.bronze import timed_sales
from saleslake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    null_safe_join_condition,
)
from saleslake.operators.ordering import with_preceding_aggregates, with_previous_row
from saleslake.operators.silver import CLIENT_KEY, DEFAULT_WINDOW_CONFIG, WindowRules
from saleslake.session import materialize

_MICROS_PER_SECOND = 1_000_000


def ingestion_lag(
    bronze: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ingestion lag, in seconds, per ingestion hour.

    Two passes avoid sorting each hour's rows. The first builds a histogram of one-second buckets to locate each
    percentile; the second counts exact lag values within those buckets only.
    """
    lag_micros = F.unix_micros("date_ingestion") - F.unix_micros("timestamp_event")
    lags = timed_sales(bronze).select(
        period_start("date_ingestion", HOUR).alias("ingestion_hour"),
        F.floor(lag_micros / _MICROS_PER_SECOND).alias("second"),
        lag_micros.alias("lag"),
    )
    histogram = lags.groupBy("ingestion_hour", "second").agg(
        F.count("*").alias("count"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
        F.count_if(F.col("lag") > to_micros(10 * MINUTE)).alias("slow"),
        F.max("lag").alias("longest"),
    )
    hour_window = Window.partitionBy("ingestion_hour")
    target_ranks = {p: F.expr(f"({p} * nb_rows + 99) DIV 100") for p in percentiles}
    cumulative_histogram = histogram.select(
        "ingestion_hour",
        "second",
        F.sum("count").over(hour_window).alias("nb_rows"),
        F.sum("ahead").over(hour_window).alias("nb_ahead"),
        F.sum("slow").over(hour_window).alias("nb_over_10_min"),
        F.max("longest").over(hour_window).alias("longest"),
        (F.sum("count").over(hour_window.orderBy("second")) - F.col("count")).alias(
            "rows_below"
        ),
        F.sum("count").over(hour_window.orderBy("second")).alias("rows_through"),
    )
    first_rank = F.col("rows_below") + 1
    last_rank = F.col("rows_through")
    contains_target_rank = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: rank.between(first_rank, last_rank),
    )
    target_buckets = materialize(cumulative_histogram.filter(contains_target_rank))

    lag_counts = (
        lags.join(broadcast_if_small(target_buckets), ["ingestion_hour", "second"])
        .groupBy(*target_buckets.columns, "lag")
        .count()
    )
    bucket_window = Window.partitionBy("ingestion_hour", "second").orderBy("lag")
    ranked_lags = lag_counts.withColumn(
        "rank", F.col("rows_below") + F.sum("count").over(bucket_window)
    )
    lag_seconds = F.col("lag") / _MICROS_PER_SECOND
    return ranked_lags.groupBy(
        "ingestion_hour", "nb_rows", "nb_ahead", "nb_over_10_min"
    ).agg(
        *(
            F.min(F.when(F.col("rank") >= rank, lag_seconds)).alias(f"lag_p{p}")
            for p, rank in target_ranks.items()
        ),
        (F.max("longest") / _MICROS_PER_SECOND).alias("lag_max"),
    )


def ingestion_outages(
    bronze: DataFrame,
    gap_threshold: timedelta = 30 * MINUTE,
    lateness: timedelta = DEFAULT_WINDOW_CONFIG.lateness,
) -> DataFrame:
    """Find gaps between consecutive batches that exceed ``gap_threshold``, and the backlog in the batch after each."""
    # A gap above the threshold cannot fit in a bucket of that size, so only each bucket's first and last batch matter.
    buckets = bronze.groupBy(period_index("date_ingestion", gap_threshold)).agg(
        F.min("date_ingestion").alias("date_ingestion"),
        F.max("date_ingestion").alias("last_batch"),
    )
    buckets_with_previous = with_previous_row(
        buckets.select("date_ingestion", "last_batch"),
        order=["date_ingestion"],
        block=period_index("date_ingestion", DAY),
    ).withColumn("gap_start", F.col("previous.last_batch"))
    gap_micros = F.unix_micros("date_ingestion") - F.unix_micros("gap_start")
    gaps = materialize(
        buckets_with_previous.filter(gap_micros > to_micros(gap_threshold)).select(
            "date_ingestion", "gap_start"
        )
    )

    event_time = F.col("timestamp_event")
    is_backlog = (event_time > F.col("gap_start")) & (
        event_time <= shift_timestamp("date_ingestion", -lateness)
    )
    gap_columns = [
        "gap_start",
        F.col("date_ingestion").alias("gap_end"),
        (gap_micros / _MICROS_PER_SECOND).alias("gap_seconds"),
    ]
    return (
        lookup_join(bronze, gaps, "date_ingestion", "inner")
        .groupBy(gap_columns)
        .agg(
            F.count("*").alias("nb_rows_after"),
            F.count_if(is_backlog).alias("nb_backlog"),
            sum_or_zero(F.when(is_backlog, F.col("montant"))).alias("montant_backlog"),
        )
    )


def aggregate_late_sales_by_day(
    bronze: DataFrame, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Aggregate, per ingestion day, the sales and revenue that a Silver stream reading batch by batch drops as late."""
    is_dropped = _is_dropped_by_watermark("high_water", config)
    return (
        _with_prior_batch_max(bronze, high_water=F.col("timestamp_event"))
        .groupBy(utc_date("date_ingestion").alias("ingestion_date"))
        .agg(
            F.count_distinct("date_ingestion").alias("nb_batches"),
            F.count("*").alias("nb_rows"),
            F.count_if(F.isnull("timestamp_event")).alias("nb_no_event_time"),
            F.count_if(is_dropped).alias("nb_dropped"),
            sum_or_zero(F.when(is_dropped, F.col("montant"))).alias("montant_dropped"),
            shift_timestamp(
                F.max(F.greatest("high_water", "timestamp_event")), -config.lateness
            ).alias("watermark_after"),
        )
    )


def compute_lateness_tradeoff(
    bronze: DataFrame,
    lateness_minutes: Sequence[int] = (0, 1, 10, 60, 360, 1440),
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Measure the Silver stream's data loss against a full rebuild for each watermark delay, in a single pass."""

    def is_dropped(minutes: int) -> Column:
        return _is_dropped_by_watermark(
            "high_water", replace(config, lateness=minutes * MINUTE)
        )

    window_totals = (
        _with_prior_batch_max(timed_sales(bronze), high_water=F.col("timestamp_event"))
        .groupBy(period_index("timestamp_event", config.length), *CLIENT_KEY)
        .agg(
            F.count("*").alias("sales"),
            *(
                F.count_if(is_dropped(minutes)).alias(f"dropped_{minutes}")
                for minutes in lateness_minutes
            ),
            *(
                F.sum(F.when(is_dropped(minutes), F.col("montant"))).alias(
                    f"amount_{minutes}"
                )
                for minutes in lateness_minutes
            ),
        )
    )

    def build_loss_metrics(minutes: int) -> Column:
        sale_count = F.col("sales")
        dropped_count = F.col(f"dropped_{minutes}")
        loses_loyalty_flag = (sale_count >= config.loyal_from) & (
            sale_count - dropped_count
        ).between(1, config.loyal_from - 1)
        return F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            sum_or_zero(dropped_count).alias("nb_dropped"),
            sum_or_zero(f"amount_{minutes}").alias("montant_dropped"),
            F.count_if(dropped_count == sale_count).alias("windows_lost"),
            F.count_if(dropped_count.between(1, sale_count - 1)).alias(
                "windows_understated"
            ),
            F.count_if(loses_loyalty_flag).alias("loyalty_flags_lost"),
        )

    return window_totals.agg(
        F.array(*map(build_loss_metrics, lateness_minutes)).alias("outcomes")
    ).select(F.inline("outcomes"))


def compute_clock_skew_losses(
    bronze: DataFrame, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Report future-dated sales and the data loss they cause in the Silver stream, per ingestion day.

    An event time later than the ingestion time advances the watermark and closes windows early for all clients.
    ``nb_closed_out`` counts the dropped sales that would have been kept had the watermark ignored such event times.
    """
    lead_micros = F.unix_micros("timestamp_event") - F.unix_micros("date_ingestion")
    sales_with_high_water = _with_prior_batch_max(
        timed_sales(bronze),
        high_water=F.col("timestamp_event"),
        credible_high_water=F.when(lead_micros <= 0, F.col("timestamp_event")),
    )
    is_dropped = _is_dropped_by_watermark("high_water", config)
    is_dropped_by_skew = is_dropped & ~_is_dropped_by_watermark(
        "credible_high_water", config
    )
    return sales_with_high_water.groupBy(
        utc_date("date_ingestion").alias("ingestion_date")
    ).agg(
        F.count_if(lead_micros > 0).alias("nb_ahead"),
        (F.max(F.when(lead_micros > 0, lead_micros)) / _MICROS_PER_SECOND).alias(
            "max_lead_seconds"
        ),
        F.count_if(is_dropped).alias("nb_dropped"),
        F.count_if(is_dropped_by_skew).alias("nb_closed_out"),
        sum_or_zero(F.when(is_dropped_by_skew, F.col("montant"))).alias(
            "montant_closed_out"
        ),
    )


def compute_window_closing_delay(
    bronze: DataFrame, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Measure dashboard lag per event hour: the delay between a window ending and the stream emitting it.

    A window is emitted only when a later sale advances the watermark, so overnight and during outages the delay far
    exceeds the allowed lateness. ``nb_periods`` counts the hour's windows with sales, and ``nb_open`` those still open.
    """
    periods = materialize(
        timed_sales(bronze)
        .groupBy(
            period_index("timestamp_event", config.length).alias("period"),
            period_index(
                shift_timestamp("timestamp_event", -config.lateness), config.length
            ).alias("closes_all_before"),
        )
        .agg(F.min(F.unix_micros("date_ingestion")).alias("arrival"))
    )
    sale_periods = periods.select("period", F.lit(True).alias("has_sales"))
    watermark_periods = periods.select(
        F.col("closes_all_before").alias("period"), "arrival"
    )
    timeline = (
        sale_periods.unionByName(watermark_periods, allowMissingColumns=True)
        .groupBy("period")
        .agg(F.max("has_sales").alias("has_sales"), F.min("arrival").alias("arrival"))
        .withColumn(
            "start", F.timestamp_micros(F.col("period") * to_micros(config.length))
        )
    )
    # In descending order, the running max of the negated arrival gives the earliest arrival among all later periods.
    with_close_times = with_preceding_aggregates(
        timeline,
        order=[F.desc("period")],
        block=-period_index("start", DAY),
        maxima={"negated": -F.col("arrival")},
    )
    delay_seconds = (
        -F.col("negated") - F.unix_micros("start") - to_micros(config.length)
    ) / _MICROS_PER_SECOND
    return (
        with_close_times.filter("has_sales")
        .groupBy(period_start("start", HOUR).alias("heure"))
        .agg(
            F.count("*").alias("nb_periods"),
            F.count_if(delay_seconds.isNull()).alias("nb_open"),
            F.avg(delay_seconds).alias("mean_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def trace_message_lineage(
    bronze: DataFrame, silver: DataFrame, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return each message's processing status (``fate``) and the ``silver`` row that includes it, if any.

    The status is "no_event_time", "late" (dropped by the watermark), "open" (window not yet closed), "counted", or
    "missing" (expected in ``silver`` but not found). Assumes tumbling windows and a stream that read Bronze batch by
    batch. ``bronze`` must include the message partition and offset columns.
    """
    max_event_time = F.lit(collect_timestamp(bronze, F.max("timestamp_event"))).cast(
        "timestamp"
    )
    status = (
        F.when(F.isnull("timestamp_event"), "no_event_time")
        .when(_is_dropped_by_watermark("high_water", config), "late")
        .when(~_is_dropped_by_watermark("latest", config), "open")
    )
    messages = _with_prior_batch_max(
        bronze, high_water=F.col("timestamp_event")
    ).withColumn("latest", max_event_time)
    classified = messages.withColumns(
        {"fate": status, "window_start": period_start("timestamp_event", config.length)}
    )
    message_key = ["msg_partition", "msg_offset"]
    silver_columns = [*CLIENT_KEY, "nb_achats", "total_depense"]

    join_condition = null_safe_join_condition(
        "due", "silver", ["window_start", *CLIENT_KEY]
    )
    joined = (
        classified.filter(F.isnull("fate"))
        .alias("due")
        .join(silver.alias("silver"), join_condition, "left")
    )
    match_status = (
        F.when(F.isnull("nb_achats"), "missing").otherwise("counted").alias("fate")
    )
    expected_messages = joined.select(
        *message_key,
        match_status,
        "due.window_start",
        *(f"silver.{name}" for name in silver_columns),
    )
    excluded_messages = classified.filter(F.isnotnull("fate")).select(
        *message_key, "fate", "window_start"
    )
    return expected_messages.unionByName(excluded_messages, allowMissingColumns=True)


def _with_prior_batch_max(bronze: DataFrame, **exprs: Column) -> DataFrame:
    """Add a column for each named expression in ``exprs``, holding its maximum over all strictly earlier batches."""
    batch_maxima = bronze.groupBy("date_ingestion").agg(
        *(F.max(exprs[name]).alias(f"own_{name}") for name in exprs)
    )
    prior_maxima = with_preceding_aggregates(
        materialize(batch_maxima),
        order=["date_ingestion"],
        block=period_index("date_ingestion", HOUR),
        maxima={name: F.col(f"own_{name}") for name in exprs},
    )
    return lookup_join(
        bronze,
        materialize(prior_maxima.select("date_ingestion", *exprs)),
        "date_ingestion",
    )


def _is_dropped_by_watermark(max_event_time_col: str, config: WindowRules) -> Column:
    """Return whether the watermark derived from ``max_event_time_col`` has closed the row's window."""
    window_end = (period_index("timestamp_event", config.length) + 1) * to_micros(
        config.length
    )
    return F.coalesce(
        window_end <= F.unix_micros(max_event_time_col) - to_micros(config.lateness),
        F.lit(False),
    )
