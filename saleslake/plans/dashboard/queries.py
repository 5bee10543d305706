"""Dashboard reports, computed directly from Bronze or refreshed from a stored Silver table."""

from datetime import datetime
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.times import DAY, EPOCH, SECOND, collect_timestamp, utc_date
from saleslake.jobs.dashboard import refresh_dashboard, refresh_from_gold
from saleslake.jobs.silver import rebuild_silver
from saleslake.operators import reports
from saleslake.operators.bronze import get_latest_ingestion_time
from saleslake.operators.silver import aggregate_silver, to_single_sale_windows
from saleslake.plans.workspace import Workspace
from saleslake.session import materialize
from saleslake.sources.dataset import SalesDataset
from saleslake.streaming.chain import StreamingPipeline
from saleslake.streaming.gold import start_gold
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, process_all_available, run

REPLAY_PARTS = 3


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (country, segment) pairs by revenue."""
    return reports.top_revenue(
        to_single_sale_windows(SalesDataset(spark, data_dir).bronze())
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and sales per minute over the 24 hours before the latest ingestion."""
    return reports.revenue_trend(
        *_filter_last_day(SalesDataset(spark, data_dir).bronze())
    )


def revenue_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and sales per clock hour over the 24 hours before the latest ingestion."""
    return reports.revenue_trend_hourly(
        *_filter_last_day(SalesDataset(spark, data_dir).bronze())
    )


def _filter_last_day(bronze: DataFrame) -> tuple[DataFrame, datetime]:
    """Return the last day's single-sale windows and the latest ingestion time. Filter pushdown skips older files."""
    as_of = get_latest_ingestion_time(bronze)
    return (
        to_single_sale_windows(bronze.filter(F.col("timestamp_event") >= as_of - DAY)),
        as_of,
    )


def loyalty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of client windows with at least two purchases, per segment."""
    return reports.loyalty_rate(
        aggregate_silver(SalesDataset(spark, data_dir).bronze())
    )


def one_time_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest purchases above 500 by clients who bought exactly once."""
    return reports.one_time_high_value(
        to_single_sale_windows(SalesDataset(spark, data_dir).bronze())
    )


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's window count, sale count, total revenue and average basket amount."""
    return reports.global_stats(
        aggregate_silver(SalesDataset(spark, data_dir).bronze())
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and return the union of all five reports, computed from a single snapshot."""
    bronze = SalesDataset(spark, data_dir).bronze()
    silver = Workspace(spark).table("silver")
    rebuild_silver(bronze, silver)
    return reports.union_reports(
        refresh_dashboard(silver, get_latest_ingestion_time(bronze))
    )


def dashboard_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into Gold running totals and return the union of all five reports without rereading Silver."""
    bronze = SalesDataset(spark, data_dir).bronze()
    workspace = Workspace(spark)
    silver = workspace.table("silver")
    gold = workspace.table("gold")
    rebuild_silver(bronze, silver)
    run(start_gold(silver, gold, workspace.checkpoint, AVAILABLE_NOW_TRIGGER))
    return reports.union_reports(
        refresh_from_gold(gold, get_latest_ingestion_time(bronze))
    )


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the topic through Bronze to Silver, and aggregate Silver per country and segment."""
    workspace = Workspace(spark)
    pipeline = StreamingPipeline(
        SalesDataset(spark, data_dir).topic(),
        workspace.table("bronze"),
        workspace.table("silver"),
        workspace.checkpoint,
    )
    pipeline.catch_up()
    return reports.segment_totals(pipeline.silver.read())


def chain_from_topic_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the pipeline on existing Bronze data from the latest offsets, then stop, restart and aggregate Silver.

    Messages older than six days are published before the first start, so they are skipped. The next three days of
    messages are published while the pipeline is running, and the rest while it is stopped.
    """
    dataset = SalesDataset(spark, data_dir)
    workspace = Workspace(spark)
    messages = dataset.topic().read()
    message_time = F.col("msg_time")
    max_time = collect_timestamp(messages, F.max(message_time)) or EPOCH
    start_time = max_time - 6 * DAY
    stop_time = max_time - 3 * DAY
    pipeline = StreamingPipeline(
        workspace.topic(),
        workspace.bronze(dataset.bronze()),
        workspace.table("silver"),
        workspace.checkpoint,
        from_end=True,
    )

    pipeline.topic.publish(messages.filter(message_time <= start_time))
    with pipeline.running() as streams:
        process_all_available(*streams)
        pipeline.topic.publish(
            messages.filter((message_time > start_time) & (message_time <= stop_time))
        )
        process_all_available(*streams)
    pipeline.topic.publish(messages.filter(message_time > stop_time))
    # The second restart has no new messages to process, so it must be a no-op.
    for _ in range(2):
        pipeline.catch_up()
    return reports.segment_totals(
        pipeline.silver.read(), utc_date("window_start").alias("sale_date")
    )


def dashboard_during_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard repeatedly while both streams write, and return the union of all refreshes.

    The topic is replayed in three parts. Each refresh starts before the next part is published and finishes after both
    streams commit it; ``nb_committed_meanwhile`` counts the windows committed in between. The refresh excludes them
    because it reads a snapshot of the files the sink had committed when it started. A final refresh includes them all.
    """
    messages = SalesDataset(spark, data_dir).topic().read()
    workspace = Workspace(spark)
    pipeline = StreamingPipeline(
        workspace.topic(),
        workspace.table("bronze"),
        workspace.table("silver"),
        workspace.checkpoint,
    )
    message_time = F.col("msg_time")
    min_time, max_time = (
        collect_timestamp(messages, agg_func(message_time)) or EPOCH
        for agg_func in (F.min, F.max)
    )
    boundaries = [
        min_time + (max_time + SECOND - min_time) * part // REPLAY_PARTS
        for part in range(REPLAY_PARTS + 1)
    ]

    refreshes, silver_counts = [], [0]
    with pipeline.running() as streams:
        for refresh_no, (as_of, next_boundary) in enumerate(
            zip_longest(boundaries, boundaries[1:]), 1
        ):
            pending_refresh = reports.union_reports(
                refresh_dashboard(pipeline.silver, as_of)
            )
            if next_boundary:
                pipeline.topic.publish(
                    messages.filter(
                        (message_time >= as_of) & (message_time < next_boundary)
                    )
                )
                process_all_available(*streams)
            silver_counts.append(pipeline.silver.read().count())
            new_window_count = (
                F.lit(silver_counts[-1] - silver_counts[-2])
                .cast("bigint")
                .alias("nb_committed_meanwhile")
            )
            refreshes.append(
                materialize(
                    pending_refresh.select(
                        F.lit(refresh_no).alias("refresh_no"), new_window_count, "*"
                    )
                )
            )
    return reduce(DataFrame.unionByName, refreshes)
