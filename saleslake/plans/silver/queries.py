"""Queries that build Silver as a stream or in batch, and that repair it afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.times import DAY, EPOCH, HOUR, collect_timestamp, utc_midnight
from saleslake.jobs.setup import create_silver
from saleslake.jobs.silver import backfill_silver, rebuild_silver, upsert_silver
from saleslake.operators.bronze import build_bronze_rows, get_latest_ingestion_time
from saleslake.operators.joins import null_safe_join_condition
from saleslake.operators.silver import (
    WINDOW_KEY,
    WindowRules,
    reconcile_silver,
    aggregate_silver,
    compute_window_changes,
    with_merge_action,
)
from saleslake.plans.workspace import Workspace
from saleslake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from saleslake.sources.dataset import SalesDataset
from saleslake.sources.tables import Delivery
from saleslake.streaming.progress import recording_progress, read_stream_metrics
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run
from saleslake.streaming.windows import deduplicated_windows, start_silver

# How long the Silver stream stays stopped in the restart simulation.
DOWNTIME = 180 * HOUR
# Delay between stopping the stream and repairing Silver in the repair simulation.
TIME_TO_REPAIR = 24 * HOUR


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into finalized one-minute windows per client, with a ten-minute watermark delay."""
    workspace = Workspace(spark)
    silver = workspace.table("silver")
    create_silver(silver)
    run(
        start_silver(
            SalesDataset(spark, data_dir).bronze_table(),
            silver,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return silver.read()


def silver_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of the Silver stream: the last 180 hours of Bronze arrive while it is stopped.

    Windows that were open when the stream stopped are completed; late sales for closed windows are dropped.
    """
    return _run_stream_with_restart(
        Workspace(spark), SalesDataset(spark, data_dir).bronze()
    )


def silver_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restart simulation's recorded metrics per batch: input rows, watermark, windows updated or closed."""
    workspace = Workspace(spark)
    with recording_progress(spark, workspace.checkpoint):
        _run_stream_with_restart(workspace, SalesDataset(spark, data_dir).bronze())
    return read_stream_metrics(spark, workspace.checkpoint)


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver with Bronze after the restart simulation, to find the days to backfill."""
    history_df = SalesDataset(spark, data_dir).bronze()
    return reconcile_silver(
        history_df, _run_stream_with_restart(Workspace(spark), history_df)
    )


def _run_stream_with_restart(workspace: Workspace, history_df: DataFrame) -> DataFrame:
    """Stream ``history_df`` into Silver in two runs, and return Silver."""
    bronze = workspace.table("bronze")
    silver = workspace.table("silver")
    bronze.create(BRONZE_SCHEMA)
    create_silver(silver)
    in_first_run = (
        F.col("date_ingestion") <= get_latest_ingestion_time(history_df) - DOWNTIME
    )
    for run_filter in (in_first_run, ~in_first_run):
        bronze.append(history_df.filter(run_filter))
        run(start_silver(bronze, silver, workspace.checkpoint, AVAILABLE_NOW_TRIGGER))
    # This extra restart has no new input, so it must not add any rows.
    run(start_silver(bronze, silver, workspace.checkpoint, AVAILABLE_NOW_TRIGGER))
    return silver.read()


def silver_repair_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the Silver stream, rebuild its closed windows a day later, resume it, and label each window's origin."""
    history_df = SalesDataset(spark, data_dir).bronze()
    workspace = Workspace(spark)
    bronze = workspace.table("bronze")
    silver = workspace.table("silver")
    ingestion_time = F.col("date_ingestion")
    stop_time = get_latest_ingestion_time(history_df) - DOWNTIME
    bronze.create_from(history_df.filter(ingestion_time <= stop_time))
    create_silver(silver)
    run(start_silver(bronze, silver, workspace.checkpoint, AVAILABLE_NOW_TRIGGER))
    first_run_df = silver.read().alias("first")
    first_run_watermark = silver.stream_watermark()

    bronze.append(
        history_df.filter(
            (ingestion_time > stop_time)
            & (ingestion_time <= stop_time + TIME_TO_REPAIR)
        )
    )
    rebuild_silver(bronze.read(), silver)
    bronze.append(history_df.filter(ingestion_time > stop_time + TIME_TO_REPAIR))
    run(start_silver(bronze, silver, workspace.checkpoint, AVAILABLE_NOW_TRIGGER))

    origin = (
        F.when(F.col("final.window_end") > first_run_watermark, "run_two")
        .when(F.isnull("first.nb_achats"), "inserted")
        .when(F.col("final.nb_achats") > F.col("first.nb_achats"), "updated")
        .otherwise("run_one")
    )
    joined_df = (
        silver.read()
        .alias("final")
        .join(
            first_run_df, null_safe_join_condition("final", "first", WINDOW_KEY), "left"
        )
    )
    return joined_df.select("final.*", origin.alias("origin"))


def silver_backlog_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver's closed windows in batch and stream only the last day, which is cheaper than streaming it all."""
    bronze = SalesDataset(spark, data_dir).bronze_table()
    workspace = Workspace(spark)
    silver = workspace.table("silver")
    cutover_time = (
        collect_timestamp(bronze.read(), F.max("timestamp_event")) or EPOCH
    ) - DAY
    rebuild_silver(bronze.read(), silver, before=cutover_time)
    run(
        start_silver(
            bronze,
            silver,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
            since=cutover_time,
        )
    )
    return silver.read()


def deduplicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Silver windows, deduplicating re-sent sales so they do not inflate revenue or loyalty."""
    sales_df = build_bronze_rows(SalesDataset(spark, data_dir).topic().read_stream())
    return Workspace(spark).streamed("silver", deduplicated_windows(sales_df))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze, including late sales and the windows that a stream would still hold open."""
    silver = Workspace(spark).table("silver")
    rebuild_silver(SalesDataset(spark, data_dir).bronze(), silver)
    return silver.read()


def silver_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver by hour instead of by minute, so repeat purchases in the same hour count toward loyalty."""
    return aggregate_silver(
        SalesDataset(spark, data_dir).bronze(), WindowRules(length=HOUR)
    )


def silver_backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver as of six days before the latest ingestion, then backfill the three days around that date."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    silver = Workspace(spark).table("silver")
    build_date = get_latest_ingestion_time(bronze_df).date() - 6 * DAY
    create_silver(silver, mergeable=True)
    rebuild_silver(
        bronze_df.filter(F.col("date_ingestion") < utc_midnight(build_date)), silver
    )
    backfill_silver(bronze_df, silver, build_date - DAY, build_date + DAY)
    return silver.read().select(SILVER_SCHEMA.names)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the history, upsert the topic's new and late sales, and report each row's merge action."""
    dataset = SalesDataset(spark, data_dir)
    silver = Workspace(spark).table("silver")
    create_silver(silver, mergeable=True)
    rebuild_silver(dataset.bronze(), silver)
    delivery = Delivery("ventes_topic", 1)
    upsert_silver(build_bronze_rows(dataset.topic().read()), silver, delivery)
    return with_merge_action(silver.read(), delivery.label)


def silver_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Silver windows inserted or updated by the last seven days of ingestion."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    return compute_window_changes(
        bronze_df, get_latest_ingestion_time(bronze_df) - 7 * DAY
    )
