"""Queries that monitor the quality and timeliness of messages and of Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.times import DAY, EPOCH, collect_timestamp
from saleslake.jobs.setup import create_bronze
from saleslake.models.outliers import score_sale_outliers
from saleslake.operators import quality, timeliness
from saleslake.operators.directory import attribute_mismatches
from saleslake.plans.workspace import Workspace
from saleslake.sources.dataset import SalesDataset
from saleslake.streaming.chain import StreamingPipeline
from saleslake.streaming.live import find_price_violations


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the topic's offsets. These are lost messages, which ingestion silently skips."""
    return quality.find_offset_gaps(SalesDataset(spark, data_dir).topic().read())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and JSON types that producers send each day."""
    return quality.detect_schema_drift(SalesDataset(spark, data_dir).topic().read())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload column per ingestion day: nulls, blanks, distinct values and ranges."""
    return quality.column_profile(SalesDataset(spark, data_dir).bronze())


def sale_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish sale ids reused after a producer restart from duplicate deliveries of the same sale."""
    return quality.sale_id_reuse(SalesDataset(spark, data_dir).bronze())


def event_time_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue excluded from Silver due to invalid event timestamps, by day and reason."""
    return quality.summarize_invalid_timestamps(SalesDataset(spark, data_dir).bronze())


def directory_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile denormalized sale attributes with the client directory and the product catalogue."""
    dataset = SalesDataset(spark, data_dir)
    return attribute_mismatches(dataset.bronze(), dataset.clients(), dataset.products())


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze and emit an alert for each sale priced outside its category's price band."""
    dataset = SalesDataset(spark, data_dir)
    return Workspace(spark).streamed(
        "alerts",
        find_price_violations(
            dataset.bronze_table().read_stream(), dataset.price_bands()
        ),
    )


def unusual_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sale by its deviation from the product's typical price and the client's purchase history."""
    return score_sale_outliers(SalesDataset(spark, data_dir).bronze())


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of Bronze ingestion lag."""
    return timeliness.ingestion_lag(SalesDataset(spark, data_dir).bronze())


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze ingestion gaps longer than 30 minutes, and the backlog after each."""
    return timeliness.ingestion_outages(SalesDataset(spark, data_dir).bronze())


def silver_late_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and revenue of late sales that a live Silver stream drops, per ingestion day."""
    return timeliness.aggregate_late_sales_by_day(
        SalesDataset(spark, data_dir).bronze()
    )


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data a live Silver stream would drop with watermark delays from zero to one day."""
    return timeliness.compute_lateness_tradeoff(SalesDataset(spark, data_dir).bronze())


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day the sales that a live Silver stream drops only because a producer's clock is skewed forward."""
    return timeliness.compute_clock_skew_losses(SalesDataset(spark, data_dir).bronze())


def silver_closing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per hour the delay before windows were written, which measures how far the dashboard lagged sales."""
    return timeliness.compute_window_closing_delay(
        SalesDataset(spark, data_dir).bronze()
    )


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic in two runs, the last three days in the second, and trace each message to its Silver row."""
    messages_df = SalesDataset(spark, data_dir).topic().read()
    workspace = Workspace(spark)
    pipeline = StreamingPipeline(
        workspace.topic(),
        workspace.table("bronze"),
        workspace.table("silver"),
        workspace.checkpoint,
    )
    create_bronze(pipeline.bronze, traceable=True)
    in_first_run = (
        F.col("msg_time")
        <= (collect_timestamp(messages_df, F.max("msg_time")) or EPOCH) - 3 * DAY
    )
    for run_filter in (in_first_run, ~in_first_run):
        pipeline.topic.publish(messages_df.filter(run_filter))
        pipeline.catch_up()
    return workspace.stored(
        "lineage",
        timeliness.trace_message_lineage(
            pipeline.bronze.read(), pipeline.silver.read()
        ),
    )
