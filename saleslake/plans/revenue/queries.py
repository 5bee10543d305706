"""Queries for revenue breakdowns, trends and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.functions.times import DAY
from saleslake.models.forecast import forecast_hourly_revenue
from saleslake.operators import revenue
from saleslake.operators.bronze import build_bronze_rows, get_latest_ingestion_time
from saleslake.operators.sketches import estimate_amount_quantiles
from saleslake.plans.workspace import Workspace
from saleslake.sources.dataset import SalesDataset
from saleslake.streaming.live import start_category_revenue
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run
from saleslake.streaming.windows import hourly_trend, sliding_revenue


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for every combination of country, segment and category, with all subtotals."""
    return revenue.revenue_cube(SalesDataset(spark, data_dir).bronze())


def daily_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last four weeks' daily revenue per country, with moving average, weekly change and running total."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    return revenue.daily_growth(bronze_df, get_latest_ingestion_time(bronze_df).date())


def weekly_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's weekly revenue change into volume, price, and products newly or no longer sold."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    return revenue.weekly_drivers(
        bronze_df, get_latest_ingestion_time(bronze_df).date()
    )


def hourly_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours of the last four weeks whose revenue is anomalous for that time of day."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    return revenue.hourly_anomalies(
        bronze_df, get_latest_ingestion_time(bronze_df).date()
    )


def hourly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly revenue using only earlier sales, and return it alongside the actuals."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    return forecast_hourly_revenue(
        bronze_df, get_latest_ingestion_time(bronze_df).date() - 6 * DAY
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per category and segment, to help choose a high-value threshold."""
    return estimate_amount_quantiles(SalesDataset(spark, data_dir).bronze())


def live_category_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into daily totals per category, updated after every micro-batch."""
    dataset = SalesDataset(spark, data_dir)
    workspace = Workspace(spark)
    sales_df = build_bronze_rows(dataset.topic().read_stream())
    totals = workspace.table("totals")
    run(
        start_category_revenue(
            sales_df,
            dataset.product_table(),
            totals,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return totals.read()


def hourly_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into finalized hourly aggregates per country and segment."""
    sales_df = SalesDataset(spark, data_dir).bronze_table().read_stream()
    return Workspace(spark).streamed("hours", hourly_trend(sales_df))


def sliding_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into revenue per country over fifteen-minute windows that slide every five minutes."""
    sales_df = SalesDataset(spark, data_dir).bronze_table().read_stream()
    return Workspace(spark).streamed("windows", sliding_revenue(sales_df))
