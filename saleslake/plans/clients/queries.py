"""Client queries: identity, purchase behaviour, value and predictions."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.jobs.erasure import erase_clients
from saleslake.jobs.sales import upsert_directory
from saleslake.jobs.setup import create_silver
from saleslake.jobs.silver import rebuild_silver
from saleslake.models.outlook import (
    repeat_purchase_probabilities,
    spend_forecast,
    get_latest_cutoff,
)
from saleslake.models.segments import cluster_clients, predict_segments
from saleslake.operators import clients, sketches
from saleslake.operators.bronze import get_latest_ingestion_time
from saleslake.operators.graphs import identity_groups
from saleslake.operators.history import attribute_history
from saleslake.operators.joins import null_safe_join_condition
from saleslake.operators.silver import WINDOW_KEY
from saleslake.plans.workspace import Workspace
from saleslake.schemas import SILVER_SCHEMA
from saleslake.sources.dataset import SalesDataset
from saleslake.streaming.follow_ups import start_follow_ups
from saleslake.streaming.live import ONE_TIME_BUYER_COLUMNS, start_one_time_buyers
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run
from saleslake.streaming.windows import purchase_sessions


def client_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert client attributes from sales into the client directory."""
    dataset = SalesDataset(spark, data_dir)
    directory = Workspace(spark).table("clients")
    directory.create_from(dataset.clients())
    return upsert_directory(dataset.bronze(), directory)


def client_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase clients that are not in the directory from Bronze and Silver, and count their sales per window."""
    dataset = SalesDataset(spark, data_dir)
    workspace = Workspace(spark)
    bronze = workspace.bronze(dataset.bronze())
    silver = workspace.table("silver")
    create_silver(silver, mergeable=True)
    rebuild_silver(dataset.bronze(), silver)
    unmatched_ids = (
        dataset.bronze()
        .select("client_id")
        .distinct()
        .subtract(dataset.clients().select("id"))
    )
    erased_windows = erase_clients(unmatched_ids, bronze, silver).windows.alias(
        "erased"
    )
    silver_windows = silver.read().select(SILVER_SCHEMA.names).alias("silver")
    joined = silver_windows.join(
        erased_windows, null_safe_join_condition("silver", "erased", WINDOW_KEY), "left"
    )
    return joined.selectExpr("silver.*", "coalesce(nb_erased, 0) AS nb_erased")


def client_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each client's country and segment history as validity periods."""
    return Workspace(spark).stored(
        "history", attribute_history(SalesDataset(spark, data_dir).bronze())
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the client ids that are linked through a shared name and country."""
    return identity_groups(SalesDataset(spark, data_dir).bronze())


def client_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase frequency metrics per client: sales, active days, gaps and streaks."""
    return clients.purchase_frequency(SalesDataset(spark, data_dir).bronze())


def client_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate per segment, as a share of clients rather than of windows."""
    return clients.repeat_rate(SalesDataset(spark, data_dir).bronze())


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client's recency, frequency and monetary value (RFM) from 1 to 5."""
    bronze = SalesDataset(spark, data_dir).bronze()
    return clients.rfm_scores(bronze, get_latest_ingestion_time(bronze).date())


def client_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by spend and assign ABC classes by cumulative revenue share."""
    return clients.classify_clients_abc(SalesDataset(spark, data_dir).bronze())


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for client cohorts defined by first purchase week."""
    return clients.cohort_retention(SalesDataset(spark, data_dir).bronze())


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a client sketch per day and segment, and merge them to estimate 1-, 7- and 28-day active clients."""
    daily_sketches = sketches.build_daily_client_sketches(
        SalesDataset(spark, data_dir).bronze()
    )
    return sketches.active_clients(Workspace(spark).stored("sketches", daily_sketches))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients who make up at least one percent of a week's sales, with estimated counts."""
    return sketches.find_heavy_hitter_clients(SalesDataset(spark, data_dir).bronze())


def purchase_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the Bronze stream per client, using a 30-minute inactivity gap."""
    sales = SalesDataset(spark, data_dir).bronze_table().read_stream()
    return Workspace(spark).streamed("sessions", purchase_sessions(sales))


def one_time_high_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze to maintain a table of all clients whose only purchase is above 500."""
    sales = SalesDataset(spark, data_dir).bronze_table().read_stream()
    workspace = Workspace(spark)
    buyers = workspace.table("buyers")
    run(
        start_one_time_buyers(
            sales, buyers, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return buyers.read().select(ONE_TIME_BUYER_COLUMNS)


def follow_up_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze, matching each purchase above 500 to the same client's purchases in the next ten minutes."""
    sales = SalesDataset(spark, data_dir).bronze_table().read_stream()
    workspace = Workspace(spark)
    matches = workspace.table("matches")
    run(
        start_follow_ups(
            sales,
            workspace.table("moments"),
            matches,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return matches.read()


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by recency, frequency and spend."""
    bronze = SalesDataset(spark, data_dir).bronze()
    return cluster_clients(bronze, get_latest_ingestion_time(bronze).date())


def client_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on purchase behaviour and predict a segment for directory clients that have none."""
    dataset = SalesDataset(spark, data_dir)
    return predict_segments(dataset.bronze(), dataset.clients())


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases in the last two weeks using only earlier sales, and return predictions with actuals."""
    bronze = SalesDataset(spark, data_dir).bronze()
    return repeat_purchase_probabilities(bronze, get_latest_cutoff(bronze))


def client_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend per client in the last two weeks using only earlier sales, and return forecasts with actuals."""
    bronze = SalesDataset(spark, data_dir).bronze()
    return spend_forecast(bronze, get_latest_cutoff(bronze))
