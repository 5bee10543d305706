"""Event-time window aggregations over a Bronze stream. Each window is emitted once, when it is finalized."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.times import HOUR, MINUTE, format_interval, shift_timestamp
from saleslake.jobs.setup import require_bronze
from saleslake.operators.bronze import timed_sales
from saleslake.operators.silver import (
    DEFAULT_WINDOW_CONFIG,
    WindowRules,
    to_silver_schema,
    avg_basket_amount,
    aggregate_silver,
    aggregate_window_totals,
    with_window_bounds,
)
from saleslake.schemas import PAYLOAD_SCHEMA
from saleslake.sources.checkpoints import Checkpoint
from saleslake.sources.tables import Table, TableError
from saleslake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_append_stream,
)

SLIDING_WINDOW_CONFIG = WindowRules(length=15 * MINUTE, slide=5 * MINUTE)


def with_watermark(sales: DataFrame, rules: WindowRules) -> DataFrame:
    """Apply the watermark from ``rules``, first dropping events more than ``max_lead`` (if set) ahead of ingestion."""
    if rules.max_lead is not None:
        sales = sales.filter(
            F.col("timestamp_event")
            <= shift_timestamp("date_ingestion", rules.max_lead)
        )
    return sales.withWatermark("timestamp_event", format_interval(rules.lateness))


def start_silver(
    bronze: Table,
    silver: Table,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    rules: WindowRules = DEFAULT_WINDOW_CONFIG,
    since: datetime | None = None,
) -> StreamingQuery:
    """Append each client window to Silver when it closes; sales that arrive later are dropped.

    The checkpoint holds the watermark and the open windows. Bronze must be readable, or the stream does not start.

    Windows that start before ``since`` are left to ``rebuild_silver``, which keeps a large backlog out of the state
    store. Pass the same value on every restart. The first run fails if Silver already has windows from ``since`` on.
    """

    def filter_since(df: DataFrame, timestamp_column: str) -> DataFrame:
        return df.filter(F.col(timestamp_column) >= since) if since else df

    require_bronze(bronze)
    is_first_start = not Checkpoint(silver.spark, checkpoint).has_begun()
    if (
        is_first_start
        and silver.exists()
        and not filter_since(silver.read(), "window_start").isEmpty()
    ):
        raise TableError(
            f"{silver.path} already has windows that a new stream would write again."
        )
    sales = filter_since(bronze.read_stream(), "timestamp_event")
    windows_df = filter_since(
        aggregate_silver(with_watermark(sales, rules), rules, silver.schema),
        "window_start",
    )
    return start_append_stream(windows_df, silver, checkpoint, trigger)


def deduplicated_windows(
    sales: DataFrame, rules: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return Silver rows computed from sales deduplicated within and across micro-batches.

    Uses an aggregation rather than ``dropDuplicates``, because partial aggregation deduplicates before the shuffle.
    """
    deduplicated_df = (
        with_watermark(sales, rules)
        .groupBy(rules.window(), *PAYLOAD_SCHEMA.names)
        .count()
    )
    return to_silver_schema(
        with_window_bounds(aggregate_window_totals(deduplicated_df, F.col("window"))),
        rules,
    )


def hourly_trend(
    sales: DataFrame, rules: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Roll up client windows into hourly totals per country and segment."""
    windows_df = aggregate_window_totals(with_watermark(sales, rules), rules.window())
    hourly_df = windows_df.groupBy(
        F.window("window", format_interval(HOUR)), "pays", "segment"
    ).agg(
        F.count("*").alias("nb_fenetres"),
        F.count_if(F.col("nb_achats") >= rules.loyal_from).alias("nb_fenetres_fideles"),
        F.sum("nb_achats").alias("ventes_horaire"),
        F.sum("total_depense").alias("ca_horaire"),
    )
    return hourly_df.select(
        F.col("window.start").alias("heure"), *hourly_df.drop("window").columns
    )


def sliding_revenue(
    sales: DataFrame, rules: WindowRules = SLIDING_WINDOW_CONFIG
) -> DataFrame:
    """Aggregate sales and revenue per country over sliding windows."""
    totals_df = with_window_bounds(
        aggregate_window_totals(with_watermark(sales, rules), rules.window(), ["pays"])
    )
    measures = [
        "nb_achats",
        "total_quantite",
        "total_depense",
        avg_basket_amount().alias("panier_moyen"),
    ]
    return totals_df.select("window_start", "window_end", "pays", *measures)


def purchase_sessions(
    sales: DataFrame,
    gap: timedelta = 30 * MINUTE,
    rules: WindowRules = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Aggregate each client's sales into session windows. A session ends after ``gap`` of inactivity."""
    sessions_df = (
        with_watermark(timed_sales(sales, "client_id"), rules)
        .groupBy("client_id", F.session_window("timestamp_event", format_interval(gap)))
        .agg(
            F.count("*").alias("nb_achats"),
            F.size(F.collect_set("produit_id")).cast("bigint").alias("nb_produits"),
            F.sum("montant").alias("total_depense"),
        )
    )
    bounds = [
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
    ]
    return sessions_df.select(
        "client_id", *bounds, "nb_achats", "nb_produits", "total_depense"
    )
