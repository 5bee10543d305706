"""Silver aggregations: sales totals per event-time window and client, shared by batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.functions.money import sum_in_cents, sum_or_zero
from saleslake.functions.times import MINUTE, format_interval, period_start, utc_date
from saleslake.operators.bronze import timed_sales
from saleslake.operators.joins import fits_broadcast
from saleslake.schemas import SILVER_SCHEMA
from saleslake.session import materialize
from saleslake.sources.conditions import build_time_range_predicate

CLIENT_KEY = ["client_id", "client_nom", "pays", "segment"]
WINDOW_KEY = ["window_start", "window_end", *CLIENT_KEY]
# These measures can be summed across partial aggregates; all other measures are derived from them.
ADDITIVE_COLUMNS = ["total_quantite", "total_depense", "nb_achats", "nb_montants"]


@dataclass(frozen=True)
class WindowRules:
    """Event-time window and watermark settings.

    Windows last ``length`` and start every ``slide`` (tumbling by default). ``lateness`` is the watermark delay: a
    stream closes a window once it sees an event time that far past the window's end. A client's window is flagged as
    loyal when it has at least ``loyal_from`` purchases.

    A single future-dated sale would advance the watermark and close all earlier windows. If ``max_lead`` is set,
    streams skip sales whose event time exceeds their ingestion time by more than that. Skipped sales remain in Bronze
    and can be backfilled.
    """

    length: timedelta = MINUTE
    slide: timedelta | None = None
    lateness: timedelta = 10 * MINUTE
    loyal_from: int = 2
    max_lead: timedelta | None = None

    def window(self) -> Column:
        """Return the grouping expression that assigns a Bronze row to its event-time window(s)."""
        return F.window(
            "timestamp_event",
            format_interval(self.length),
            format_interval(self.slide or self.length),
        )


DEFAULT_WINDOW_CONFIG = WindowRules()


def aggregate_window_totals(
    sales: DataFrame, window: Column, keys: Sequence[str] = tuple(CLIENT_KEY)
) -> DataFrame:
    """Compute the additive measures per ``window`` and ``keys``. Partial aggregation avoids skew from hot keys."""
    return sales.groupBy(window, *keys).agg(
        F.sum("quantite").alias("total_quantite"),
        F.sum("montant").alias("total_depense"),
        F.count("*").alias("nb_achats"),
        F.count("montant").alias("nb_montants"),
    )


def with_window_bounds(totals: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    return totals.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def avg_basket_amount() -> Column:
    """Return the average sale amount of an aggregated row, or null if all its amounts were null."""
    return F.try_divide("total_depense", "nb_montants")


def to_silver_schema(
    totals: DataFrame,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
    schema: StructType = SILVER_SCHEMA,
) -> DataFrame:
    """Convert client totals with window bounds to the standard or mergeable Silver schema."""
    derived_columns = {
        "panier_moyen": avg_basket_amount(),
        "est_client_fidele": F.col("nb_achats") >= config.loyal_from,
        "window_date": utc_date("window_start"),
    }
    missing_audit_columns = {"inserted_by", "changed_by"} - set(totals.columns)
    return totals.withColumns(
        derived_columns
        | dict.fromkeys(missing_audit_columns, F.lit(None).cast("string"))
    ).select(schema.names)


def aggregate_silver(
    bronze: DataFrame,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
    schema: StructType = SILVER_SCHEMA,
) -> DataFrame:
    """Aggregate Bronze per window and client. Rows with a null event time are dropped; null client keys are kept."""
    return to_silver_schema(
        with_window_bounds(aggregate_window_totals(bronze, config.window())),
        config,
        schema,
    )


def to_single_sale_windows(
    bronze: DataFrame, window_length: timedelta = MINUTE
) -> DataFrame:
    """Project each sale to its own Silver-style row, without aggregating.

    Reports that only sum over windows give the same result on these rows and avoid the Silver aggregation's shuffle.
    """
    return timed_sales(bronze).select(
        period_start("timestamp_event", window_length).alias("window_start"),
        *CLIENT_KEY,
        F.col("montant").alias("total_depense"),
        F.lit(1).alias("nb_achats"),
    )


def merge_windows(
    existing: DataFrame,
    incoming: DataFrame,
    delivery_id: str,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Add ``incoming`` window totals to ``existing`` ones, tagging inserted and updated rows with ``delivery_id``.

    Both inputs must use the mergeable schema. Grouping their union matches null keys and needs only one shuffle.
    """
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    totals = combined.groupBy(WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
        F.when(F.min("is_new"), delivery_id)
        .otherwise(F.max("inserted_by"))
        .alias("inserted_by"),
        F.when(F.max("is_new"), delivery_id)
        .otherwise(F.max("changed_by"))
        .alias("changed_by"),
    )
    return to_silver_schema(totals, config, existing.schema)


def combine_windows(
    silver: DataFrame, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Merge ``silver`` rows that share a window and client key. Accepts either Silver schema.

    The standard schema does not store the count of non-null amounts, so it is inferred from the total and the average.
    When the total is zero this is not possible, and every sale in the row is assumed to have an amount.
    """
    inferred_count = F.round(F.try_divide("total_depense", "panier_moyen")).cast(
        "bigint"
    )
    amount_count = F.when(F.isnull("panier_moyen"), 0).otherwise(
        F.coalesce(inferred_count, "nb_achats")
    )
    with_counts = (
        silver
        if "nb_montants" in silver.columns
        else silver.withColumn("nb_montants", amount_count)
    )
    audit_aggs = [
        F.max(name).alias(name)
        for name in ("inserted_by", "changed_by")
        if name in silver.columns
    ]
    totals = with_counts.groupBy(WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS), *audit_aggs
    )
    return to_silver_schema(totals, config, silver.schema)


def with_merge_action(silver: DataFrame, delivery_id: str) -> DataFrame:
    """Select a mergeable Silver's standard columns plus ``merge_action`` for ``delivery_id``, the latest one merged."""
    action = F.when(F.col("inserted_by") == delivery_id, "inserted").when(
        F.col("changed_by") == delivery_id, "updated"
    )
    return silver.select(
        *SILVER_SCHEMA.names, action.otherwise("unchanged").alias("merge_action")
    )


def reconcile_silver(
    bronze: DataFrame, silver: DataFrame, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compare Silver with Bronze per window start date and report the sales and revenue a backfill would add.

    ``status`` is "complete" if the sale counts match, "short" if Silver has fewer, or "surplus" if it has more.
    """
    expected = with_window_bounds(
        aggregate_window_totals(bronze, config.window(), keys=[])
    ).select(
        "window_start",
        F.col("nb_achats").alias("sales_due"),
        F.col("total_depense").alias("revenue_due"),
    )
    combined = expected.unionByName(
        silver.select("window_start", "nb_achats", "total_depense"),
        allowMissingColumns=True,
    )
    missing_count = sum_or_zero("sales_due") - sum_or_zero("nb_achats")
    missing_cents = F.zeroifnull(sum_in_cents("revenue_due")) - F.zeroifnull(
        sum_in_cents("total_depense")
    )
    return combined.groupBy(utc_date("window_start").alias("sale_date")).agg(
        sum_or_zero("sales_due").alias("nb_in_bronze"),
        sum_or_zero("nb_achats").alias("nb_in_silver"),
        missing_count.alias("nb_missing"),
        (missing_cents / 100).alias("montant_missing"),
        F.when(missing_count > 0, "short")
        .when(missing_count < 0, "surplus")
        .otherwise("complete")
        .alias("status"),
    )


def compute_window_changes(
    bronze: DataFrame, cutoff: datetime, config: WindowRules = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return the Silver rows inserted or updated by sales ingested after ``cutoff``, with old and new values.

    Both versions are computed in one aggregation. ``restates_history`` flags windows that should have been final at
    the cutoff. Only the hours containing new sales are read, and only the affected windows are shuffled.
    """
    is_old = F.col("date_ingestion") <= cutoff
    affected_windows = materialize(
        bronze.filter(~is_old)
        .select(config.window()["start"].alias("touched"))
        .distinct()
    )
    pruned_bronze = bronze.filter(
        build_time_range_predicate(
            affected_windows, "touched", "timestamp_event", config.length
        )
    )
    sales = pruned_bronze.withColumn("window", config.window())
    if fits_broadcast(affected_windows):
        sales = sales.join(
            F.broadcast(affected_windows),
            F.col("window.start") == F.col("touched"),
            "semi",
        )
    totals = sales.groupBy("window", *CLIENT_KEY).agg(
        F.sum(F.when(is_old, 1)).alias("nb_achats_old"),
        F.count("*").alias("nb_achats_new"),
        F.sum(F.when(is_old, F.col("montant"))).alias("total_depense_old"),
        F.sum("montant").alias("total_depense_new"),
    )
    changed_windows = with_window_bounds(totals).filter(
        ~F.col("nb_achats_old").eqNullSafe(F.col("nb_achats_new"))
    )
    return changed_windows.select(
        "window_start",
        *CLIENT_KEY,
        F.when(F.isnull("nb_achats_old"), "insert")
        .otherwise("update")
        .alias("change_type"),
        "nb_achats_old",
        "nb_achats_new",
        "total_depense_old",
        "total_depense_new",
        (F.col("window_end") <= cutoff - config.lateness).alias("restates_history"),
    )
