"""The five dashboard reports, computed from Silver. Every sort has a tie-breaker, so results are deterministic."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import (
    HIGH_VALUE_THRESHOLD,
    round_to_cents,
    sum_in_cents,
    sum_or_zero,
)
from saleslake.functions.times import DAY, HOUR, period_start
from saleslake.operators.ordering import top_n_rows
from saleslake.schemas import GOLD_TOTALS_SCHEMA
from saleslake.session import materialize

DASHBOARD_COLUMNS = [
    "report",
    "row_no",
    "pays",
    "segment",
    "client_nom",
    "window_start",
    "ca_total",
    "ca_horaire",
    "ventes_horaire",
    "nb_fenetres",
    "nb_fenetres_fideles",
    "taux_fidelite_pct",
    "max_vente",
    "total_achats",
    "total_ventes",
    "panier_moyen",
]


def with_counters(silver: DataFrame) -> DataFrame:
    """Add additive measures to Silver so that every report can be aggregated in one or more stages."""
    return silver.withColumns(
        {
            "nb_fenetres": F.lit(1),
            "nb_fenetres_fideles": F.col("est_client_fidele").cast("int"),
            "total_paniers": F.col("panier_moyen"),
            "nb_paniers": F.isnotnull("panier_moyen").cast("int"),
        }
    )


def top_revenue(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` country and segment pairs by revenue."""
    revenue = silver.groupBy("pays", "segment").agg(
        F.sum("total_depense").alias("ca_total")
    )
    order = [
        F.desc_nulls_last("ca_total"),
        F.asc_nulls_last("pays"),
        F.asc_nulls_last("segment"),
    ]
    return top_n_rows(revenue, order, count)


def revenue_trend(
    silver: DataFrame, now: datetime | None = None, span: timedelta = DAY
) -> DataFrame:
    """Return revenue and sales per window, oldest first, for windows starting at or after ``now - span``."""
    return _revenue_trend(silver, F.col("window_start"), now, span).orderBy(
        "window_start"
    )


def revenue_trend_hourly(
    silver: DataFrame, now: datetime | None = None, span: timedelta = DAY
) -> DataFrame:
    """Return ``revenue_trend`` aggregated by clock hour; the first hour may be partial."""
    return _revenue_trend(
        silver, period_start("window_start", HOUR).alias("heure"), now, span
    ).orderBy("heure")


def _revenue_trend(
    silver: DataFrame, period: Column, now: datetime | None, span: timedelta = DAY
) -> DataFrame:
    return (
        silver.filter(F.col("window_start") >= (now or datetime.now(UTC)) - span)
        .groupBy(period)
        .agg(
            F.sum("total_depense").alias("ca_horaire"),
            F.sum("nb_achats").alias("ventes_horaire"),
        )
    )


def loyalty_rate(silver: DataFrame) -> DataFrame:
    """Return the percentage of client windows (not of clients) flagged as loyal per segment, highest first."""
    return _loyalty_rates(with_counters(silver)).orderBy(_loyalty_order())


def _loyalty_rates(totals: DataFrame) -> DataFrame:
    window_counts = totals.groupBy("segment").agg(
        F.sum("nb_fenetres").alias("nb_fenetres"),
        sum_or_zero("nb_fenetres_fideles").alias("nb_fenetres_fideles"),
    )
    exact_rate = (100 * F.col("nb_fenetres_fideles")).cast("decimal(19,0)") / F.col(
        "nb_fenetres"
    )
    return window_counts.withColumn(
        "taux_fidelite_pct", F.round(exact_rate, 2).cast("double")
    )


def _loyalty_order() -> list[Column]:
    return [F.desc("taux_fidelite_pct"), F.asc_nulls_last("segment")]


def one_time_high_value(
    silver: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, count: int = 5
) -> DataFrame:
    """Return the largest purchases above ``threshold`` by one-time buyers. Clients are keyed by name and country."""
    clients = silver.groupBy("client_nom", "pays").agg(
        F.max("total_depense").alias("max_vente"),
        F.sum("nb_achats").alias("total_achats"),
    )
    one_time_buyers = clients.filter(
        (F.col("total_achats") == 1) & (F.col("max_vente") > threshold)
    )
    order = [
        F.desc("max_vente"),
        F.asc_nulls_last("client_nom"),
        F.asc_nulls_last("pays"),
    ]
    return top_n_rows(one_time_buyers, order, count)


def global_stats(silver: DataFrame) -> DataFrame:
    """Return one row of monitoring metrics. ``panier_moyen`` is the mean of per-window means, not revenue / sales."""
    return _overall_totals(with_counters(silver))


def _overall_totals(totals: DataFrame) -> DataFrame:
    return totals.agg(
        sum_or_zero("nb_fenetres").alias("nb_fenetres"),
        F.sum("nb_achats").alias("total_ventes"),
        (sum_in_cents("total_depense") / 100).alias("ca_total"),
        round_to_cents(F.try_divide(F.sum("total_paniers"), F.sum("nb_paniers"))).alias(
            "panier_moyen"
        ),
    )


def segment_totals(silver: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate window counts, loyal window counts, sales and revenue by country, segment and optional ``periods``."""
    return silver.groupBy(*periods, "pays", "segment").agg(
        F.count("*").alias("nb_fenetres"),
        F.count_if("est_client_fidele").alias("nb_fenetres_fideles"),
        F.sum("nb_achats").alias("total_ventes"),
        F.sum("total_depense").alias("ca_total"),
    )


def dashboard_reports(
    silver: DataFrame, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Return all five reports keyed by name, each with its row numbers in ``row_no``.

    Three reports only need totals per country and segment. These are materialized once, eagerly, so that a refresh
    scans Silver three times in total.
    """
    sums = (F.sum(name).alias(name) for name in GOLD_TOTALS_SCHEMA.names)
    by_segment = materialize(
        with_counters(silver).groupBy("pays", "segment").agg(*sums)
    )
    return reports_from_totals(
        by_segment=by_segment, by_window=silver, by_client=silver, now=now
    )


def reports_from_totals(
    *,
    by_segment: DataFrame,
    by_window: DataFrame,
    by_client: DataFrame,
    now: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the same reports as ``dashboard_reports`` from ``with_counters`` output that may be pre-aggregated.

    The inputs must keep at least the grain of country and segment, window start, and client name and country,
    respectively. Rows are numbered after aggregation, when there is only one per minute of a day or one per segment.
    """

    def with_row_number(report: DataFrame, order: list[Column]) -> DataFrame:
        return report.select(
            F.row_number().over(Window.orderBy(order)).alias("row_no"), "*"
        )

    return {
        "top_revenue": top_revenue(by_segment),
        "revenue_trend": with_row_number(
            _revenue_trend(by_window, F.col("window_start"), now),
            [F.asc("window_start")],
        ),
        "loyalty_rate": with_row_number(_loyalty_rates(by_segment), _loyalty_order()),
        "one_time_high_value": one_time_high_value(by_client),
        "global_stats": _overall_totals(by_segment).select(
            F.lit(1).alias("row_no"), "*"
        ),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dashboard reports into one table, filling missing columns with nulls."""
    labelled = (df.withColumn("report", F.lit(name)) for name, df in reports.items())
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    return unioned.select(DASHBOARD_COLUMNS)
