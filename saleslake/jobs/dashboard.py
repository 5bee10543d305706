"""Refresh the dashboard from a Silver or Gold table, and register tables as SQL temporary views."""

from datetime import datetime

from pyspark.sql import DataFrame

from saleslake.operators.bronze import bronze_as_of
from saleslake.operators.gold import gold_reports
from saleslake.operators.reports import dashboard_reports
from saleslake.sources.tables import Table

BRONZE_VIEW = "ventes_bronze"
SILVER_VIEW = "ventes_silver"


def register_bronze(bronze: Table, as_of: datetime | None = None) -> DataFrame:
    """Register the current or ``as_of`` Bronze snapshot as the ``ventes_bronze`` temporary view and return it."""
    snapshot_df = bronze_as_of(bronze.read(), as_of) if as_of else bronze.read()
    snapshot_df.createOrReplaceTempView(BRONZE_VIEW)
    return snapshot_df


def register_silver(silver: Table) -> DataFrame:
    """Register the current Silver snapshot as the ``ventes_silver`` temporary view and return it."""
    snapshot_df = silver.read()
    snapshot_df.createOrReplaceTempView(SILVER_VIEW)
    return snapshot_df


def refresh_dashboard(
    silver: Table, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the five reports keyed by name. All read the same Silver snapshot, regardless of concurrent commits."""
    return dashboard_reports(register_silver(silver), now)


def refresh_from_gold(gold: Table, now: datetime | None = None) -> dict[str, DataFrame]:
    """Return the five dashboard reports from a single Gold snapshot, without reading Silver."""
    return gold_reports(gold.read(), now)
