"""Gold layer transformations: aggregate Silver to the coarsest grains that support the dashboard reports.

Silver grows with every sale. Gold grows only with time and new clients, so refreshing from Gold stays cheap
regardless of sales volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.reports import reports_from_totals, with_counters
from saleslake.schemas import GOLD_SCHEMA, GOLD_KEY_SCHEMA, GOLD_TOTALS_SCHEMA


def roll_up_silver(silver: DataFrame) -> DataFrame:
    """Aggregate ``silver`` into Gold totals per window start, per client and per segment in a single scan."""
    grains = [["window_start"], ["client_nom", "pays"], ["pays", "segment"]]
    grain = (
        F.when(F.grouping("window_start") == 0, "window")
        .when(F.grouping("client_nom") == 0, "client")
        .otherwise("segment")
    )
    totals = (
        with_counters(silver)
        .groupingSets(grains, *GOLD_KEY_SCHEMA.names)
        .agg(*_sums(), grain.alias("grain"))
    )
    return totals.select(GOLD_SCHEMA.names)


def merge_totals(gold: DataFrame) -> DataFrame:
    """Sum the Gold rows that share a key, so reports read fewer rows and return the same results."""
    return (
        gold.groupBy("grain", *GOLD_KEY_SCHEMA.names)
        .agg(*_sums())
        .select(GOLD_SCHEMA.names)
    )


def gold_reports(gold: DataFrame, now: datetime | None = None) -> dict[str, DataFrame]:
    """Return the five dashboard reports keyed by name. Results match those computed from the underlying Silver rows."""
    grain = F.col("grain")
    return reports_from_totals(
        by_segment=gold.filter(grain == "segment"),
        by_window=gold.filter(grain == "window"),
        by_client=gold.filter(grain == "client"),
        now=now,
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in GOLD_TOTALS_SCHEMA.names]
