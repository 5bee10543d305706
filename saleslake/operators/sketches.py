"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, never the raw sales."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import HIGH_VALUE_THRESHOLD
from saleslake.functions.times import utc_date, utc_week
from saleslake.operators.bronze import timed_sales

# A client sketch retains the 2^14 smallest id hashes: at most 128 kB, with a standard error of 0.8%.
CLIENT_SKETCH_LG_NOM_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the count error is below 0.05% of the total row count.
MAX_CLIENTS_TRACKED = 10_000


def build_daily_client_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the sale count and a Theta sketch of client ids per date and segment.

    The sketch depends only on the set of ids, so row order and duplicates do not affect it.
    """
    return (
        timed_sales(bronze, "client_id")
        .groupBy(utc_date("timestamp_event").alias("sale_date"), "segment")
        .agg(
            F.count("*").alias("nb_achats"),
            F.theta_sketch_agg("client_id", CLIENT_SKETCH_LG_NOM_ENTRIES).alias(
                "clients"
            ),
        )
    )


def active_clients(
    sketches: DataFrame, lookback_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate rolling distinct client counts per date and segment from ``build_daily_client_sketches`` output."""
    segment_window = Window.partitionBy("segment").orderBy(F.unix_date("sale_date"))
    sketch_union = F.theta_union_agg("clients", CLIENT_SKETCH_LG_NOM_ENTRIES)
    estimates = {
        f"clients_{days}d": F.theta_sketch_estimate(
            sketch_union.over(segment_window.rangeBetween(1 - days, 0))
        )
        for days in lookback_days
    }
    return sketches.withColumns(estimates).select(
        "sale_date", "segment", "nb_achats", *estimates
    )


def estimate_amount_quantiles(
    bronze: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate sale amount percentiles and the exact high-value sale count per category and segment."""
    amount_stats = (
        timed_sales(bronze, "montant")
        .groupBy("categorie", "segment")
        .agg(
            F.count("*").alias("nb_achats"),
            F.count_if(F.col("montant") > HIGH_VALUE_THRESHOLD).alias("nb_over_500"),
            F.percentile_approx(
                "montant", [p / 100 for p in percentiles], QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return amount_stats.withColumns(
        {f"p{p}": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
    ).drop("quantiles")


def find_heavy_hitter_clients(bronze: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find clients with at least ``min_percent`` percent of a week's sales, using a frequent-items sketch.

    The sketch never undercounts, so there are no false negatives, but clients just below the threshold may be included.
    """
    top_k = F.lit(math.ceil(200 / min_percent))
    weekly_top_clients = (
        timed_sales(bronze, "client_id")
        .groupBy(utc_week("timestamp_event").alias("week_start"))
        .agg(
            F.count("*").alias("week_sales"),
            F.call_function(
                "approx_top_k", F.col("client_id"), top_k, F.lit(MAX_CLIENTS_TRACKED)
            ).alias("leaders"),
        )
    )
    return (
        weekly_top_clients.select(
            "week_start",
            "week_sales",
            F.inline("leaders").alias("client_id", "nb_achats_estimate"),
        )
        .filter(100 * F.col("nb_achats_estimate") >= min_percent * F.col("week_sales"))
        .select("week_start", "client_id", "week_sales", "nb_achats_estimate")
    )
