"""Per-client purchase frequency, recency and spend metrics.

Sales are pre-aggregated by client and minute, day or week. This limits skew: the rows one task processes for a client
are bounded by the number of time buckets, regardless of purchase volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import sum_in_cents, sum_or_zero
from saleslake.functions.times import MINUTE, period_index, utc_date, utc_week
from saleslake.operators.bronze import timed_sales
from saleslake.operators.ordering import with_preceding_aggregates, with_range_blocks
from saleslake.session import materialize

SCORE_CLASSES = 5


def purchase_frequency(bronze: DataFrame) -> DataFrame:
    """Compute each client's sale count, spend, active days, gaps between active days and longest daily streak."""
    daily_totals = (
        timed_sales(bronze, "client_id")
        .groupBy("client_id", utc_date("timestamp_event").alias("day"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("montant").alias("spend"),
            F.min("timestamp_event").alias("first"),
            F.max("timestamp_event").alias("last"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("day")
    is_streak_start = ~F.col("gap").eqNullSafe(1)
    return (
        daily_totals.withColumn(
            "gap", F.datediff("day", F.lag("day").over(client_window))
        )
        .withColumn(
            "streak_start",
            F.max(F.when(is_streak_start, F.col("day"))).over(client_window),
        )
        .groupBy("client_id")
        .agg(
            F.sum("sales").alias("nb_achats"),
            F.sum("spend").alias("total_depense"),
            F.min("first").alias("first_sale"),
            F.max("last").alias("last_sale"),
            F.count("*").cast("int").alias("active_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max(F.datediff("day", "streak_start") + 1).alias("longest_streak_days"),
        )
    )


def repeat_rate(bronze: DataFrame) -> DataFrame:
    """Count the clients per segment who bought once, at least twice in the same minute, or on multiple days.

    Each client is counted once, under the latest non-null segment in its sales.
    """
    timestamped_segment = F.when(
        F.isnotnull("segment"), F.struct("timestamp_event", "segment")
    )
    minute_totals = (
        timed_sales(bronze, "client_id")
        .groupBy(
            "client_id",
            utc_date("timestamp_event").alias("day"),
            period_index("timestamp_event", MINUTE),
        )
        .agg(
            F.count("*").alias("sales"),
            F.sum("montant").alias("spend"),
            F.max(timestamped_segment).alias("latest"),
        )
    )
    clients = minute_totals.groupBy("client_id").agg(
        F.max("latest").segment.alias("segment"),
        (F.sum("sales") == 1).alias("bought_once"),
        (F.max("sales") >= 2).alias("has_loyal_window"),
        (F.min("day") < F.max("day")).alias("returned"),
        F.sum("spend").alias("spend"),
    )
    return clients.groupBy("segment").agg(
        F.count("*").alias("nb_clients"),
        F.count_if("bought_once").alias("nb_one_time"),
        F.count_if("has_loyal_window").alias("nb_with_loyal_window"),
        F.count_if("returned").alias("nb_returning"),
        (F.count_if("returned") / F.count("*")).alias("repeat_rate"),
        sum_or_zero(F.when(F.col("returned"), F.col("spend"))).alias("ca_returning"),
    )


def recency_frequency_spend(
    bronze: DataFrame, today: date, spend_agg: Column
) -> DataFrame:
    """Compute each client's days since last sale (at least 0), sale count and spend aggregated by ``spend_agg``."""
    days_since_last_sale = F.datediff(F.lit(today), utc_date(F.max("timestamp_event")))
    return (
        timed_sales(bronze, "client_id")
        .groupBy("client_id")
        .agg(
            F.greatest(days_since_last_sale, F.lit(0)).alias("recency_days"),
            F.count("*").alias("nb_achats"),
            F.zeroifnull(spend_agg).alias("total_depense"),
        )
    )


def rfm_scores(bronze: DataFrame, today: date) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the exact fraction of clients that rank strictly lower.

    Only distinct values are ranked, and only each score's lower bound is collected and compared with client rows.
    This avoids skew when many clients share a value.
    """
    clients = materialize(
        recency_frequency_spend(bronze, today, sum_in_cents("montant") / 100)
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("nb_achats"),
        "m_score": F.col("total_depense"),
    }
    metric_values = clients.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    histogram = (
        metric_values.unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = with_preceding_aggregates(
        with_range_blocks(histogram, ["name", "merit"]),
        keys=["name"],
        order=["merit"],
        block=F.col("block"),
        sums={"worse": F.col("count")},
    )
    score = 1 + F.expr(f"{SCORE_CLASSES} * worse DIV {max(clients.count(), 1)}")
    thresholds = (
        ranked.groupBy("name", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = (
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.name == name
        )
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return clients.withColumns({name: build_score_column(name) for name in metrics})


def classify_clients_abc(
    bronze: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank clients with positive spend and assign class A, B or C by the revenue share of all higher-ranked clients."""
    order = [F.desc("cents"), F.asc("client_id")]
    # One client's cents are exact as a double, but 100 times the grand total may not be, so use a decimal.
    cents = sum_in_cents("montant").cast("decimal(30,0)").alias("cents")
    client_spend = timed_sales(bronze, "client_id").groupBy("client_id").agg(cents)
    clients = with_range_blocks(client_spend.filter(F.col("cents") > 0), order)
    total = F.lit(clients.agg(F.sum("cents")).first()[0] or 1)
    ranked = with_preceding_aggregates(
        clients,
        order=order,
        block=F.col("block"),
        sums={"clients_ahead": F.lit(1), "cents_ahead": F.col("cents")},
    )
    prior_cents = F.col("cents_ahead")
    revenue_class = F.when(100 * prior_cents < a_percent * total, "A").when(
        100 * prior_cents < b_percent * total, "B"
    )
    return ranked.select(
        "client_id",
        (F.col("cents").cast("double") / 100).alias("total_depense"),
        (F.col("clients_ahead") + 1).alias("row_no"),
        ((prior_cents + F.col("cents")).cast("double") / total).alias(
            "cumulative_share"
        ),
        revenue_class.otherwise("C").alias("revenue_class"),
    )


def cohort_retention(bronze: DataFrame) -> DataFrame:
    """Group clients into cohorts by first purchase week and compute retention and revenue for each active week."""
    weekly_spend = (
        timed_sales(bronze, "client_id")
        .groupBy("client_id", utc_week("timestamp_event").alias("week"))
        .agg(F.sum("montant").alias("spend"))
    )
    cohort_activity = (
        weekly_spend.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("client_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_clients"), F.sum("spend").alias("ca_total"))
    )
    # Every client in a cohort is active in its first week, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_clients",
        (F.col("active_clients") / cohort_size).alias("retention"),
        "ca_total",
    )
