"""Revenue breakdowns by country, segment and product, and daily and hourly time series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import sum_in_cents, sum_or_zero
from saleslake.functions.times import (
    DAY,
    HOUR,
    to_micros,
    utc_midnight,
    period_index,
    period_start,
    utc_date,
    utc_week,
)
from saleslake.operators.bronze import timed_sales
from saleslake.operators.directory import product_attributes
from saleslake.operators.joins import null_safe_join_condition
from saleslake.session import materialize

CUBE_DIMENSIONS = ["pays", "segment", "categorie"]


def revenue_cube(bronze: DataFrame) -> DataFrame:
    """Build a cube of sales, distinct clients and revenue by country, segment and category, including subtotals.

    ``rolled_up`` is the grouping ID bitmask (4 = country, 2 = segment, 1 = category), which distinguishes subtotals
    from nulls in the data. Sales are pre-aggregated per client before being expanded into the eight grouping sets.
    """
    per_client = (
        timed_sales(bronze)
        .groupBy(*CUBE_DIMENSIONS, "client_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantite").alias("units"),
            F.sum("montant").alias("revenue"),
            F.count("montant").alias("amounts"),
        )
    )
    cube = per_client.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("sales").alias("nb_achats"),
        F.count_distinct("client_id").alias("nb_clients"),
        F.sum("units").alias("total_quantite"),
        F.sum("revenue").alias("ca_total"),
        F.try_divide(F.sum("revenue"), F.sum("amounts")).alias("montant_moyen"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def top_products_by_country(
    bronze: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by revenue in each country, with their share of that country's revenue."""
    revenue = materialize(
        timed_sales(bronze, "produit_id", "montant")
        .groupBy("pays", "produit_id")
        .agg(sum_in_cents("montant").alias("cents"), F.count("*").alias("nb_achats"))
    )
    rank = F.row_number().over(
        Window.partitionBy("pays").orderBy(F.desc("cents"), "produit_id")
    )
    top_products = revenue.withColumn("row_no", rank).filter(F.col("row_no") <= count)
    country_totals = revenue.groupBy("pays").agg(F.sum("cents").alias("country_cents"))
    return (
        top_products.alias("best")
        .join(
            country_totals.alias("countries"),
            null_safe_join_condition("best", "countries", ["pays"]),
        )
        .join(product_attributes(products), "produit_id", "left")
        .select(
            "best.pays",
            "row_no",
            "produit_id",
            "produit_nom",
            (F.col("cents") / 100).alias("ca_total"),
            "nb_achats",
            F.when(
                F.col("country_cents") > 0, F.col("cents") / F.col("country_cents")
            ).alias("share"),
        )
    )


def daily_growth(bronze: DataFrame, last_day: date, days: int = 28) -> DataFrame:
    """Return daily revenue per country for the ``days`` ending on ``last_day``, zero-filling days without sales.

    Also includes the 7-day moving average, the week-over-week ratio and the running total.
    """
    first_day = last_day - (days - 1) * DAY
    lookback_start = first_day - 7 * DAY
    day = utc_date("timestamp_event")
    # Out-of-range dates form one null group per country, so that countries without recent sales still appear.
    daily = (
        timed_sales(bronze)
        .groupBy(
            "pays", F.when(day.between(lookback_start, last_day), day).alias("day")
        )
        .agg(
            F.struct(
                F.count("*").alias("sales"), sum_in_cents("montant").alias("cents")
            ).alias("figures")
        )
    )
    entries = F.collect_list(F.when(F.isnotnull("day"), F.struct("day", "figures")))
    per_country = daily.groupBy("pays").agg(F.map_from_entries(entries).alias("by_day"))
    metrics = F.try_element_at("by_day", "sale_date")
    filled = per_country.withColumn(
        "sale_date", F.explode(F.sequence(F.lit(lookback_start), F.lit(last_day)))
    ).select(
        "pays",
        "sale_date",
        F.zeroifnull(metrics.sales).alias("nb_achats"),
        F.zeroifnull(metrics.cents).alias("cents"),
    )

    country_window = Window.partitionBy("pays").orderBy("sale_date")
    in_report_range = F.col("sale_date") >= first_day
    previous_week_cents = F.lag("cents", 7).over(country_window)
    return filled.select(
        "pays",
        "sale_date",
        "nb_achats",
        (F.col("cents") / 100).alias("ca_jour"),
        (F.avg("cents").over(country_window.rowsBetween(-6, 0)) / 100).alias(
            "ca_moyen_7j"
        ),
        F.when(previous_week_cents > 0, F.col("cents") / previous_week_cents).alias(
            "ratio_7j"
        ),
        (
            F.sum(F.when(in_report_range, F.col("cents"))).over(country_window) / 100
        ).alias("ca_cumule"),
    ).filter(in_report_range)


def weekly_drivers(bronze: DataFrame, last_day: date, weeks: int = 4) -> DataFrame:
    """Decompose each category's week-over-week revenue change for the ``weeks`` up to ``last_day``.

    The change is the sum of four effects. Products sold in both weeks contribute a volume effect (the change in units
    at the previous average price) and a price effect (the remainder). New products add their revenue and lost products
    subtract theirs. Only sales with a product ID, an amount and a positive quantity are included.
    """
    last_week = last_day - last_day.weekday() * DAY
    first_week = last_week - 7 * (weeks - 1) * DAY
    start = utc_midnight(first_week - 7 * DAY)
    end = utc_midnight(last_day + DAY)
    weekly_sales = (
        timed_sales(bronze, "produit_id", "montant")
        .filter(
            (F.col("quantite") > 0)
            & (F.col("timestamp_event") >= start)
            & (F.col("timestamp_event") < end)
        )
        .groupBy(utc_week("timestamp_event").alias("week"), "categorie", "produit_id")
        .agg(F.sum("quantite").alias("units"), F.sum("montant").alias("revenue"))
    )
    # Emit each row twice: once for its own week and once as the baseline for the following week.
    is_current_week = F.col("week") == F.col("week_start")
    week_over_week = (
        weekly_sales.withColumn(
            "week_start", F.explode(F.array("week", F.date_add("week", 7)))
        )
        .filter(F.col("week_start").between(first_week, last_week))
        .groupBy("week_start", "categorie", "produit_id")
        .agg(
            *(
                F.sum(F.when(is_current_week, F.col(name))).alias(name)
                for name in ("units", "revenue")
            ),
            *(
                F.sum(F.when(~is_current_week, F.col(name))).alias(f"{name}_before")
                for name in ("units", "revenue")
            ),
        )
    )
    revenue = F.col("revenue")
    previous_revenue = F.col("revenue_before")
    revenue_at_previous_price = (
        F.col("units") * previous_revenue / F.col("units_before")
    )
    return week_over_week.groupBy("week_start", "categorie").agg(
        sum_or_zero(previous_revenue).alias("ca_before"),
        sum_or_zero(revenue).alias("ca_total"),
        sum_or_zero(revenue_at_previous_price - previous_revenue).alias(
            "volume_effect"
        ),
        sum_or_zero(revenue - revenue_at_previous_price).alias("price_effect"),
        sum_or_zero(F.when(previous_revenue.isNull(), revenue)).alias(
            "new_products_effect"
        ),
        sum_or_zero(F.when(revenue.isNull(), -previous_revenue)).alias(
            "lost_products_effect"
        ),
    )


def hourly_series(
    bronze: DataFrame, first_day: date, last_day: date, **aggs: Column
) -> DataFrame:
    """Compute ``aggs`` for every hour (``heure``) from ``first_day`` through ``last_day``, zero-filling empty hours."""
    start = utc_midnight(first_day)
    end = utc_midnight(last_day + DAY)
    hourly_sales = (
        bronze.filter(
            (F.col("timestamp_event") >= start) & (F.col("timestamp_event") < end)
        )
        .groupBy(period_start("timestamp_event", HOUR).alias("heure"))
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    hours = bronze.sparkSession.range((end - start) // HOUR, numPartitions=1).select(
        F.timestamp_micros(
            F.unix_micros(F.lit(start)) + F.col("id") * to_micros(HOUR)
        ).alias("heure")
    )
    return hours.join(hourly_sales, "heure", "left").select(
        "heure", *(F.zeroifnull(name).alias(name) for name in aggs)
    )


def hourly_anomalies(
    bronze: DataFrame,
    last_day: date,
    days: int = 28,
    baseline_days: int = 21,
    tolerance: float = 5,
) -> DataFrame:
    """Detect anomalies by comparing each hour's revenue with the same hour of the preceding ``baseline_days``.

    An hour is high or low if it is more than ``tolerance`` median absolute deviations from the baseline median.
    """
    first_day = last_day - (days - 1) * DAY
    series = hourly_series(
        bronze, first_day - baseline_days * DAY, last_day, cents=sum_in_cents("montant")
    )
    hour_of_day_window = Window.partitionBy(
        F.pmod(period_index("heure", HOUR), 24)
    ).orderBy("heure")
    with_baseline = (
        series.withColumn(
            "usual",
            F.collect_list("cents").over(
                hour_of_day_window.rowsBetween(-baseline_days, -1)
            ),
        )
        .filter(F.col("heure") >= utc_midnight(first_day))
        .withColumn("median", _median(F.col("usual"), baseline_days))
        .withColumn(
            "mad",
            _median(
                F.transform("usual", lambda cents: F.abs(cents - F.col("median"))),
                baseline_days,
            ),
        )
    )
    delta = F.col("cents") - F.col("median")
    threshold = tolerance * F.col("mad")
    label = (
        F.when(F.col("mad") == 0, "unknown")
        .when(delta > threshold, "high")
        .when(delta < -threshold, "low")
    )
    return with_baseline.select(
        "heure",
        (F.col("cents") / 100).alias("ca_horaire"),
        (F.col("median") / 100).alias("ca_median"),
        (F.col("mad") / 100).alias("ca_mad"),
        label.otherwise("normal").alias("verdict"),
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
