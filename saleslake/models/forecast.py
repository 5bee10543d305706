"""Forecast one week of hourly revenue from weekly and daily seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    to_micros,
    utc_midnight,
    period_index,
)


def forecast_hourly_revenue(bronze: DataFrame, start_date: date) -> DataFrame:
    """Forecast 168 hours from ``start_date`` using all earlier sales, alongside actual and prior-week revenue.

    Each forecast is the median revenue for that day of the week times the median share for that hour of the day.
    Medians are robust to spikes and outages. Days with no sales are treated as missing data rather than zero revenue.
    """
    start_day = (utc_midnight(start_date) - EPOCH) // DAY
    day = F.col("day")
    daily_revenue = (
        bronze.filter(F.col("timestamp_event") < utc_midnight(start_date + 7 * DAY))
        .groupBy(period_index("timestamp_event", HOUR).alias("hour"))
        .agg(F.sum("montant").alias("revenue"))
        .groupBy(F.floor(F.col("hour") / 24).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "revenue"))).alias(
                "by_hour"
            ),
            F.zeroifnull(F.sum("revenue")).alias("day_total"),
        )
    )
    date_spine = bronze.sparkSession.range(
        start_day - 7, start_day + 7, numPartitions=1
    ).toDF("day")
    is_training = (day < start_day) & F.isnotnull("by_hour")
    hour = F.col("hour")
    weekday_window = Window.partitionBy(F.pmod(day, 7))
    hour_window = Window.partitionBy(F.pmod(hour, 24))
    return (
        daily_revenue.join(date_spine, "day", "full")
        .withColumn(
            "level",
            F.median(F.when(is_training, F.col("day_total"))).over(weekday_window),
        )
        .withColumn("hour", F.explode(F.sequence(day * 24, day * 24 + 23)))
        .withColumn("ca_horaire", F.zeroifnull(F.col("by_hour")[hour]))
        .withColumn(
            "share",
            F.median(F.when(is_training, F.try_divide("ca_horaire", "level"))).over(
                hour_window
            ),
        )
        .withColumn(
            "ca_week_before", F.lag("ca_horaire", 7).over(hour_window.orderBy(hour))
        )
        .filter(day >= start_day)
        .select(
            F.timestamp_micros(hour * to_micros(HOUR)).alias("heure"),
            "ca_horaire",
            "ca_week_before",
            F.greatest(F.col("level") * F.col("share"), F.lit(0.0)).alias(
                "ca_forecast"
            ),
        )
    )
