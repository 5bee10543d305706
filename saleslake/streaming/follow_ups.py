"""Aggregate each client's follow-up sales in the minutes after a high-value (trigger) purchase.

A stream-stream join would emit every trigger/follow-up pair, which is quadratic for a high-volume client, and would
delay results until the watermark advances. Running totals give the same metrics in linear time, after every batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, TimestampType

from saleslake.functions.money import HIGH_VALUE_THRESHOLD
from saleslake.functions.times import MINUTE, to_micros, shift_timestamp, utc_date
from saleslake.operators.bronze import timed_sales
from saleslake.operators.joins import fits_broadcast
from saleslake.schemas import layout
from saleslake.session import cached
from saleslake.sources.conditions import (
    build_partition_predicate,
    build_time_range_predicate,
)
from saleslake.sources.tables import Delivery, MutableTable
from saleslake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_foreach_batch,
)

CLIENT_ACTIVITY_SCHEMA = layout(
    client_id=LongType(),
    at=TimestampType(),
    sales=LongType(),
    spend=DoubleType(),
    is_trigger=BooleanType(),
    batch=LongType(),
    day=DateType(),
)
TRIGGER_KEY_COLUMNS = ["client_id", "trigger_time"]
MATCHES_SCHEMA = layout(
    client_id=LongType(),
    trigger_time=TimestampType(),
    nb_follow_ups=LongType(),
    first_follow_up=TimestampType(),
    montant_follow_ups=DoubleType(),
)


def start_follow_ups(
    sales_df: DataFrame,
    activity_table: MutableTable,
    matches_table: MutableTable,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    threshold: float = HIGH_VALUE_THRESHOLD,
    lookahead: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Start a query that matches each purchase above ``threshold`` to its client's sales up to ``lookahead`` later.

    Sales may arrive out of order. ``activity_table`` stores each client's purchase history, and ``matches_table`` has
    one row per trigger purchase with follow-ups. Each micro-batch reads both tables only around the hours of its own
    sales and upserts the affected triggers.
    """
    activity_table.ensure(CLIENT_ACTIVITY_SCHEMA, "day")
    matches_table.ensure(MATCHES_SCHEMA)

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        aggregated_df = batch_df.groupBy("client_id", "at").agg(
            F.count("*").alias("sales"),
            F.sum("montant").alias("spend"),
            F.max(F.col("montant") > threshold).alias("is_trigger"),
        )
        with cached(aggregated_df) as incoming_df:
            metadata_columns = {
                "batch": F.lit(delivery.number).cast("bigint"),
                "day": utc_date("at"),
            }
            activity_table.append(incoming_df.withColumns(metadata_columns), delivery)
            bucketed_df = _get_affected_buckets(
                incoming_df, activity_table.read(), lookahead
            )
            with cached(
                _aggregate_follow_ups(bucketed_df, changed_by=delivery.number)
            ) as updates_df:
                predicate = build_time_range_predicate(
                    updates_df, "trigger_time", "trigger_time"
                )
                matches_table.rewrite(
                    predicate,
                    lambda df: df.join(
                        updates_df, TRIGGER_KEY_COLUMNS, "anti"
                    ).unionByName(updates_df),
                    delivery,
                )

    input_df = timed_sales(sales_df, "client_id").select(
        "client_id", F.col("timestamp_event").alias("at"), "montant"
    )
    return start_foreach_batch(input_df, process_batch, checkpoint, trigger)


def _get_affected_buckets(
    incoming_df: DataFrame, activity_df: DataFrame, lookahead: timedelta
) -> DataFrame:
    """Return bucketed activity that includes at least every row of the time buckets affected by ``incoming_df``.

    Small batches select just those buckets with a broadcast semi join, which avoids shuffling the history. Large
    batches read the full hours around them.
    """
    date_range = F.sequence(
        utc_date(shift_timestamp("at", -2 * lookahead)),
        utc_date(shift_timestamp("at", 2 * lookahead)),
    )
    day_predicate = build_partition_predicate(
        incoming_df.select(F.explode(date_range).alias("day")), "day"
    )
    bucketed_df = _assign_time_buckets(
        activity_df.filter(day_predicate).filter(
            build_time_range_predicate(incoming_df, "at", "at", 2 * lookahead)
        ),
        lookahead,
    )
    keys_df = _assign_time_buckets(incoming_df, lookahead).select("client_id", "slot")
    return (
        bucketed_df.join(F.broadcast(keys_df), keys_df.columns, "semi")
        if fits_broadcast(keys_df)
        else bucketed_df
    )


def _assign_time_buckets(df: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Assign each row to its own time bucket and, with ``is_next`` set, to the preceding bucket."""
    offset = F.pmod(F.unix_micros("at"), to_micros(bucket_size))
    bucket = (
        F.unix_micros("at")
        - offset
        - F.col("is_next").cast("bigint") * to_micros(bucket_size)
    )
    return df.withColumn("is_next", F.explode(F.lit([False, True]))).withColumns(
        {"slot": bucket, "offset": offset}
    )


def _aggregate_follow_ups(bucketed_df: DataFrame, changed_by: int) -> DataFrame:
    """Compute follow-up metrics for triggers that arrived or gained a follow-up in the batch with ID ``changed_by``.

    A trigger's follow-up window covers the rest of its own bucket and the next bucket up to the same offset.
    """
    bucket_window = Window.partitionBy("client_id", "slot")
    after_offset = bucket_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    up_to_offset = bucket_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggs = {"sales": F.sum, "spend": F.sum, "at": F.min, "batch": F.max}
    is_next = F.col("is_next")
    own_bucket_aggs = {
        f"own_{name}": agg(F.when(~is_next, F.col(name))).over(after_offset)
        for name, agg in aggs.items()
    }
    next_bucket_aggs = {
        f"next_{name}": agg(F.when(is_next, F.col(name))).over(up_to_offset)
        for name, agg in aggs.items()
    }
    triggers_df = (
        bucketed_df.withColumns(own_bucket_aggs)
        .filter(F.col("is_trigger") | is_next)
        .withColumns(next_bucket_aggs)
        .filter(
            ~is_next & (F.greatest("batch", "own_batch", "next_batch") == changed_by)
        )
        # Deduplicate: each (client, timestamp) has one row per contributing batch, all with the same metrics.
        .dropDuplicates(["client_id", "slot", "at"])
    )

    def sum_buckets(name: str) -> Column:
        own_total = F.col(f"own_{name}")
        next_total = F.col(f"next_{name}")
        return F.coalesce(own_total + next_total, own_total, next_total)

    return triggers_df.filter(sum_buckets("sales").isNotNull()).select(
        "client_id",
        F.col("at").alias("trigger_time"),
        sum_buckets("sales").alias("nb_follow_ups"),
        F.coalesce("own_at", "next_at").alias("first_follow_up"),
        sum_buckets("spend").alias("montant_follow_ups"),
    )
