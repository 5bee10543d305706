"""Bronze layer transformations: payload enrichment, time-based filtering and deduplication."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.functions.times import (
    collect_timestamp,
    utc_midnight,
    parse_timestamp,
    sql_timestamp_literal,
    utc_date,
)
from saleslake.operators.joins import fits_broadcast
from saleslake.operators.messages import parse_sales
from saleslake.schemas import BRONZE_SCHEMA, PAYLOAD_SCHEMA
from saleslake.session import materialize


def enrich_bronze(sales: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add event time, ingestion time (the batch timestamp by default) and the day partition key to payloads."""
    return sales.withColumns(
        {
            "timestamp_event": parse_timestamp(F.col("timestamp")),
            "date_ingestion": (
                F.lit(ingested_at) if ingested_at else F.current_timestamp()
            ),
            "jour": day_key(),
        }
    )


def day_key() -> Column:
    """Return the partition key: the first 10 characters of the raw timestamp, even if they are not a valid date.

    Values unsafe as partition directory names become null, so no message can fail ingestion or be skipped by readers.
    """
    day = F.substring("timestamp", 1, 10)
    return F.when(~day.isin("", "._COPYING_") & ~day.contains("\0"), day)


def build_bronze_rows(
    messages: DataFrame,
    schema: StructType = PAYLOAD_SCHEMA,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one Bronze row per batch or streaming message, without filtering or deduplication."""
    return enrich_bronze(parse_sales(messages, schema, keep_cols))


def timed_sales(bronze: DataFrame, *required_cols: str) -> DataFrame:
    """Return the rows where the event time and all ``required_cols`` are non-null."""
    return bronze.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in ("timestamp_event", *required_cols)
        )
    )


def get_latest_ingestion_time(bronze: DataFrame) -> datetime:
    """Return the latest ingestion time as the data's reference time, or the current time if there is none."""
    return collect_timestamp(bronze, F.max("date_ingestion")) or datetime.now(UTC)


def bronze_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the Bronze rows ingested at or before ``as_of``, regardless of event time."""
    return bronze.filter(F.col("date_ingestion") <= as_of)


def daily_totals_as_of(
    bronze: DataFrame, now: datetime, days_back: tuple[int, ...] = (0, 1, 7, 28)
) -> DataFrame:
    """Compute daily row counts and revenue as of each ``days_back`` offset from ``now``, in a single scan."""
    cutoffs = {days: now - timedelta(days=days) for days in days_back}
    oldest_snapshot = F.coalesce(
        *(
            F.when(F.col("date_ingestion") <= cutoffs[days], days)
            for days in sorted(cutoffs, reverse=True)
        )
    )
    incremental_totals = (
        bronze_as_of(bronze, max(cutoffs.values()))
        .groupBy("jour", oldest_snapshot.alias("oldest_version"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("montant").alias("amount"),
            F.max("timestamp_event").alias("last"),
        )
    )
    snapshots = [
        F.struct(F.lit(days).alias("days_back"), F.lit(ts).alias("as_of"))
        for days, ts in cutoffs.items()
    ]
    return (
        incremental_totals.select("*", F.inline(F.array(*snapshots)))
        .filter(F.col("days_back") <= F.col("oldest_version"))
        .groupBy("days_back", "jour", "as_of")
        .agg(
            F.sum("rows").alias("nb_rows"),
            F.sum("amount").alias("total_montant"),
            F.max("last").alias("last_event"),
        )
    )


def drop_empty_payloads(df: DataFrame) -> DataFrame:
    """Drop rows whose payload fields are all null."""
    return df.dropna(how="all", subset=PAYLOAD_SCHEMA.names)


def deduplicate_sales(bronze: DataFrame) -> DataFrame:
    """Keep the first-ingested record of each sale, adding its occurrence count and latest ingestion time.

    Producers reuse ``vente_id``, so the deduplication key is the full payload. Duplicates are combined map-side,
    before the shuffle.
    """
    ingestion_order = F.struct(
        "date_ingestion",
        F.isnull("timestamp_event").alias("no_event_time"),
        "timestamp_event",
        F.isnull("jour").alias("no_day"),
        "jour",
    )
    sales = (
        drop_empty_payloads(bronze)
        .groupBy(PAYLOAD_SCHEMA.names)
        .agg(
            F.min(ingestion_order).alias("first"),
            F.count("*").alias("nb_copies"),
            F.max("date_ingestion").alias("last_ingestion"),
        )
    )
    return sales.select("*", "first.*").select(
        *BRONZE_SCHEMA.names, "nb_copies", "last_ingestion"
    )


def unseen_sales(incoming: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the distinct payloads in ``incoming`` that are not already in ``bronze``, excluding all-null payloads.

    Identical payloads share a day key, so the scan is pruned to the partitions of the incoming days.
    """
    candidates = materialize(drop_empty_payloads(incoming.select(PAYLOAD_SCHEMA.names)))
    days = [
        day
        for (day,) in candidates.select(day_key().alias("jour"))
        .dropna()
        .distinct()
        .collect()
    ]
    existing = bronze.filter(F.col("jour").isin(days) | F.isnull("jour")).select(
        PAYLOAD_SCHEMA.names
    )
    times = candidates.select(F.col("timestamp").alias("candidate_time")).distinct()
    if fits_broadcast(times):
        # Existing rows with other timestamps cannot match, so filter them out before the shuffle.
        existing = existing.join(
            F.broadcast(times),
            F.col("timestamp").eqNullSafe(F.col("candidate_time")),
            "left_semi",
        )
    return (
        candidates.withColumn("is_stored", F.lit(False))
        .unionByName(existing.withColumn("is_stored", F.lit(True)))
        .groupBy(PAYLOAD_SCHEMA.names)
        .agg(F.max("is_stored").alias("is_stored"))
        .filter(~F.col("is_stored"))
        .select(PAYLOAD_SCHEMA.names)
    )


def retention_date() -> Column:
    """Return the UTC date used for retention: the event date, falling back to the ingestion date."""
    return utc_date(F.coalesce("timestamp_event", "date_ingestion"))


def retention_predicate(limit: date) -> str:
    """Build a SQL predicate for ``retention_date`` < ``limit`` that supports data skipping on file statistics."""
    cutoff = sql_timestamp_literal(utc_midnight(limit))
    return f"timestamp_event < {cutoff} OR (timestamp_event IS NULL AND date_ingestion < {cutoff})"
