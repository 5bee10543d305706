"""Bronze table maintenance: schema evolution, message replay and retention."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.functions.times import collect_timestamp
from saleslake.operators.bronze import (
    build_bronze_rows,
    retention_predicate,
    enrich_bronze,
    unseen_sales,
)
from saleslake.operators.joins import null_safe_join_condition
from saleslake.operators.messages import parse_sales
from saleslake.schemas import BRONZE_PARTITION_COLUMN, EXTENDED_PAYLOAD_SCHEMA
from saleslake.sources.tables import Delivery, MutableTable


def append_with_schema_evolution(
    messages_df: DataFrame,
    bronze: MutableTable,
    payload_schema: StructType = EXTENDED_PAYLOAD_SCHEMA,
    delivery: Delivery | None = None,
) -> None:
    """Append messages using a wider ``payload_schema``.

    Existing rows are not rewritten and return null for the new columns.
    """
    bronze.append(
        build_bronze_rows(messages_df, payload_schema), delivery, add_columns=True
    )


def merge_new_sales(messages_df: DataFrame, bronze: MutableTable) -> DataFrame:
    """Insert deduplicated sales that are not already in Bronze, and return the inserted rows as stored."""
    ingested_at = datetime.now(UTC)
    bronze.append(
        enrich_bronze(
            unseen_sales(parse_sales(messages_df), bronze.read()), ingested_at
        )
    )
    return bronze.read().filter(F.col("date_ingestion") == ingested_at)


def archive_expired(bronze: MutableTable, archive: MutableTable, limit: date) -> None:
    """Move rows dated before ``limit`` from Bronze to the archive.

    Rows are copied before they are deleted to prevent data loss. If the job fails between the two steps, a retry skips
    rows that are already archived. This is safe for exact duplicates, which share a batch and always move together.
    """
    archive.ensure(bronze.schema, BRONZE_PARTITION_COLUMN)

    def move_to_archive(expired_df: DataFrame) -> DataFrame:
        if min_ingested_at := collect_timestamp(expired_df, F.min("date_ingestion")):
            copied_df = (
                archive.read()
                .filter(F.col("date_ingestion") >= min_ingested_at)
                .distinct()
            )
            is_copied = null_safe_join_condition("expired", "copied", copied_df.columns)
            archive.append(
                expired_df.alias("expired").join(
                    copied_df.alias("copied"), is_copied, "anti"
                ),
                add_columns=True,
            )
        return expired_df.limit(0)

    bronze.rewrite(retention_predicate(limit), move_to_archive)
