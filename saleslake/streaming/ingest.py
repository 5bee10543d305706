"""Ingestion streams that load the topic into Bronze, or route valid and invalid messages to separate tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from saleslake.operators.bronze import build_bronze_rows, enrich_bronze
from saleslake.operators.messages import validate_messages
from saleslake.schemas import (
    BRONZE_SCHEMA,
    BRONZE_PARTITION_COLUMN,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    layout,
)
from saleslake.sources.tables import MutableTable, Table
from saleslake.sources.topics import Topic
from saleslake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
    run,
    start_append_stream,
)

QUARANTINE_SCHEMA = layout(MESSAGE_SCHEMA, reason=StringType())


def start_bronze(
    topic: Topic,
    bronze: Table,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    *,
    from_end: bool = False,
) -> StreamingQuery:
    """Append one Bronze row per message, tolerating malformed messages and lost offsets.

    The table schema determines which fields are read, and may include the message's partition, offset and timestamp.
    With ``from_end``, the first run skips the messages already on the topic; restarts always resume from the
    checkpoint. There is no shuffle: each task writes the messages it reads.
    """
    table_schema = bronze.schema
    metadata_columns = [
        name for name in MESSAGE_SCHEMA.names if name in table_schema.names
    ]
    derived_columns = {*BRONZE_SCHEMA.names, *metadata_columns} - set(
        PAYLOAD_SCHEMA.names
    )
    payload_schema = StructType(
        [field for field in table_schema if field.name not in derived_columns]
    )

    def start_stream(messages_df: DataFrame, stream_trigger: Trigger) -> StreamingQuery:
        return start_append_stream(
            build_bronze_rows(messages_df, payload_schema, metadata_columns),
            bronze,
            checkpoint,
            stream_trigger,
        )

    if not from_end:
        return start_stream(topic.read_stream(), trigger)
    return start_stream(
        topic.read_stream_from_end(
            checkpoint,
            lambda skipped_df: run(start_stream(skipped_df, AVAILABLE_NOW_TRIGGER)),
        ),
        trigger,
    )


def start_quarantine(
    topic: Topic,
    accepted: MutableTable,
    quarantine: MutableTable,
    checkpoint_root: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> list[StreamingQuery]:
    """Append valid sales to ``accepted`` in the Bronze schema, and invalid messages to ``quarantine`` as raw bytes.

    Each table has its own stream and checkpoint under ``checkpoint_root``, so a failure in one cannot duplicate rows
    in the other.
    """
    accepted.ensure(BRONZE_SCHEMA, BRONZE_PARTITION_COLUMN)
    quarantine.ensure(QUARANTINE_SCHEMA)
    messages_df = validate_messages(topic.read_stream())
    accepted_df = enrich_bronze(messages_df.filter(F.isnull("reason")).select("sale.*"))
    rejected_df = messages_df.filter(F.isnotnull("reason")).select(
        QUARANTINE_SCHEMA.names
    )
    with ExitStack() as on_failure:
        accepted_query = start_append_stream(
            accepted_df, accepted, f"{checkpoint_root}/accepted", trigger
        )
        on_failure.callback(accepted_query.stop)
        rejected_query = start_append_stream(
            rejected_df, quarantine, f"{checkpoint_root}/rejected", trigger
        )
        on_failure.pop_all()
    return [accepted_query, rejected_query]
