"""Helpers for starting and awaiting streaming queries."""

import logging
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from saleslake.functions.times import format_interval
from saleslake.session import use_default_settings, is_local, get_shuffle_partitions
from saleslake.sources.locations import Location
from saleslake.sources.tables import (
    PARQUET_SETTINGS,
    Delivery,
    Table,
    get_listing_settings,
)

logger = logging.getLogger(__name__)

# Keyword arguments for ``DataStreamWriter.trigger``, which controls when micro-batches run.
Trigger = Mapping[str, str | bool]
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

STREAM_SETTINGS = {
    **PARQUET_SETTINGS,
    # Keep window state on executor disk rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition first, so a hot client key is reduced to a few rows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Without Hadoop's native library, the default checkpoint file manager spawns a process for every local rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def every(interval: timedelta) -> Trigger:
    """Return a trigger that runs one batch per ``interval`` until stopped. Longer intervals give fewer, larger files."""
    return {"processingTime": format_interval(interval)}


def start_append_stream(
    stream_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Append the rows of ``stream_df`` to ``table`` as they are finalized."""
    return _start_query(
        stream_df.sparkSession,
        table.sink(stream_df, checkpoint).outputMode("append"),
        checkpoint,
        trigger,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Delivery], None],
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and the ``Delivery`` that tables use as its idempotency key.

    For stateful streams, ``process_batch`` must consume the whole batch, because that is what commits the state.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            batch_df, Delivery.of_batch(batch_df, batch_id)
        )
    )
    return _start_query(
        stream_df.sparkSession, writer.outputMode(output_mode), checkpoint, trigger
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start the query with the default streaming settings.

    The first run permanently fixes the number of state partitions: at least one per core, unless the session sets it.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, get_shuffle_partitions(spark))
    )
    settings = {
        **STREAM_SETTINGS,
        **get_listing_settings(spark),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    if Location(spark, checkpoint).is_on_local_disk():
        settings |= LOCAL_CHECKPOINT_SETTINGS
    with use_default_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    logger.info("Started stream %s on the checkpoint %s.", query.id, checkpoint)
    return query


def run(query: StreamingQuery, *other_queries: StreamingQuery) -> StreamingQuery:
    """Block until all queries terminate, one fails or the wait is interrupted; then stop all and return the first.

    Query failures are raised here. A stopped query can resume from its checkpoint.
    """
    streams = [query, *other_queries]
    try:
        # Poll with a short timeout so that Python can handle interrupts.
        while not all([stream.awaitTermination(1) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()
    return query


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until each running query, in order, has processed all currently available input."""
    for query in queries:
        # The first wait can return early on a source poll that began before this call; the second cannot.
        query.processAllAvailable()
        query.processAllAvailable()
