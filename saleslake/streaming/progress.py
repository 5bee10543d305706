"""Persists streaming query progress for every micro-batch. Spark keeps only recent reports, and only in memory."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from saleslake.sources.checkpoints import Checkpoint
from saleslake.sources.locations import literal_pattern

_PROGRESS_DIR = "progress"
_PROGRESS_SCHEMA = """
    batchId bigint, numInputRows bigint, eventTime struct<watermark: timestamp>,
    stateOperators array<struct<numRowsUpdated: bigint, numRowsRemoved: bigint, numRowsDroppedByWatermark: bigint>>
"""
_STATE_METRIC_FIELDS = {
    "nb_updated": "numRowsUpdated",
    "nb_closed": "numRowsRemoved",
    "nb_dropped_late": "numRowsDroppedByWatermark",
}
# Progress reports arrive asynchronously. The context manager waits up to this long for the last one on exit.
_REPORT_TIMEOUT_SECONDS = 60


@contextmanager
def recording_progress(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Save each batch's progress report under ``checkpoint``. Start and stop its stream inside the ``with`` block."""
    recorder = _ProgressRecorder(Checkpoint(spark, checkpoint))
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.await_last_report()
        spark.streams.removeListener(recorder)


def read_stream_metrics(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return one row per recorded batch across all runs: input rows, watermark, and updated, closed and late windows.

    Spark counts late rows after partial aggregation, so ``nb_dropped_late`` counts partial windows, not sales.
    """

    def sum_state_metric(field: str) -> Column:
        return F.aggregate(
            f"stateOperators.{field}",
            F.lit(0).cast("bigint"),
            lambda total, count: total + count,
        )

    progress_dir = Checkpoint(spark, checkpoint) / _PROGRESS_DIR
    progress_df = spark.read.schema(_PROGRESS_SCHEMA).json(
        [literal_pattern(progress_dir.path)] if progress_dir.exists() else []
    )
    return progress_df.select(
        F.col("batchId").alias("batch_id"),
        F.col("numInputRows").alias("nb_rows_read"),
        "eventTime.watermark",
        *(
            sum_state_metric(field).alias(name)
            for name, field in _STATE_METRIC_FIELDS.items()
        ),
    )


class _ProgressRecorder(StreamingQueryListener):
    def __init__(self, checkpoint: Checkpoint):
        self._checkpoint = checkpoint
        self._runs = set()
        self._ended = Condition()

    def onQueryStarted(self, event) -> None:
        if str(event.id) == self._checkpoint.stream_id():
            self._runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # An idle stream also reports progress, without having run a batch.
        if progress.runId in self._runs and "addBatch" in progress.durationMs:
            (self._checkpoint / f"{_PROGRESS_DIR}/{progress.batchId}.json").write_text(
                progress.json
            )

    def onQueryTerminated(self, event) -> None:
        with self._ended:
            self._runs.discard(event.runId)
            self._ended.notify_all()

    def await_last_report(self) -> None:
        with self._ended:
            self._ended.wait_for(lambda: not self._runs, _REPORT_TIMEOUT_SECONDS)
