"""Helpers for feeding a stream in batches and injecting failures between the sink and checkpoint commits."""

import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saleslake.sources.parquet import ParquetTable
from saleslake.streaming.runner import run


@contextmanager
def crash_after(table: ParquetTable, write: str) -> Iterator[None]:
    """Fail the stream after a batch is written to ``table`` but before it is committed to the checkpoint."""

    def write_and_crash(*args) -> None:
        getattr(ParquetTable, write)(table, *args)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(table, write, write_and_crash)
        yield


def remove_last_checkpoint_commit(checkpoint: str) -> None:
    """Delete the latest commit log entry to simulate a crash between the sink commit and the checkpoint commit."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def split_randomly(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split ``df`` randomly into ``num_splits`` DataFrames, ignoring event time."""
    arrow_table = df.toArrow()
    shuffled_indices = random.Random(5).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        df.sparkSession.createDataFrame(
            arrow_table.take(shuffled_indices[i::num_splits]), df.schema
        )
        for i in range(num_splits)
    ]


def run_stream_with_crash(
    batches: list[DataFrame],
    add_batch: Callable[[DataFrame], None],
    start_stream: Callable[[], StreamingQuery],
    output_table: ParquetTable,
    write: str,
) -> None:
    """Stream the batches one at a time, restarting in between. The second crashes after its write and is retried."""
    for index, batch_df in enumerate(batches):
        add_batch(batch_df)
        if index == 1:
            with crash_after(output_table, write):
                run(start_stream())
        run(start_stream())
