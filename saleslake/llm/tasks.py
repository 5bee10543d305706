"""Helpers for applying functions to Arrow batches in Spark tasks, slicing the batches to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleslake.llm.arrays import chunk_by_size, list_lengths, run_starts
from saleslake.session import new_scratch_dir
from saleslake.sources.locations import Location

type Columns = dict[str, np.ndarray | pa.Array | list]
type BatchFunction = Callable[[pa.RecordBatch], Columns]

# Intermediate arrays are tens of times larger than the input text. At this size most of them fit in the CPU cache.
SLICE_BYTES = 1 << 18


def with_computed_columns(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    *,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``func`` to slices of the named ``inputs``.

    Existing columns of the same name are overwritten. All other columns stay in the JVM, unchanged.
    """
    ship_library(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    input_names = list(inputs)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            batch = pa.record_batch(
                list(arrays) if len(input_names) > 1 else [arrays], input_names
            )
            for batch_slice in split_batch(batch, slice_bytes):
                yield _to_record_batch(
                    func(batch_slice), arrow_schema
                ).to_struct_array()

    # Marked non-deterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    compute_udf = F.arrow_udf(compute, schema).asNondeterministic()
    struct_col = unique_column_name(df, "computed")
    fields = {name: F.col(struct_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(struct_col, compute_udf(*inputs.values()))
        .withColumns(fields)
        .drop(struct_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the iterator of Arrow batches in each partition of ``df``."""
    ship_library(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_slices(
    df: DataFrame, func: BatchFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. Each call may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: (
            func(batch_slice)
            for batch in batches
            for batch_slice in split_batch(batch, slice_bytes)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: BatchFunction, schema: str, rows: int
) -> DataFrame:
    """Group ``df`` by ``key`` and apply ``func`` to batches of complete groups, about ``rows`` rows per batch.

    ``key`` must be numeric and non-null. The caller is responsible for bounding the group size.
    """
    partitioned = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        partitioned,
        lambda batches: map(func, rebatch_by_group(batches, key, rows)),
        schema,
    )


def split_batch(batch: pa.RecordBatch, limit: int) -> list[pa.RecordBatch]:
    """Split ``batch`` at row boundaries into slices of about ``limit`` bytes."""
    row_bytes = np.full(len(batch), 64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_bytes += 8 * list_lengths(column)
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    return [batch[row_slice] for row_slice in chunk_by_size(row_bytes, limit)]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input so that no group spans multiple batches. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_starts(batch[key].to_numpy())
        for group_slice in chunk_by_size(np.diff(group_starts), rows):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that tasks can import it even where it is not installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{new_scratch_dir(spark, package_dir.name)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, arrow_schema)
