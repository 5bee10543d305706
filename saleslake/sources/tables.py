"""Table interfaces and a basic implementation backed by plain Parquet files."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from saleslake.schemas import layout
from saleslake.session import use_default_settings
from saleslake.sources.checkpoints import Checkpoint
from saleslake.sources.locations import Location, literal_pattern

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Spark's default timestamp encoding has no statistics, which prevents file skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# By default, a file stream silently skips files more than a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {"maxFileAge": "3650000d"}


class TableError(RuntimeError):
    """Raised when a table is missing or unreadable, or the requested change cannot be applied."""


class Delivery(NamedTuple):
    """An idempotency key for a write. ``number`` increases monotonically for each ``source``."""

    source: str
    number: int

    @classmethod
    def of_batch(cls, batch_df: DataFrame, batch_id: int) -> "Delivery":
        """Return the idempotency key for a micro-batch. The key is unchanged when a restart replays the batch."""
        return cls(
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )

    @property
    def label(self) -> str:
        return f"{self.source}#{self.number}"


class Table(ABC):
    """A path-based table that supports batch reads, streaming reads and streaming appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    @property
    def path(self) -> str:
        return self.location.path

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def require(self) -> None:
        """Raise ``TableError`` unless the table exists."""
        if not self.exists():
            raise TableError(
                f"There is no table at {self.path}. Create it, or start the job that writes it, first."
            )

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Return a stream of all past and future appends."""

    @abstractmethod
    def sink(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that appends each micro-batch exactly once. The query must use ``checkpoint``."""


class MutableTable(Table):
    """A table that also supports atomic batch writes. Readers never see a partial commit."""

    def create(
        self,
        schema: StructType,
        partition_by: str | None = None,
        *,
        replace: bool = False,
    ) -> None:
        """Create an empty table with ``schema``. An existing table is replaced only if ``replace`` is set."""
        if not replace:
            self._require_absent()
        self._create(schema, partition_by, rows=None)

    def create_from(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Create a new table from ``rows``."""
        self._require_absent()
        self._create(rows.schema, partition_by, rows)

    def ensure(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self._create(schema, partition_by, rows=None)

    def sink(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a streaming writer, binding the table to a single checkpoint.

        With a different checkpoint, the sink would skip the new stream's batches as duplicates.
        """
        self.require()
        requested = Checkpoint(self.spark, checkpoint)
        registered_path = self._stream_file.read_text()
        if not registered_path and not requested.has_begun():
            self._stream_file.write_text(requested.absolute_path)
        elif registered_path != requested.absolute_path:
            expected = (
                f"the checkpoint {registered_path}"
                if registered_path
                else "a new checkpoint"
            )
            raise TableError(f"A stream into {self.path} must use {expected}.")
        return self._sink(stream_df)

    def stream_watermark(self) -> datetime | None:
        """Return the watermark of the stream that writes to this table, or None if there is no such stream."""
        registered_path = self._stream_file.read_text()
        checkpoint = registered_path and Checkpoint(self.spark, registered_path)
        return checkpoint.watermark() if checkpoint and checkpoint.exists() else None

    def set_aside_replaced(self) -> str | None:
        """Move obsolete files to a sibling archive directory for the table's owner to delete.

        Returns that directory, or None if the table format has its own cleanup mechanism.
        """
        return None

    @property
    def _stream_file(self) -> Location:
        return self.location / "_stream"

    def _require_absent(self) -> None:
        if self.exists():
            raise TableError(f"A table already exists at {self.path}.")

    @abstractmethod
    def _create(
        self, schema: StructType, partition_by: str | None, rows: DataFrame | None
    ) -> None:
        """Create or replace the table, with no stream bound to it."""

    @abstractmethod
    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the format-specific streaming writer."""

    @property
    @abstractmethod
    def partition_by(self) -> str | None:
        """The partition column, if there is one."""

    @property
    @abstractmethod
    def revision(self) -> str:
        """An identifier that changes whenever rows are replaced. Empty if the table has only had appends."""

    @abstractmethod
    def append(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        *,
        add_columns: bool = False,
    ) -> None:
        """Append ``rows``. ``add_columns`` enables schema evolution; new columns are null in existing rows."""

    @abstractmethod
    def rewrite(
        self,
        predicate: str | None,
        transform: Callable[[DataFrame], DataFrame],
        delivery: Delivery | None = None,
    ) -> None:
        """Replace rows matching the SQL ``predicate`` (all, if None) with the result of applying ``transform``."""

    @abstractmethod
    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge small files into files of about ``target_bytes`` without changing the data."""


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` extended with the new columns in ``other``. Raise ``TableError`` on a type mismatch."""
    for column in other:
        if (
            column.name in schema.names
            and schema[column.name].simpleString() != column.simpleString()
        ):
            raise TableError(
                f"The table stores {schema[column.name].simpleString()}, not {column.simpleString()}."
            )
    return layout(
        schema,
        **{
            column.name: column.dataType
            for column in other
            if column.name not in schema.names
        },
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of ``rows`` to match ``schema``, filling missing columns with nulls."""
    if extra_columns := merge_schemas(schema, rows.schema).names[len(schema) :]:
        raise TableError(f"The table has no column {', '.join(extra_columns)}.")
    missing = {
        column.name: F.lit(None).cast(column.dataType)
        for column in schema
        if column.name not in rows.columns
    }
    return (rows.withColumns(missing) if missing else rows).select(schema.names)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit partition discovery to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Spark's optimizer knows is empty."""
    return spark.read.schema(schema).parquet().limit(0)


def rebalance_partitions(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance ``rows`` so that each small partition is written as one file and large ones are split across tasks."""
    return rows.hint("rebalance", partition_by) if partition_by else rows


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``rows`` as Parquet, failing if ``path`` already exists."""
    with use_default_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)


class FileTable(Table):
    """A Parquet file or directory that any tool can read. It is written once, or by a single stream."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path)
        self._schema = schema
        self.partition_by = partition_by

    @classmethod
    def store(
        cls, rows: DataFrame, path: str, partition_by: str | None = None
    ) -> "FileTable":
        """Write ``rows`` as a new table."""
        write_parquet(rebalance_partitions(rows, partition_by), path, partition_by)
        return cls(rows.sparkSession, path, rows.schema, partition_by)

    @property
    def schema(self) -> StructType:
        return self._schema

    def exists(self) -> bool:
        return self.location.exists()

    def read(self) -> DataFrame:
        self.require()
        with use_default_settings(self.spark, get_listing_settings(self.spark)):
            return (
                self.spark.read.schema(self.schema)
                .parquet(literal_pattern(self.path))
                .select(self.schema.names)
            )

    def read_stream(self) -> DataFrame:
        self.require()
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS).schema(
            self.schema
        )
        return reader.parquet(self.location.stream_path()).select(self.schema.names)

    def sink(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = (
            stream_df.select(self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer
