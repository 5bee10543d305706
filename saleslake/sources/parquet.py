"""Parquet-backed tables for clusters without a table format.

The table directory is a standard Spark file sink, so ``spark.read.parquet`` returns exactly the micro-batches committed
by the stream. Spark ignores any other file there, so batch output is stored separately as plain Parquet::

    jour=2025-03-03/part-....parquet                                      written by the stream
    _batch/files=current/origin=loaded/jour=2025-03-02/part-....parquet   appended by a batch job
    _batch/files=current/origin=rewritten/...                             written by a repair or a compaction
    _batch/files=replaced/...                                             no longer part of the table

At most one stream and one batch job may write concurrently, and the file system must support atomic renames.
Data files are never deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from saleslake.schemas import layout
from saleslake.session import use_default_settings
from saleslake.sources.compaction import (
    UNSORTED_WRITE_SETTINGS,
    select_files_to_compact,
    repartition_for_compaction,
)
from saleslake.sources.locations import Draft, Location, literal_pattern
from saleslake.sources.renames import complete_pending_renames, commit_renames
from saleslake.sources.tables import (
    FILE_STREAM_OPTIONS,
    TARGET_FILE_BYTES,
    Delivery,
    MutableTable,
    TableError,
    rebalance_partitions,
    conform_to_schema,
    get_listing_settings,
    merge_schemas,
    write_parquet,
)

logger = logging.getLogger(__name__)

_BATCH = "_batch"
_CURRENT = "files=current"
_REPLACED = "files=replaced"
_LOADED = "origin=loaded"
_REWRITTEN = "origin=rewritten"


@dataclass(frozen=True)
class _Note:
    """Table metadata that cannot be inferred from the data files. It is committed together with them."""

    columns: dict
    partition_by: str | None
    revision: str = ""
    # The last committed delivery number for each source.
    deliveries: dict[str, int] = field(default_factory=dict)
    # Sink files cannot be replaced. Those written up to this time (epoch microseconds) are superseded by rewrites.
    absorbed_until: int = 0
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def file(self) -> str:
        return f"_table-{self.name}.json"

    def has(self, delivery: Delivery | None) -> bool:
        return delivery is not None and delivery.number <= self.deliveries.get(
            delivery.source, float("-inf")
        )

    def after(self, delivery: Delivery | None, **changes) -> "_Note":
        deliveries = self.deliveries | (
            {delivery.source: delivery.number} if delivery else {}
        )
        return replace(self, name=uuid.uuid4().hex, deliveries=deliveries, **changes)

    def as_read(self, *extra_partition_columns: str) -> StructType:
        """Return the schema in Spark's read order: data columns first, then partition columns."""
        types = {column.name: column.dataType for column in self.schema}
        partition = (
            {self.partition_by: types.pop(self.partition_by)}
            if self.partition_by
            else {}
        )
        return layout(
            **types, **dict.fromkeys(extra_partition_columns, StringType()), **partition
        )


class ParquetTable(MutableTable):
    """A table that combines a Spark file sink with Parquet files written by batch jobs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._batch = self.location / _BATCH

    def exists(self) -> bool:
        return self._batch.exists()

    @property
    def schema(self) -> StructType:
        return self._note().schema

    @property
    def partition_by(self) -> str | None:
        return self._note().partition_by

    @property
    def revision(self) -> str:
        return self._note().revision

    def read(self) -> DataFrame:
        """Return a snapshot. If a rewrite later replaces its files, actions fail rather than see a partial commit."""
        return self._settled(self._rows)[1].drop("_file")

    def read_stream(self) -> DataFrame:
        """Stream each appended row once, ignoring later rewrites. Replaced files are deduplicated by file name."""
        metadata = self._note()
        sink_reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS).schema(
            metadata.as_read()
        )
        load_reader = self.spark.readStream.options(
            **FILE_STREAM_OPTIONS, basePath=self._batch.path, fileNameOnly=True
        )
        load_glob = f"{literal_pattern(self._batch.path)}/files=*/{_LOADED}"
        loaded_df = (
            load_reader.schema(metadata.as_read("files", "origin"))
            .parquet(load_glob)
            .select(metadata.schema.names)
        )
        return loaded_df.unionByName(sink_reader.parquet(literal_pattern(self.path)))

    def files(self) -> DataFrame:
        """List each data file's ``file_path``, ``size`` and string ``partition_value`` without opening it."""
        return self._settled(self._files)[1].drop("written")

    def append(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        *,
        add_columns: bool = False,
        balance: bool = True,
    ) -> None:
        """Append ``rows``. With ``balance=False``, each task writes its own rows without a shuffle."""
        metadata = self._note()
        if not metadata.has(delivery):
            schema = (
                merge_schemas(metadata.schema, rows.schema)
                if add_columns
                else metadata.schema
            )
            rows = rebalance_partitions(
                conform_to_schema(rows, schema),
                metadata.partition_by if balance else None,
            )
            self._publish(
                metadata,
                metadata.after(delivery, columns=schema.jsonValue()),
                rows,
                _LOADED,
                [],
            )

    def rewrite(
        self,
        predicate: str | None,
        transform: Callable[[DataFrame], DataFrame],
        delivery: Delivery | None = None,
    ) -> None:
        """Rewrite only files with matching rows. Rewriting a sink file also rewrites all earlier sink files."""
        metadata, snapshot_df = self._settled(self._rows)
        if metadata.has(delivery):
            return
        condition = F.expr(predicate or "true")
        affected_files, absorbed_until = self._touched(
            metadata, snapshot_df.filter(condition).select("_file.*")
        )
        old_df = self._rows(metadata, affected_files, absorbed_until).drop("_file")
        # Write unchanged rows to separate files so that the next update to the changed rows can skip them.
        dfs = conform_to_schema(
            transform(old_df.filter(condition)), metadata.schema
        ), old_df.filter(~condition.eqNullSafe(True))
        changed_df, unchanged_df = (
            rebalance_partitions(df, metadata.partition_by) for df in dfs
        )
        new_metadata = metadata.after(
            delivery, revision=uuid.uuid4().hex, absorbed_until=absorbed_until
        )
        self._publish(
            metadata,
            new_metadata,
            changed_df.unionByName(unchanged_df),
            _REWRITTEN,
            affected_files,
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        metadata, files_df = self._settled(self._files)
        candidates_df = select_files_to_compact(
            files_df, target_bytes, all_or_none=_is_sink_file()
        )
        if not candidates_df.isEmpty():
            affected_files, absorbed_until = self._touched(metadata, candidates_df)
            rows = self._rows(metadata, affected_files, absorbed_until)
            compacted_df = repartition_for_compaction(
                rows, candidates_df, metadata.partition_by
            )
            with use_default_settings(self.spark, UNSORTED_WRITE_SETTINGS):
                self._publish(
                    metadata,
                    metadata.after(None, absorbed_until=absorbed_until),
                    compacted_df,
                    _REWRITTEN,
                    affected_files,
                )

    def set_aside_replaced(self) -> str:
        """Archive replaced files. Streaming readers must have caught up; new ones will not see the archived rows."""
        metadata = self._note()
        archive_dir = self._beside()
        stale_dirs = [
            f"{_BATCH}/{name}" for name in (_REPLACED, *self._batch.glob("_draft-*"))
        ]
        stale_sink_files = self.location.glob(
            "{part-*,*=*/part-*}", written_until=metadata.absorbed_until
        )
        for name in (*stale_dirs, *stale_sink_files):
            (self.location / name).move_to(archive_dir / name)
        return archive_dir.path

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        metadata = self._note()
        writer = (
            conform_to_schema(stream_df, metadata.schema)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return (
            writer.partitionBy(metadata.partition_by)
            if metadata.partition_by
            else writer
        )

    def _create(
        self, schema: StructType, partition_by: str | None, rows: DataFrame | None
    ) -> None:
        """Create the table, moving any existing one to a sibling archive directory."""
        is_replacement = self.exists()
        if not is_replacement and self.location.glob("*"):
            raise TableError(
                f"{self.path} holds files that are not a table of this library."
            )
        metadata = _Note(
            merge_schemas(StructType(), schema).jsonValue(),
            partition_by,
            uuid.uuid4().hex if is_replacement else "",
        )
        with Draft(self.location.parent) as staging_dir:
            load_dir = staging_dir / _CURRENT / _LOADED
            if rows is not None:
                write_parquet(
                    rebalance_partitions(rows, partition_by),
                    load_dir.path,
                    partition_by,
                )
            load_dir.make_folder()
            (staging_dir / _CURRENT / metadata.file).write_text(
                json.dumps(asdict(metadata))
            )
            if is_replacement:
                self.location.move_to(self._beside())
            self.location.make_folder()
            if not staging_dir.publish_as(self._batch):
                raise TableError(f"Another job created {self.path} meanwhile.")

    def _beside(self) -> Location:
        return Location(self.spark, f"{self.path}.replaced/{uuid.uuid4().hex}")

    def _note(self) -> _Note:
        """Load the table metadata, retrying because a concurrent commit may move it between listing and reading."""
        for _ in range(5):
            self.require()
            complete_pending_renames(self._batch)
            for name in self._batch.glob(f"{_CURRENT}/_table-*.json"):
                if text := (self._batch / name).read_text():
                    return _Note(**json.loads(text))
        raise TableError(f"The description of the table at {self.path} is missing.")

    def _settled(self, scan: Callable[[_Note], DataFrame]) -> tuple[_Note, DataFrame]:
        """Return the metadata and the result of ``scan``, retrying if a commit occurs during file listing."""
        while True:
            metadata = self._note()
            snapshot_df = scan(metadata)
            if self._note() == metadata:
                return metadata, snapshot_df

    def _rows(
        self,
        metadata: _Note,
        batch_files: list[str] | None = None,
        streamed_until: int | None = None,
    ) -> DataFrame:
        """Read all or some of the table's files, adding a ``_file`` column that identifies each row's source file."""
        batch = self.spark.read.format("parquet").schema(metadata.as_read("origin"))
        sink = self.spark.read.format("parquet").schema(metadata.as_read())
        source_file = F.struct(
            "_metadata.file_path",
            "_metadata.row_index",
            _file_modification_time().alias("written"),
        ).alias("_file")
        return self._scan(
            metadata,
            batch,
            sink,
            [*metadata.schema.names, source_file],
            batch_files,
            streamed_until,
        )

    def _files(self, metadata: _Note) -> DataFrame:
        batch, sink = (
            self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
            for _ in range(2)
        )
        encoded_value = F.regexp_extract(
            "_metadata.file_path", f"/{metadata.partition_by}=([^/]*)/[^/]*$", 1
        )
        value = F.when(
            ~encoded_value.isin("", "__HIVE_DEFAULT_PARTITION__"),
            _percent_decode(_percent_decode(encoded_value)),
        )
        columns = [
            F.col("length").alias("size"),
            value.alias("partition_value"),
            _file_modification_time().alias("written"),
        ]
        return self._scan(metadata, batch, sink, ["_metadata.file_path", *columns])

    def _scan(
        self,
        metadata: _Note,
        batch: DataFrameReader,
        sink: DataFrameReader,
        columns: list[Column | str],
        batch_files: list[str] | None = None,
        streamed_until: int | None = None,
    ) -> DataFrame:
        current_dir = self._batch / _CURRENT
        paths = (
            [current_dir.path]
            if batch_files is None
            else [(current_dir / name).path for name in batch_files]
        )
        with use_default_settings(self.spark, get_listing_settings(self.spark)):
            batch_df = (
                batch.option("basePath", current_dir.path)
                .load(list(map(literal_pattern, paths)))
                .select(columns)
            )
            if (
                streamed_until == metadata.absorbed_until
                or not (self.location / "_spark_metadata").exists()
            ):
                return batch_df
            sink_df = sink.load(literal_pattern(self.path)).filter(
                _file_modification_time() > metadata.absorbed_until
            )
        if streamed_until:
            sink_df = sink_df.filter(_file_modification_time() <= streamed_until)
        return batch_df.unionByName(sink_df.select(columns))

    def _touched(self, metadata: _Note, files_df: DataFrame) -> tuple[list[str], int]:
        """Return the relative paths of the batch files in ``files_df`` and its latest sink file modification time."""
        batch_path = F.when(
            ~_is_sink_file(), F.substring_index("file_path", f"/{_CURRENT}/", -1)
        )
        mtimes = dict(
            files_df.select("file_path", "written")
            .distinct()
            .groupBy(batch_path)
            .max("written")
            .collect()
        )
        absorbed_until = mtimes.pop(None, metadata.absorbed_until)
        return sorted(map(unquote, mtimes)), absorbed_until

    def _publish(
        self,
        before: _Note,
        after: _Note,
        rows: DataFrame,
        origin: str,
        replaced_files: list[str],
    ) -> None:
        """Atomically replace ``replaced_files`` with ``rows`` and update the metadata from ``before`` to ``after``."""
        conflict_error = TableError(
            f"Another job changed {self.path} meanwhile. Nothing was written; run this job again."
        )
        if self._note() != before:
            raise conflict_error
        with Draft(self._batch) as staging_dir:
            write_parquet(rows, (staging_dir / origin).path, after.partition_by)
            (staging_dir / after.file).write_text(json.dumps(asdict(after)))
            staged_files = staging_dir.glob(f"{origin}/{{part-*,*=*/part-*}}")
            # Move new partitions as whole directories.
            existing_dirs = {origin, *(self._batch / _CURRENT).glob(f"{origin}/*=*")}
            new_paths = {
                name if (parent := name.rpartition("/")[0]) in existing_dirs else parent
                for name in staged_files
            }
            additions = {
                name: f"{_CURRENT}/{name}" for name in (*new_paths, after.file)
            }
            removals = {
                f"{_CURRENT}/{name}": f"{_REPLACED}/{name}"
                for name in (before.file, *replaced_files)
            }
            if self._note() != before or not commit_renames(
                staging_dir, self._batch, before.name, removals, additions
            ):
                raise conflict_error
        logger.info(
            "Replaced %d files of %s by %d.",
            len(replaced_files),
            self.path,
            len(staged_files),
        )


def _file_modification_time() -> Column:
    """Return the file modification time in epoch microseconds.

    For sink files, Spark reads it from the sink log and uses it to prune files without opening them.
    """
    return F.unix_micros("_metadata.file_modification_time")


def _is_sink_file() -> Column:
    return ~F.col("file_path").contains(f"/{_BATCH}/{_CURRENT}/")


def _percent_decode(text: Column) -> Column:
    """Decode ``%`` escapes in ``text``. Plus signs are literal in paths, unlike in form encoding."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
