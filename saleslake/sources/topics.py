"""Kafka and file-backed topics of raw sale messages. All return the ``MESSAGE_SCHEMA`` columns."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from saleslake.schemas import MESSAGE_SCHEMA
from saleslake.sources.checkpoints import Checkpoint
from saleslake.sources.locations import Draft, Location, literal_pattern
from saleslake.sources.tables import FILE_STREAM_OPTIONS, write_parquet


class Topic(ABC):
    """An append-only message log."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Stream messages, starting from the earliest available."""

    @abstractmethod
    def read_stream_from_end(
        self, checkpoint: str, catch_up: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Stream only messages that arrive after the query using ``checkpoint`` first starts.

        A source that cannot seek to the end calls ``catch_up``, which must run that query on the given DataFrame.
        """

    @abstractmethod
    def publish(self, messages_df: DataFrame) -> None:
        """Publish one message per row, using the ``value`` column as the payload."""


class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector, to which ``options`` are passed."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        return self._load(self.spark.read, "earliest")

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream, "earliest")

    def read_stream_from_end(
        self, checkpoint: str, catch_up: Callable[[DataFrame], object]
    ) -> DataFrame:
        return self._load(self.spark.readStream, "latest")

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select("value").write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, starting_offsets: str
    ) -> DataFrame:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            # Split high-volume Kafka partitions across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return reader.load(format="kafka", **{**defaults, **self.options}).select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            "value",
        )


class FolderTopic(Topic):
    """A topic backed by a directory of message files, or by a single file. Each publish is atomic.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to split a large backlog into batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: dict[str, str] | None = None
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.options = {
            "recursiveFileLookup": "true",
            **FILE_STREAM_OPTIONS,
            **(options or {}),
        }

    def read(self) -> DataFrame:
        return self._load(
            self.spark.read.options(**self.options), literal_pattern(self.location.path)
        )

    def read_stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream.options(**self.options), self.location.stream_path()
        )

    def read_stream_from_end(
        self, checkpoint: str, catch_up: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Stream new messages. On the first start, mark existing files as consumed without reading them."""
        checkpoint_dir = Checkpoint(self.spark, checkpoint)
        start_marker = checkpoint_dir / "skip-begun"
        done_marker = checkpoint_dir / "skip-finished"
        if not done_marker.exists() and (
            start_marker.exists() or not checkpoint_dir.has_begun()
        ):
            start_marker.make_folder()
            catch_up(self.read_stream().limit(0))
            done_marker.make_folder()
        return self.read_stream()

    def publish(self, messages_df: DataFrame) -> None:
        with Draft(self.location) as staging_dir:
            self._write(messages_df, (staging_dir / "messages").path)
            staging_dir.publish_as(self.location / uuid.uuid4().hex)

    @abstractmethod
    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Load messages from the files under ``path``."""

    @abstractmethod
    def _write(self, messages_df: DataFrame, path: str) -> None:
        """Write message files to a new directory."""


class JsonLinesTopic(FolderTopic):
    """A topic backed by text files with one message per line.

    Partition and offset are null, and the timestamp is the file modification time.
    """

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.text(path).select(
            F.lit(None).cast("bigint").alias("msg_partition"),
            F.lit(None).cast("bigint").alias("msg_offset"),
            F.col("_metadata.file_modification_time").alias("msg_time"),
            F.col("value").cast("binary"),
        )

    def _write(self, messages_df: DataFrame, path: str) -> None:
        messages_df.select(F.col("value").cast("string")).write.text(path)


class ParquetTopic(FolderTopic):
    """A Parquet export of a topic that preserves each message's raw payload, partition, offset and timestamp."""

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.schema(MESSAGE_SCHEMA).parquet(path)

    def _write(self, messages_df: DataFrame, path: str) -> None:
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in MESSAGE_SCHEMA
            if field.name in messages_df.columns
        ]
        write_parquet(messages_df.select(columns), path)
