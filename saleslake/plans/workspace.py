"""Scratch tables and checkpoints for a single query run."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.schemas import BRONZE_PARTITION_COLUMN
from saleslake.session import new_scratch_dir
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.tables import FileTable
from saleslake.sources.topics import ParquetTopic
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run, start_append_stream


class Workspace:
    """A new scratch directory on shared storage. It is kept after the run because results are read from it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_dir(spark, "saleslake")
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> ParquetTable:
        """Return a handle to a table without creating it."""
        return ParquetTable(self.spark, self.path(name))

    def bronze(self, df: DataFrame) -> ParquetTable:
        """Create a Bronze table from ``df``."""
        table = self.table("bronze")
        table.create_from(df, BRONZE_PARTITION_COLUMN)
        return table

    def topic(self) -> ParquetTopic:
        """Create an empty topic."""
        topic = ParquetTopic(self.spark, self.path("topic"))
        topic.location.make_folder()
        return topic

    def stored(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a table and read it back."""
        return FileTable.store(df, self.path(name), partition_by).read()

    def streamed(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append all available data from ``stream_df`` to a table, and read the table back."""
        table = FileTable(self.spark, self.path(name), stream_df.schema)
        run(
            start_append_stream(
                stream_df, table, self.checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
        return table.read()
