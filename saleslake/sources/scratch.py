"""Temporary storage for a job's intermediate tables, in the directory shared by all executors."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from saleslake.session import get_shared_dir, materialize_as_parquet
from saleslake.sources.locations import Draft, Location


class Scratch:
    """Temporary tables that survive executor loss and are deleted when the ``with`` block exits.

    A job's result must not depend on them, so pass it through ``materialize_as_parquet`` inside the block.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Draft(Location(spark, get_shared_dir(spark)))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._folder.make_folder()
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage.

        Materializing an aggregate also lets Spark split skewed partitions in a downstream join, which it cannot do
        while the join shares its shuffle with the aggregation.
        """
        return materialize_as_parquet(
            df, (self._folder / f"table-{next(self._numbers)}").path
        )
