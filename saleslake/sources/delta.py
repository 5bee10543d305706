"""Delta Lake implementation of the table interface. Requires the Delta connector on the cluster."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from saleslake.session import use_default_settings
from saleslake.sources.tables import (
    TARGET_FILE_BYTES,
    Delivery,
    MutableTable,
    create_empty_df,
)

# Settings that the connector needs when the session is built.
SESSION_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}
# Matches commits after the initial version that update or delete rows.
_NON_APPEND_COMMIT_PREDICATE = "version > 0 AND (operation IN ('UPDATE', 'DELETE', 'MERGE', 'RESTORE') OR operationParameters.mode = 'Overwrite')"


class DeltaTable(MutableTable):
    """A path-based Delta table. Pass ``version`` to read an earlier snapshot using time travel."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        super().__init__(spark, path)
        self._version = version

    def exists(self) -> bool:
        return (self.location / "_delta_log").exists()

    @property
    def partition_by(self) -> str | None:
        partition_columns = self.spark.sql(
            f"DESCRIBE DETAIL {self._identifier}"
        ).first()["partitionColumns"]
        return partition_columns[0] if partition_columns else None

    @property
    def revision(self) -> str:
        latest_commit = (
            self.spark.sql(f"DESCRIBE HISTORY {self._identifier}")
            .filter(_NON_APPEND_COMMIT_PREDICATE)
            .first()
        )
        return str(latest_commit["version"]) if latest_commit else ""

    def read(self) -> DataFrame:
        self.require()
        snapshot_version = self._version
        if snapshot_version is None:
            snapshot_version = self.spark.sql(
                f"DESCRIBE HISTORY {self._identifier} LIMIT 1"
            ).first()["version"]
        return (
            self.spark.read.format("delta")
            .option("versionAsOf", snapshot_version)
            .load(self.path)
        )

    def read_stream(self) -> DataFrame:
        self.require()
        return (
            self.spark.readStream.format("delta")
            .option("skipChangeCommits", True)
            .load(self.path)
        )

    def _sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("delta").option("path", self.path)

    def _create(
        self, schema: StructType, partition_by: str | None, rows: DataFrame | None
    ) -> None:
        initial_df = create_empty_df(self.spark, schema) if rows is None else rows
        _build_writer(initial_df).save(
            self.path, mode="overwrite", partitionBy=partition_by, overwriteSchema=True
        )
        self._stream_file.write_text("")

    def append(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        *,
        add_columns: bool = False,
    ) -> None:
        self.require()
        _build_writer(rows, delivery).save(
            self.path, mode="append", mergeSchema=add_columns
        )

    def rewrite(
        self,
        predicate: str | None,
        transform: Callable[[DataFrame], DataFrame],
        delivery: Delivery | None = None,
    ) -> None:
        predicate = predicate or "true"
        _build_writer(transform(self.read().filter(predicate)), delivery).save(
            self.path, mode="overwrite", replaceWhere=predicate
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        with use_default_settings(
            self.spark,
            {"spark.databricks.delta.optimize.maxFileSize": str(target_bytes)},
        ):
            self.spark.sql(f"OPTIMIZE {self._identifier}")

    @property
    def _identifier(self) -> str:
        return "delta.`{}`".format(self.path.replace("`", "``"))


def _build_writer(rows: DataFrame, delivery: Delivery | None = None) -> DataFrameWriter:
    writer = rows.write.format("delta")
    return (
        writer.options(txnAppId=delivery.source, txnVersion=delivery.number)
        if delivery
        else writer
    )
