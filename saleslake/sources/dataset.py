"""The input dataset for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleslake import schemas
from saleslake.sources.tables import FileTable
from saleslake.sources.topics import ParquetTopic


class SalesDataset:
    """A directory of six Parquet tables, each a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def bronze_table(self) -> FileTable:
        """Return ``ventes_bronze``: the stored history, one row per ingested message."""
        return self._table("ventes_bronze", schemas.BRONZE_SCHEMA)

    def bronze(self) -> DataFrame:
        """Read ``ventes_bronze`` as a DataFrame."""
        return self.bronze_table().read()

    def topic(self) -> ParquetTopic:
        """Return ``ventes_topic``: messages that have not been ingested yet."""
        return ParquetTopic(self.spark, f"{self.folder}/ventes_topic.parquet")

    def entered_sales(self) -> DataFrame:
        """Read ``ventes_saisies``: sales as entered, waiting to be published."""
        return self._table("ventes_saisies", schemas.ENTERED_SALE_SCHEMA).read()

    def clients(self) -> DataFrame:
        """Read ``ref_clients``: the client directory."""
        return self._table("ref_clients", schemas.CLIENT_SCHEMA).read()

    def product_table(self) -> FileTable:
        """Return ``ref_produits``: the product catalogue."""
        return self._table("ref_produits", schemas.PRODUCT_SCHEMA)

    def products(self) -> DataFrame:
        """Read ``ref_produits`` as a DataFrame."""
        return self.product_table().read()

    def price_bands(self) -> DataFrame:
        """Read ``ref_tarifs``: the allowed unit price range for each category."""
        return self._table("ref_tarifs", schemas.PRICE_BAND_SCHEMA).read()

    def _table(self, name: str, schema: StructType) -> FileTable:
        return FileTable(self.spark, f"{self.folder}/{name}.parquet", schema)
