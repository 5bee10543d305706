"""Queries that maintain a Bronze table, derive cleaned copies of it, or read it as of an earlier time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.times import DAY, period_index
from saleslake.jobs.bronze import (
    append_with_schema_evolution,
    archive_expired,
    merge_new_sales,
)
from saleslake.jobs.setup import create_bronze
from saleslake.operators.bronze import (
    daily_totals_as_of,
    deduplicate_sales,
    get_latest_ingestion_time,
    retention_date,
)
from saleslake.operators.directory import fill_attributes
from saleslake.operators.joins import null_safe_join_condition
from saleslake.plans.workspace import Workspace
from saleslake.schemas import BRONZE_PARTITION_COLUMN
from saleslake.session import materialize
from saleslake.sources.dataset import SalesDataset

RETENTION_PERIOD = 28 * DAY
# Ingestion days with more rows than this are split across multiple tasks.
ROWS_PER_TASK = 500_000


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to Bronze, adding its two new fields to the schema, and total all rows per day and channel."""
    dataset = SalesDataset(spark, data_dir)
    bronze = Workspace(spark).bronze(dataset.bronze())
    append_with_schema_evolution(dataset.topic().read(), bronze)
    return (
        bronze.read()
        .groupBy("jour", "canal")
        .agg(
            F.count("*").alias("nb_rows"),
            F.count("frais_port").alias("nb_with_frais"),
            F.sum("montant").alias("total_montant"),
            F.sum("frais_port").alias("total_frais_port"),
        )
    )


def bronze_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue as of the latest ingestion, and as of 1, 7 and 28 days earlier."""
    bronze = SalesDataset(spark, data_dir).bronze()
    return daily_totals_as_of(bronze, get_latest_ingestion_time(bronze))


def bronze_merge_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into Bronze with an insert-only merge and return the inserted sales."""
    dataset = SalesDataset(spark, data_dir)
    return merge_new_sales(
        dataset.topic().read(), Workspace(spark).bronze(dataset.bronze())
    )


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of Bronze with re-sent sales deduplicated."""
    deduplicated = deduplicate_sales(SalesDataset(spark, data_dir).bronze())
    return Workspace(spark).stored(
        "deduplicated", deduplicated, BRONZE_PARTITION_COLUMN
    )


def bronze_fill_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of Bronze with missing attributes filled from the client directory and product catalogue."""
    dataset = SalesDataset(spark, data_dir)
    enriched = fill_attributes(dataset.bronze(), dataset.clients(), dataset.products())
    return Workspace(spark).stored("repaired", enriched, BRONZE_PARTITION_COLUMN)


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze as small files to simulate daily loads, compact it, and count rows and files per partition."""
    bronze = Workspace(spark).table("bronze")
    create_bronze(bronze)
    bronze.append(
        _repartition_by_ingestion_day(SalesDataset(spark, data_dir).bronze()),
        balance=False,
    )
    files_before = materialize(bronze.files())
    bronze.compact()
    file_counts = (
        files_before.withColumn("is_old", F.lit(True))
        .unionByName(bronze.files().withColumn("is_old", F.lit(False)))
        .groupBy(F.col("partition_value").alias("jour"))
        .agg(
            F.count_if("is_old").alias("files_before"),
            F.count_if(~F.col("is_old")).alias("files_after"),
        )
    )
    row_stats = (
        bronze.read()
        .groupBy("jour")
        .agg(
            F.count("*").alias("nb_rows"),
            F.count_distinct("date_ingestion").alias("nb_batches"),
            F.sum("quantite").alias("total_quantite"),
            F.sum("montant").alias("total_montant"),
        )
    )
    joined = row_stats.alias("rows").join(
        file_counts.alias("files"), null_safe_join_condition("rows", "files", ["jour"])
    )
    return joined.select("rows.*", "files_before", "files_after")


def _repartition_by_ingestion_day(bronze: DataFrame) -> DataFrame:
    """Assign each ingestion day its own partitions, scaled by row count, so that no output file spans two days."""
    ingestion_day = period_index("date_ingestion", DAY)
    partitions_per_day = (
        bronze.groupBy(ingestion_day)
        .agg(F.ceil(F.count("*") / ROWS_PER_TASK))
        .collect()
    )
    if not partitions_per_day:
        return bronze
    num_partitions, map_entries = 0, []
    for day_index, day_partition_count in partitions_per_day:
        map_entries.append(
            f"{day_index}L, named_struct('first', {num_partitions}, 'count', {day_partition_count})"
        )
        num_partitions += day_partition_count
    partition_range = F.expr(f"map({', '.join(map_entries)})")[ingestion_day]
    return bronze.repartitionById(
        num_partitions,
        partition_range["first"] + F.spark_partition_id() % partition_range["count"],
    )


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows older than 28 days from Bronze to an archive, and summarise both tables per day."""
    history = SalesDataset(spark, data_dir).bronze()
    workspace = Workspace(spark)
    bronze = workspace.bronze(history)
    archive = workspace.table("archive")
    cutoff_date = get_latest_ingestion_time(history).date() - RETENTION_PERIOD
    archive_expired(bronze, archive, cutoff_date)
    return (
        bronze.read()
        .withColumn("table_name", F.lit("bronze"))
        .unionByName(archive.read().withColumn("table_name", F.lit("archive")))
        .groupBy("table_name", "jour")
        .agg(
            F.count("*").alias("nb_rows"),
            F.sum("montant").alias("total_montant"),
            F.min(retention_date()).alias("first_date"),
            F.max(retention_date()).alias("last_date"),
        )
    )
