"""Queries that create the tables, publish sales and ingest messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.times import DAY, EPOCH, collect_timestamp
from saleslake.jobs import sales, setup
from saleslake.operators import quality
from saleslake.operators.messages import message_text, with_json_object
from saleslake.plans.workspace import Workspace
from saleslake.schemas import PAYLOAD_SCHEMA
from saleslake.sources.dataset import SalesDataset
from saleslake.sources.topics import JsonLinesTopic
from saleslake.streaming.ingest import start_bronze, start_quarantine
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, process_all_available, run


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty Bronze and Silver tables, load the history into Bronze, and describe both stored schemas."""
    workspace = Workspace(spark)
    bronze = workspace.table("bronze")
    silver = workspace.table("silver")
    setup.create_tables(bronze, silver, replace=True)
    bronze.append(SalesDataset(spark, data_dir).bronze())
    bronze_columns_df, silver_columns_df = (
        quality.describe_columns(table.read(), table.partition_by).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in (("bronze", bronze), ("silver", silver))
    )
    return bronze_columns_df.unionByName(silver_columns_df)


def publish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the entered sales as JSON messages, and return each raw message with its parsed fields."""
    dataset = SalesDataset(spark, data_dir)
    topic = JsonLinesTopic(spark, Workspace(spark).path("topic"))
    sales.publish_sales(
        dataset.entered_sales(), dataset.clients(), dataset.products(), topic
    )
    parsed_df = with_json_object(topic.read(), "sale", message_text(), PAYLOAD_SCHEMA)
    return parsed_df.select("sale.*", message_text().alias("value"))


def unpublishable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entered sales that cannot be published because their client or product is missing or unknown."""
    dataset = SalesDataset(spark, data_dir)
    return quality.unpublishable_sales(
        dataset.entered_sales(), dataset.clients(), dataset.products()
    )


def double_entered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale entries. Once published under different ids, they cannot be deduplicated downstream."""
    return quality.find_duplicate_sales(SalesDataset(spark, data_dir).entered_sales())


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into an empty Bronze table, one row per message, and read it back."""
    workspace = Workspace(spark)
    bronze = workspace.table("bronze")
    setup.create_bronze(bronze)
    run(
        start_bronze(
            SalesDataset(spark, data_dir).topic(),
            bronze,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return bronze.read()


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingestion restart, and count Bronze rows per day after the first run and after the last.

    The topic is replayed in three parts: the first day is published before the stream starts and is skipped, the next
    two days are ingested by the first run, and the rest arrives while the job is stopped.
    """
    messages_df = SalesDataset(spark, data_dir).topic().read()
    workspace = Workspace(spark)
    topic = workspace.topic()
    bronze = workspace.table("bronze")
    setup.create_bronze(bronze)
    message_time = F.col("msg_time")
    first_message_time = collect_timestamp(messages_df, F.min(message_time)) or EPOCH
    start_time = first_message_time + DAY
    stop_time = first_message_time + 3 * DAY

    topic.publish(messages_df.filter(message_time < start_time))
    first_run = start_bronze(topic, bronze, workspace.checkpoint, from_end=True)
    try:
        topic.publish(
            messages_df.filter(
                (message_time >= start_time) & (message_time < stop_time)
            )
        )
        process_all_available(first_run)
    finally:
        first_run.stop()
    first_run_df = bronze.read()

    topic.publish(messages_df.filter(message_time >= stop_time))
    # The second restart has no new input, so it must not add any rows.
    for _ in range(2):
        run(
            start_bronze(
                topic,
                bronze,
                workspace.checkpoint,
                AVAILABLE_NOW_TRIGGER,
                from_end=True,
            )
        )

    final_df = bronze.read().withColumn("is_final", F.lit(True))
    combined_df = final_df.unionByName(
        first_run_df.select("jour"), allowMissingColumns=True
    )
    return combined_df.groupBy("jour").agg(
        F.count("is_final").alias("nb_messages"),
        F.count_if(F.isnull("is_final")).alias("nb_first_run"),
        F.sum("quantite").alias("total_quantite"),
        F.sum("montant").alias("total_montant"),
    )


def bronze_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that Bronze exists and can be read, and report its size and freshness."""
    return setup.bronze_readiness(SalesDataset(spark, data_dir).bronze_table())


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into accepted and quarantine tables, and list the rejected messages with the reason."""
    workspace = Workspace(spark)
    accepted = workspace.table("accepted")
    quarantine = workspace.table("quarantine")
    topic = SalesDataset(spark, data_dir).topic()
    run(
        *start_quarantine(
            topic, accepted, quarantine, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return (
        quarantine.read().withColumn("nb_bytes", F.octet_length("value")).drop("value")
    )
