"""Jobs that publish entered sales to a topic and update the client table from sales data."""

from pyspark.sql import DataFrame

from saleslake.operators.directory import directory_changes, refresh_directory
from saleslake.operators.messages import denormalise_sales, encode_sales
from saleslake.session import materialize
from saleslake.sources.tables import MutableTable
from saleslake.sources.topics import Topic


def publish_sales(
    sales_df: DataFrame, clients_df: DataFrame, products_df: DataFrame, topic: Topic
) -> None:
    """Publish one denormalized JSON message for each entered sale with a matching client and product."""
    topic.publish(encode_sales(denormalise_sales(sales_df, clients_df, products_df)))


def upsert_directory(bronze_df: DataFrame, client_table: MutableTable) -> DataFrame:
    """Upsert clients from Bronze sales in a single commit, and return the client table with each row's merge action."""
    previous_df = materialize(client_table.read())
    client_table.rewrite(
        None, lambda clients_df: refresh_directory(clients_df, bronze_df)
    )
    return directory_changes(previous_df, client_table.read())
