"""Product queries: best sellers, market basket analysis, purchase sequences and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.models.outlook import get_latest_cutoff
from saleslake.models.recommendations import recommend_products
from saleslake.operators import baskets, itemsets, revenue
from saleslake.operators.graphs import journey_rank
from saleslake.sources.dataset import SalesDataset


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each country."""
    dataset = SalesDataset(spark, data_dir)
    return revenue.top_products_by_country(dataset.bronze(), dataset.products())


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the affinity of product pairs bought by the same client within one minute."""
    return baskets.pair_affinity(SalesDataset(spark, data_dir).bronze())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products bought by the same client within one minute."""
    return itemsets.frequent_itemsets(SalesDataset(spark, data_dir).bronze())


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in clients' purchase sequences."""
    return journey_rank(SalesDataset(spark, data_dir).bronze())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each client has not bought, training on sales before the last two weeks."""
    bronze_df = SalesDataset(spark, data_dir).bronze()
    return recommend_products(bronze_df, get_latest_cutoff(bronze_df))
