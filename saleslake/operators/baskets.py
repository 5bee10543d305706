"""Market basket analysis of product pairs. A basket is the set of products one client bought in one UTC minute."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.times import MINUTE, period_index
from saleslake.operators.bronze import timed_sales
from saleslake.session import materialize_as_parquet

# Baskets up to this size are exploded into pairs; larger ones use matrix multiplication.
SMALL_BASKET_THRESHOLD = 16
# Dimensions of the matrices multiplied in one task (32 MB each).
PRODUCTS_PER_TILE = 512
BASKETS_PER_TILE = 16_384


def minute_baskets(bronze: DataFrame) -> DataFrame:
    """Return one row per basket, with ``products`` sorted in ascending order."""
    return (
        timed_sales(bronze, "client_id", "produit_id")
        .groupBy("client_id", period_index("timestamp_event", MINUTE))
        .agg(F.sort_array(F.collect_set("produit_id")).alias("products"))
        .select("products")
    )


def materialize_baskets(bronze: DataFrame) -> DataFrame:
    """Add ``size`` and a unique ``basket`` id to ``minute_baskets`` and materialize the result for reuse."""
    metadata_cols = {
        "size": F.size("products"),
        "basket": F.monotonically_increasing_id(),
    }
    return materialize_as_parquet(minute_baskets(bronze).withColumns(metadata_cols))


def pair_affinity(bronze: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute exact counts, confidence and lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    baskets = materialize_baskets(bronze)
    count_both = F.col("nb_both")
    count_a = F.col("nb_a")
    count_b = F.col("nb_b")
    return frequent_pairs(baskets, min_baskets).withColumns(
        {
            "confidence_a_b": count_both / count_a,
            "confidence_b_a": count_both / count_b,
            "lift": count_both / count_a * baskets.count() / count_b,
        }
    )


def frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``produit_a`` < ``produit_b`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the output of ``materialize_baskets``. ``nb_both`` counts the baskets containing both products;
    ``nb_a`` and ``nb_b`` count all baskets containing each product.
    """
    frequent_products = (
        baskets.select(F.explode("products").alias("product"))
        .groupBy("product")
        .count()
        .where(F.col("count") >= min_baskets)
    )
    pair_counts = _explode_pairs(
        baskets.where(F.col("size").between(2, SMALL_BASKET_THRESHOLD))
    )
    large_baskets = baskets.where(F.col("size") > SMALL_BASKET_THRESHOLD)
    if num_large := large_baskets.count():
        pair_counts = pair_counts.unionByName(
            _count_pairs_by_matmul(large_baskets, num_large, frequent_products)
        )
    return (
        pair_counts.groupBy("produit_a", "produit_b")
        .agg(F.sum("baskets").alias("nb_both"))
        .where(F.col("nb_both") >= min_baskets)
        .join(frequent_products.toDF("produit_a", "nb_a"), "produit_a")
        .join(frequent_products.toDF("produit_b", "nb_b"), "produit_b")
        .select("produit_a", "produit_b", "nb_both", "nb_a", "nb_b")
    )


def _explode_pairs(small_baskets: DataFrame) -> DataFrame:
    """Explode small baskets into one row per product pair. Fan-out is under eight rows per basket item."""
    exploded = small_baskets.select(
        "products", F.posexplode("products").alias("place", "produit_a")
    )
    remaining_products = F.slice("products", F.col("place") + 2, SMALL_BASKET_THRESHOLD)
    return exploded.select(
        "produit_a",
        F.explode(remaining_products).alias("produit_b"),
        F.lit(1).alias("baskets"),
    )


def _count_pairs_by_matmul(
    large_baskets: DataFrame, num_baskets: int, products: DataFrame
) -> DataFrame:
    """Count pairs in large baskets as a tiled ``X.T @ X``, where ``X`` is the basket-by-product incidence matrix.

    Tiling distributes even a basket containing the whole catalogue across many tasks without exploding its pairs
    into rows: each task emits one count per pair, aggregated over thousands of baskets.
    """
    items = large_baskets.select("basket", F.explode("products").alias("product")).join(
        products, "product", "semi"
    )
    num_tiles = max(
        1, math.ceil(items.select("product").distinct().count() / PRODUCTS_PER_TILE)
    )
    tile_id = F.pmod(F.xxhash64("product"), num_tiles)
    basket_tiles = items.groupBy("basket", tile_id).agg(F.collect_list("product"))
    tile_pairs = (
        basket_tiles.toDF("basket", "left_tile", "left")
        .join(basket_tiles.toDF("basket", "right_tile", "right"), "basket")
        .where(F.col("left_tile") <= F.col("right_tile"))
        .withColumn(
            "band",
            F.pmod(F.xxhash64("basket"), math.ceil(num_baskets / BASKETS_PER_TILE)),
        )
    )

    def multi_hot_encode(product_lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        product_ids, col_indices = np.unique(
            np.concatenate(product_lists.to_list()), return_inverse=True
        )
        # float32 counts are exact up to 16 million, far above the number of baskets in one band.
        matrix = np.zeros((len(product_lists), len(product_ids)), np.float32)
        matrix[
            np.repeat(np.arange(len(product_lists)), product_lists.map(len)),
            col_indices,
        ] = 1
        return product_ids, matrix

    def count_cooccurrences(pdf: pd.DataFrame) -> pd.DataFrame:
        (left_ids, left), (right_ids, right) = multi_hot_encode(
            pdf["left"]
        ), multi_hot_encode(pdf["right"])
        cooccurrences = left.T @ right
        if pdf["left_tile"].iat[0] == pdf["right_tile"].iat[0]:
            cooccurrences = np.triu(cooccurrences, 1)
        row_indices, col_indices = np.nonzero(cooccurrences)
        min_ids, max_ids = np.sort(
            [left_ids[row_indices], right_ids[col_indices]], axis=0
        )
        counts = cooccurrences[row_indices, col_indices].astype("int64")
        return pd.DataFrame(
            {"produit_a": min_ids, "produit_b": max_ids, "baskets": counts}
        )

    output_schema = "produit_a bigint, produit_b bigint, baskets bigint"
    return tile_pairs.groupBy("left_tile", "right_tile", "band").applyInPandas(
        count_cooccurrences, output_schema
    )
