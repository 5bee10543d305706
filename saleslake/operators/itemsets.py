"""Frequent itemset mining: find sets of products, of any size, that often appear in the same basket.

Itemsets grow by one product per pass, since an itemset can only be frequent if its subsets are. Spark's FP-growth
would need fewer passes, but it keeps a tree of all distinct baskets in each task's memory, which the large baskets of
one high-volume client can exhaust. Here a task only holds one partition of baskets and one partition of candidates.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.baskets import frequent_pairs, materialize_baskets
from saleslake.session import materialize, materialize_as_parquet

# Target sizes: total products per basket partition (band) and itemsets per candidate partition (tile).
PRODUCTS_PER_BAND = 500_000
SETS_PER_TILE = 250_000
# Itemsets counted per NumPy call, sized so that their bitmaps stay in the CPU cache.
ITEMSET_BATCH_SIZE = 64


def frequent_itemsets(
    bronze: DataFrame, min_baskets: int = 3, one_in: int = 2000
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_baskets`` baskets, with support >= 1 / ``one_in``."""
    baskets = materialize_baskets(bronze)
    num_baskets = baskets.count()
    min_count = max(min_baskets, (num_baskets + one_in - 1) // one_in)

    pair = F.array("produit_a", "produit_b")
    ordered_pair = F.when(F.col("nb_a") <= F.col("nb_b"), pair).otherwise(
        F.reverse(pair)
    )
    pairs = frequent_pairs(baskets, min_count).select(
        ordered_pair.alias("members"), F.col("nb_both").alias("nb_baskets")
    )
    by_size = {2: materialize_as_parquet(pairs)}
    while True:
        size = max(by_size) + 1
        candidates = materialize(
            _prune_candidates(
                _generate_candidates(by_size[size - 1]), by_size[size - 1]
            )
        )
        num_candidates = candidates.count()
        if not num_candidates:
            break
        support_counts = _count_support(
            candidates, num_candidates, size, _prune_baskets(baskets, candidates, size)
        )
        by_size[size] = materialize_as_parquet(
            support_counts.filter(F.col("nb_baskets") >= min_count)
        )

    return reduce(DataFrame.unionByName, by_size.values()).select(
        F.array_join(F.sort_array("members").cast("array<string>"), ",").alias(
            "produit_ids"
        ),
        F.size("members").alias("set_size"),
        "nb_baskets",
        (F.col("nb_baskets") / max(num_baskets, 1)).alias("support"),
    )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by merging pairs of frequent ``itemsets`` that differ only in their last item (Zaki, 2000).

    The less frequent item comes first. It co-occurs with few products, so the next pass has few itemsets per prefix.
    """
    prefix = F.slice("members", 1, F.size("members") - 1)
    suffix = F.struct("nb_baskets", F.element_at("members", -1).alias("product"))
    by_prefix = itemsets.groupBy(prefix.alias("stem")).agg(
        F.sort_array(F.collect_list(suffix))["product"].alias("endings")
    )
    return (
        by_prefix.select("*", F.posexplode("endings").alias("place", "rarer"))
        .withColumn(
            "commoner",
            F.explode(F.slice("endings", F.col("place") + 2, F.size("endings"))),
        )
        .select(F.concat("stem", F.array("rarer", "commoner")).alias("members"))
    )


def _prune_candidates(candidates: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep the size-k ``candidates`` whose subsets of size k-1 are all frequent ``itemsets`` (Apriori pruning)."""
    members = F.sort_array("members")
    subsets = candidates.withColumn(
        "subset", F.explode(F.transform(members, lambda x: F.array_remove(members, x)))
    )
    frequent_subsets = subsets.join(
        itemsets.select(members.alias("subset")), "subset", "semi"
    )
    return (
        frequent_subsets.groupBy("members")
        .count()
        .filter(F.col("count") == F.size("members"))
        .drop("count")
    )


def _prune_baskets(baskets: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Remove products that appear in no candidate, then drop baskets left with fewer than ``size`` products.

    Every candidate product meets a fixed minimum support, so the collected list does not grow with the data.
    """
    product_ids = [
        product
        for (product,) in candidates.select(F.explode("members")).distinct().collect()
    ]
    products = F.expr(
        f"filter(products, product -> product IN ({', '.join(f'{product}L' for product in product_ids)}))"
    )
    pruned = baskets.filter(F.col("size") >= size).withColumn("products", products)
    return pruned.withColumn("size", F.size("products")).filter(F.col("size") >= size)


def _count_support(
    candidates: DataFrame, num_candidates: int, size: int, baskets: DataFrame
) -> DataFrame:
    """Count the baskets that contain each candidate as ``nb_baskets``, omitting candidates with no support.

    All candidates must have ``size`` members. Each task builds one bitmap per product over its partition of baskets,
    then counts the set bits in the bitwise AND of each candidate's bitmaps.
    """
    num_tiles = math.ceil(num_candidates / SETS_PER_TILE)
    num_bands = math.ceil(
        (baskets.agg(F.sum("size")).first()[0] or 1) / PRODUCTS_PER_BAND
    )
    keyed_baskets = baskets.select(
        "products",
        _assign_partition(num_bands, "basket").alias("band"),
        _replicate_to_partitions(num_tiles).alias("tile"),
    )
    keyed_candidates = candidates.select(
        "members",
        _replicate_to_partitions(num_bands).alias("band"),
        _assign_partition(num_tiles, "members").alias("tile"),
    )

    def count_partial_support(
        basket_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        product_lists = basket_table["products"].combine_chunks()
        itemsets = candidate_table["members"].combine_chunks()
        candidate_items, bitmap_rows = np.unique(
            itemsets.flatten().to_numpy(), return_inverse=True
        )
        basket_items = product_lists.flatten().to_numpy()
        in_candidates = np.isin(basket_items, candidate_items)
        word, bit = np.divmod(
            product_lists.value_parent_indices()
            .to_numpy()[in_candidates]
            .astype(np.uint64),
            64,
        )
        bitmaps = np.zeros(
            (len(candidate_items), len(product_lists) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bitmaps,
            (np.searchsorted(candidate_items, basket_items[in_candidates]), word),
            1 << bit,
        )

        members = bitmap_rows.reshape(len(itemsets), size)
        counts = np.zeros(len(itemsets), np.int64)
        for start in range(0, len(itemsets), ITEMSET_BATCH_SIZE):
            batch = slice(start, start + ITEMSET_BATCH_SIZE)
            counts[batch] = np.bitwise_count(
                np.bitwise_and.reduce(bitmaps[members[batch].T])
            ).sum(axis=1)
        return pa.table(
            {"members": itemsets.cast(pa.list_(pa.int64())), "baskets": counts}
        ).filter(counts > 0)

    cogrouped = keyed_baskets.groupBy("band", "tile").cogroup(
        keyed_candidates.groupBy("band", "tile")
    )
    partial_counts = cogrouped.applyInArrow(
        count_partial_support, "members array<bigint>, baskets bigint"
    )
    return partial_counts.groupBy("members").agg(F.sum("baskets").alias("nb_baskets"))


def _assign_partition(num_partitions: int, key: str) -> Column:
    """Assign each row a partition ID by hashing its ``key``."""
    return F.pmod(F.xxhash64(key), num_partitions).cast("int")


def _replicate_to_partitions(num_partitions: int) -> Column:
    """Replicate each row once per partition ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
