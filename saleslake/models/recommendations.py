"""Product recommendations from a low-rank model of client-product purchases.

Each product gets a vector of latent factors, taken from the leading eigenvectors of the normalised co-purchase matrix.
They are computed by subspace iteration, which only needs vector sums per client and per product. The matrix itself is
never materialized, and map-side aggregation keeps very popular products from skewing the shuffle.

Top-k retrieval is exact and prunes with the norm bound of LEMP (Teflioudi, Gemulla and Mykytiuk, 2015): no score
exceeds the client vector's norm times the product vector's norm. Products are split into blocks of bounded size (the
``shelf`` column) by descending norm. Every client is scored against the first block, then only against blocks where the
bound allows a better product. Each task scores a tile of clients against a block and emits only their top-k, so Spark
never materializes all the scored pairs.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saleslake.functions.times import utc_midnight
from saleslake.operators.bronze import timed_sales
from saleslake.operators.joins import lookup_join, adaptive_broadcasts_only
from saleslake.operators.ordering import with_preceding_aggregates, with_range_blocks
from saleslake.session import materialize, materialize_as_parquet
from saleslake.sources.scratch import Scratch

FACTOR_COLUMNS = [f"taste_{i}" for i in range(16)]
POWER_ITERATIONS = 3
# Smoothing term added to a product's buyer count, so that one or two purchases are not treated as a strong signal.
BUYER_PRIOR = 3
# Products and clients held by a task at a time, and the scoring batch size for both. These affect cost, never results.
PRODUCTS_PER_SHELF = 32_768
CLIENTS_PER_TILE = 16_384
SCORED_AT_ONCE = 256
# Scores are rounded because floating-point sums depend on summation order, which must not affect tie-breaking.
DECIMALS = 10
RECOMMENDATION_SCHEMA = pa.schema(
    {
        "client_id": pa.int64(),
        "row_no": pa.int32(),
        "produit_id": pa.int64(),
        "score": pa.float64(),
    }
)


def recommend_products(bronze: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Rank the top ``count`` products each client has not bought, using only sales before ``cutoff``.

    The ranking is exact over all products sold by then. Ties are broken by the lower product ID.
    """
    if count < 0:
        raise ValueError("The number of products to recommend must not be negative.")
    purchases = materialize(
        timed_sales(bronze, "client_id", "produit_id")
        .where(F.col("timestamp_event") < utc_midnight(cutoff))
        .select("client_id", "produit_id")
        .distinct()
    )
    products = _fit_latent_factors(purchases)
    clients = (
        _with_product_factors(purchases, products)
        .groupBy("client_id")
        .agg(F.array(*map(F.avg, FACTOR_COLUMNS)).alias("tastes"))
        .withColumn("length", _norm_upper_bound("tastes"))
    )
    with Scratch(bronze.sparkSession) as scratch, adaptive_broadcasts_only(
        bronze.sparkSession
    ):
        clients, catalogue = scratch.store(clients), scratch.store(
            _assign_product_blocks(products)
        )
        initial_probes = clients.selectExpr(
            "*", "0L AS shelf", "double('-inf') AS to_match", "0L AS last_id"
        )
        top_k = _top_products_per_block(initial_probes, catalogue, purchases, count)
        if catalogue.where("shelf > 0").isEmpty():
            return materialize_as_parquet(top_k)
        top_k = scratch.store(top_k)
        probes = scratch.store(
            _remaining_candidate_blocks(clients, catalogue, top_k, count)
        )
        candidates = top_k.unionByName(
            _top_products_per_block(probes, catalogue, purchases, count)
        )
        rank = F.row_number().over(
            Window.partitionBy("client_id").orderBy(F.desc("score"), "produit_id")
        )
        return materialize_as_parquet(
            candidates.withColumn("row_no", rank).where(F.col("row_no") <= count)
        )


def _assign_product_blocks(products: DataFrame) -> DataFrame:
    """Return each product's vector (``appeal``), norm (``length``), block (``shelf``) and index in it (``place``).

    Products are sorted by descending norm, except that a few of the lowest IDs come first: a client with a zero vector
    ties on every product, so its search can stop after those IDs. Row numbers are assigned one range block at a time.
    """
    max_low_id = (
        products.orderBy("produit_id")
        .limit(SCORED_AT_ONCE)
        .agg(F.max("produit_id"))
        .first()[0]
    )
    vector = F.array(*(F.col(name) / F.col("weight") for name in FACTOR_COLUMNS)).alias(
        "appeal"
    )
    product_vectors = products.select(
        "produit_id", vector, (F.col("produit_id") <= F.lit(max_low_id)).alias("low_id")
    )
    order = [F.desc("low_id"), F.desc("length"), "produit_id"]
    blocked = with_range_blocks(
        product_vectors.withColumn("length", _norm_upper_bound("appeal")), order
    )
    ranked = with_preceding_aggregates(
        blocked, order=order, block=F.col("block"), sums={"ahead": F.lit(1)}
    )
    position_exprs = (
        f"ahead DIV {PRODUCTS_PER_SHELF} AS shelf",
        f"int(ahead % {PRODUCTS_PER_SHELF}) AS place",
    )
    return ranked.selectExpr("produit_id", "appeal", "length", *position_exprs)


def _remaining_candidate_blocks(
    clients: DataFrame, catalogue: DataFrame, top_k: DataFrame, count: int
) -> DataFrame:
    """Pair each client with every later block that could beat its k-th result (ID ``last_id``, score ``to_match``)."""
    block_aggs = F.max("length").alias("longest"), F.min("produit_id").alias(
        "lowest_id"
    )
    block_stats = catalogue.where("shelf > 0").groupBy("shelf").agg(*block_aggs)
    kth = top_k.where(F.col("row_no") == count).selectExpr(
        "client_id", "score AS to_match", "produit_id AS last_id"
    )
    client_thresholds = clients.join(kth, "client_id", "left").fillna(
        {"to_match": -np.inf, "last_id": 0}
    )
    bound = _round_to_decimals(F.col("length") * F.col("longest"))
    threshold = F.col("to_match")
    is_candidate = (bound > threshold) | (
        (bound == threshold) & (F.col("lowest_id") < F.col("last_id"))
    )
    return client_thresholds.join(F.broadcast(block_stats), is_candidate).drop(
        "longest", "lowest_id"
    )


def _top_products_per_block(
    probes: DataFrame, catalogue: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """For each (client, block) probe, return the top ``count`` unpurchased products that beat the current k-th result.

    Purchases are collected per client and block, so row size does not grow with the catalogue.
    """
    indexed_purchases = lookup_join(
        purchases,
        catalogue.select("produit_id", "shelf", "place"),
        "produit_id",
        "inner",
    )
    join_keys = ["client_id", "shelf"]
    purchased = (
        indexed_purchases.repartition(*join_keys)
        .groupBy(join_keys)
        .agg(F.collect_list("place").alias("owned"))
    )
    tiles = F.broadcast(
        probes.groupBy("shelf").agg(
            F.ceil(F.count("*") / CLIENTS_PER_TILE).alias("tiles")
        )
    )
    clients = probes.join(purchased, join_keys, "left").join(tiles, "shelf")
    clients = clients.withColumn(
        "tile", F.pmod(F.xxhash64("client_id"), F.col("tiles"))
    )
    replicas = catalogue.join(tiles, "shelf").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    # Both sides derive from ``catalogue``, so re-alias their columns to avoid ambiguous self-join references.
    clients, replicas = (
        df.toDF(*df.columns).groupBy("shelf", "tile") for df in (clients, replicas)
    )
    top_k = clients.cogroup(replicas).applyInArrow(
        _make_block_search(count), from_arrow_schema(RECOMMENDATION_SCHEMA)
    )
    return top_k.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType)
            for field in purchases.schema
        }
    )


def _make_block_search(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the top-k search for one tile. The functions are nested so executors do not need this library installed."""

    def round_scores(values: np.ndarray) -> np.ndarray:
        return np.rint(values * 10**DECIMALS) / 10**DECIMALS

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(-1, len(FACTOR_COLUMNS))

    def pop_max(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's maximum score (leftmost on ties) and its product ID, masking the score in place."""
        max_indices = np.arange(len(scores)), scores.argmax(axis=1)
        max_scores, scores[max_indices] = scores[max_indices], -np.inf
        return max_scores, ids[max_indices[1]]

    def search_batch(clients: pa.RecordBatch, block: pa.RecordBatch) -> pa.RecordBatch:
        client_factors = to_matrix(clients["tastes"])
        product_factors = to_matrix(block["appeal"])
        ids = block["produit_id"].to_numpy()
        product_norms = block["length"].to_numpy()
        client_norms, thresholds, kth_ids = (
            clients[name].to_numpy() for name in ("length", "to_match", "last_id")
        )
        is_purchased = np.zeros((len(clients), len(block)), bool)
        buyer_rows = np.repeat(
            np.arange(len(clients)), clients["owned"].value_lengths().fill_null(0)
        )
        is_purchased[buyer_rows, clients["owned"].flatten().to_numpy()] = True

        # Initialize each client's top-k list with copies of its current k-th result.
        k = min(max(count, 1), len(block))
        top_scores, top_ids = (
            np.repeat(column[:, None], k, axis=1) for column in (thresholds, kth_ids)
        )
        for start in range(0, len(block), SCORED_AT_ONCE):
            indices = start + np.argsort(ids[start : start + SCORED_AT_ONCE])
            bound = round_scores(client_norms * product_norms[indices].max())
            kth_scores = top_scores[:, -1]
            active = np.flatnonzero(
                (bound > kth_scores)
                | ((bound == kth_scores) & (ids[indices[0]] < top_ids[:, -1]))
            )
            if not len(active):
                continue
            scores = round_scores(client_factors[active] @ product_factors[indices].T)
            scores[is_purchased[:, indices][active]] = -np.inf
            new_scores, new_ids = zip(
                *(pop_max(scores, ids[indices]) for _ in range(min(k, len(indices))))
            )
            merged = np.column_stack(
                [top_scores[active], *new_scores]
            ), np.column_stack([top_ids[active], *new_ids])
            top_indices = np.lexsort((merged[1], -merged[0]))[:, :k]
            top_scores[active], top_ids[active] = (
                np.take_along_axis(array, top_indices, axis=1) for array in merged
            )

        wins_tie = (
            np.isfinite(top_scores)
            & (top_scores == thresholds[:, None])
            & (top_ids < kth_ids[:, None])
        )
        rows, ranks = np.nonzero(
            ((top_scores > thresholds[:, None]) | wins_tie)[:, :count]
        )
        columns = [
            clients["client_id"].take(rows),
            ranks + 1,
            top_ids[rows, ranks],
            top_scores[rows, ranks],
        ]
        return pa.record_batch(columns, schema=RECOMMENDATION_SCHEMA)

    def search_tile(clients: pa.Table, products: pa.Table) -> pa.Table:
        (block,) = products.sort_by("place").combine_chunks().to_batches()
        results = [
            search_batch(batch, block) for batch in clients.to_batches(SCORED_AT_ONCE)
        ]
        return pa.Table.from_batches(results, RECOMMENDATION_SCHEMA)

    return search_tile


def _norm_upper_bound(vector_col: str) -> Column:
    """Return the L2 norm, slightly inflated so that rounding errors cannot push a score above its bound."""
    return F.sqrt(
        F.aggregate(vector_col, F.lit(0.0), lambda acc, value: acc + value * value)
    ) * (1 + 1e-12)


def _round_to_decimals(value: Column) -> Column:
    return F.rint(value * 10**DECIMALS) / 10**DECIMALS


def _fit_latent_factors(purchases: DataFrame) -> DataFrame:
    """Fit product factors whose dot products approximate the co-purchase matrix; ``weight`` discounts popularity."""
    weight = 1 / F.sqrt(F.count("*") + BUYER_PRIOR)
    random_signs = {
        name: F.signum(F.xxhash64("produit_id", F.lit(name))) for name in FACTOR_COLUMNS
    }
    products = materialize(
        purchases.groupBy("produit_id").agg(weight.alias("weight"))
    ).withColumns(random_signs)
    # Window partitions are bounded: a client has at most one row per product, regardless of purchase volume.
    client_window = Window.partitionBy("client_id")
    leave_one_out_factors = {
        name: (F.sum(name).over(client_window) - F.col(name))
        / F.count("*").over(client_window)
        for name in FACTOR_COLUMNS
    }
    for iteration in range(1, POWER_ITERATIONS + 1):
        updated_factors = (
            _with_product_factors(purchases, products)
            .withColumns(leave_one_out_factors)
            .groupBy("produit_id")
            .agg(
                weight.alias("weight"),
                *((weight * F.sum(name)).alias(name) for name in FACTOR_COLUMNS),
            )
        )
        products = _orthogonalize_factors(
            materialize(updated_factors), by_strength=iteration == POWER_ITERATIONS
        )
    return products


def _with_product_factors(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Join weighted factors onto purchases, repartitioning by client first while rows are only two columns wide."""
    weighted_factors = products.selectExpr(
        "produit_id", *(f"weight * {name} AS {name}" for name in FACTOR_COLUMNS)
    )
    return lookup_join(
        purchases.repartition("client_id"), weighted_factors, "produit_id", "inner"
    )


def _orthogonalize_factors(products: DataFrame, by_strength: bool) -> DataFrame:
    """Rotate the factor columns into an orthogonal basis of their span, setting redundant columns to 0.

    Each column has unit norm or, with ``by_strength``, the square root of its singular value from the last iteration.
    """
    gram_terms = ", ".join(
        f"{left} * {right}" for left in FACTOR_COLUMNS for right in FACTOR_COLUMNS
    )
    gram_entries = (
        products.selectExpr(f"posexplode(array({gram_terms}))")
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    gram = np.zeros((len(FACTOR_COLUMNS), len(FACTOR_COLUMNS)))
    for position, value in gram_entries:
        gram.flat[position] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    singular_values = np.sqrt(
        np.where(
            eigenvalues > 1e-12 * max(eigenvalues.max(), 1e-12), eigenvalues, np.inf
        )
    )
    rotation = eigenvectors / (
        np.sqrt(singular_values) if by_strength else singular_values
    )
    exprs = (
        " + ".join(
            f"{coef:.17e} * {name}" for coef, name in zip(column, FACTOR_COLUMNS)
        )
        for column in rotation.T
    )
    return products.withColumns(
        {name: F.expr(expr) for name, expr in zip(FACTOR_COLUMNS, exprs)}
    )
