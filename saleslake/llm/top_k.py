"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

The corpus is split into shards. A shard holds one list per dimension, sorted by descending magnitude, and queries only
scan these lists sequentially. The unread values of each list lie in a known range, which gives every row a lower and
an upper bound on its score. A row is pruned once its upper bound is below the k-th best lower bound, and the search
stops when only k candidates remain. Their exact scores are then computed from the rest of the lists.

Queries are also split into blocks, so neither side is broadcast, and each shard emits only k rows per query.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.arrays import list_lengths, to_padded_matrix
from saleslake.llm.tasks import Columns
from saleslake.llm.tiles import compare_in_tiles

# The fraction of each list still unread at each bounds check. The bounds prune little until half has been read.
CHECKPOINT_UNREAD_FRACTIONS = (1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 32, 1 / 64, 1 / 128, 0)
# The number of queries that share a scan. Small enough that most rows are soon pruned for all of them.
QUERIES_PER_SCAN = 32
INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int = 5, block_size: int = 4096
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query as ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    rows with the query's own id are excluded. Rows with a null id, vector or component are skipped. Shorter vectors
    are zero-padded. Duplicate corpus rows are ranked separately, while queries are deduplicated. Scores are exact,
    except that they are clamped to the int64 range. The result is empty if either input is empty.

    Each task holds about ``block_size`` corpus rows and as many queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_vectors = _prepare_vectors(queries).distinct()
    corpus_vectors = _prepare_vectors(corpus)
    all_vectors = query_vectors.withColumn("guest", F.lit(True)).unionByName(
        corpus_vectors.withColumn("guest", F.lit(False))
    )
    tiling_cols = {
        "key": F.lit(0),
        "host": ~F.col("guest"),
        "guest_blocks": F.lit(queries.count() // block_size + 1),
        "host_blocks": F.lit(corpus.count() // block_size + 1),
    }
    # Keep at most k duplicates of a row: any more cannot reach the top k and would skew a single shard.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("node", "guest", "vector").orderBy("node")
    )
    capped = (
        all_vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k)
        .drop("copy")
    )
    tiled = capped.withColumns(tiling_cols).withColumn(
        "query_key", F.xxhash64("vector")
    )
    shard_results = compare_in_tiles(
        tiled,
        partial(_search_shard, k=k),
        "query_id long, query_key long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _ScanSegment:
    """One scan step over all lists: the entries read, a mask of unread entries, and each list's unread value range."""

    entries: np.ndarray
    unread: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class SortedLists:
    """A shard's sorted lists, stored in segments so that one matrix multiplication scans a segment for many queries."""

    def __init__(self, vectors: np.ndarray):
        self.size = len(vectors)
        dimensions = np.arange(vectors.shape[1])
        order = np.argsort(-np.abs(vectors), axis=0)
        sorted_values = np.take_along_axis(vectors, order, 0)
        self.stretches = []
        unread = np.ones(vectors.shape, bool)
        depth = 0
        for unread_fraction in CHECKPOINT_UNREAD_FRACTIONS:
            segment_slice = slice(depth, math.ceil(self.size * (1 - unread_fraction)))
            depth = math.ceil(self.size * (1 - unread_fraction))
            entries = np.zeros_like(vectors)
            unread = unread.copy()
            remaining = sorted_values[depth:]
            (
                entries[order[segment_slice], dimensions],
                unread[order[segment_slice], dimensions],
            ) = (sorted_values[segment_slice], False)
            self.stretches.append(
                _ScanSegment(
                    entries,
                    unread,
                    remaining.min(0, initial=0),
                    remaining.max(0, initial=0),
                )
            )

    def best(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Find each query's top ``k`` ``allowed`` rows, as (query indices, row indices, scores, segments read)."""
        row_idx, is_candidate = np.arange(self.size), allowed
        partial_scores = np.zeros(allowed.shape, queries.dtype)
        segments_read = 0
        while (is_candidate.sum(axis=1) > k).any():
            segment, segments_read = self.stretches[segments_read], segments_read + 1
            partial_scores += queries @ segment.entries[row_idx].T
            unread = segment.unread[row_idx].T.astype(queries.dtype)
            contribution_bounds = queries * segment.lowest, queries * segment.highest
            # Encode the row index as the least significant digit so that scores are unique and earlier rows win ties.
            lower_bounds = (
                partial_scores + np.minimum(*contribution_bounds) @ unread
            ) * self.size - row_idx
            upper_bounds = (
                partial_scores + np.maximum(*contribution_bounds) @ unread
            ) * self.size - row_idx
            threshold = np.partition(
                np.where(is_candidate, lower_bounds, lower_bounds.min()), -k, axis=1
            )[:, [-k]]
            is_candidate = is_candidate & (upper_bounds >= threshold)
            active_idx = np.flatnonzero(is_candidate.any(axis=0))
            row_idx, partial_scores, is_candidate = (
                row_idx[active_idx],
                partial_scores.take(active_idx, 1),
                is_candidate.take(active_idx, 1),
            )

        query_idx, candidate_idx = np.nonzero(is_candidate)
        remaining_scores = sum(
            (queries[query_idx] * segment.entries[row_idx[candidate_idx]]).sum(axis=1)
            for segment in self.stretches[segments_read:]
        )
        return (
            query_idx,
            row_idx[candidate_idx],
            partial_scores[query_idx, candidate_idx] + remaining_scores,
            segments_read,
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("node"), F.col("vector").cast("array<long>")
    )


def _search_shard(
    queries: pa.RecordBatch, shard: pa.RecordBatch, allowed: np.ndarray, k: int
) -> Columns:
    if not allowed.any():
        return {"query_id": [], "query_key": [], "vec_id": [], "score": []}
    id_order = np.argsort(shard["node"].to_numpy())
    query_matrix, shard_matrix = _to_exact_matrices(
        queries["vector"], shard["vector"].take(id_order)
    )
    sorted_lists = SortedLists(shard_matrix)
    results = []
    for offset in range(0, len(queries), QUERIES_PER_SCAN):
        query_slice = slice(offset, offset + QUERIES_PER_SCAN)
        query_idx, row_idx, scores, _ = sorted_lists.best(
            query_matrix[query_slice], allowed[query_slice].take(id_order, 1), k
        )
        results.append(
            (
                offset + query_idx,
                id_order[row_idx],
                np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(np.int64),
            )
        )
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    return {
        "query_id": queries["node"].take(query_idx),
        "query_key": queries["query_key"].take(query_idx),
        "vec_id": shard["node"].take(row_idx),
        "score": scores,
    }


def _to_exact_matrices(queries: pa.Array, vectors: pa.Array) -> list[np.ndarray]:
    """Convert both inputs to matrices: float64 (fastest to multiply) if all bounds stay exact, else Python integers."""
    width = int(max(list_lengths(queries).max(), list_lengths(vectors).max(), 1))
    matrices = [to_padded_matrix(queries, width), to_padded_matrix(vectors, width)]
    largest_product = math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    fits_float64 = (largest_product * width + 1) * len(vectors) < 2**53
    return [
        matrix.astype(np.float64 if fits_float64 else object) for matrix in matrices
    ]
