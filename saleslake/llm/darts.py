"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element has a (weight, rank) quadrant divided into unit cells. A hash of the element and cell generates a Poisson
number of random points ("darts") in that cell, so all sets share the same darts. A dart hits a set if it lies below
the set's weight for that element. Each dart maps to one signature slot, which keeps the hit with the lowest rank. Two
sets keep the same dart with probability equal to their weighted Jaccard similarity.

Only the ranks needed to fill all k slots are scanned. A set of total weight w therefore costs about w + k log k
steps, whereas hashing each element for each slot would cost w × k.
"""

import math

import numpy as np

from saleslake.llm.arrays import (
    hashes_to_uniform,
    keyed_hash,
    lengths_to_parent_indices,
    concat_ranges,
)

# CDF of the Poisson distribution with mean 1: the probability of at most 0, 1, 2 ... darts in a cell.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
# Dart count, indexed by the top 16 bits of a cell's hash.
DART_COUNT_BY_HASH = np.searchsorted(
    POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.int8)


def dart_minhash_signatures(
    set_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` 64-bit values for each set, or all zeros for a set with zero weight.

    Set ``set_ids[i]`` contains the element ``element_hashes[i]`` exactly once, with non-negative weight ``weights[i]``.
    """
    total_weights = np.bincount(set_ids, weights, num_sets)
    min_ranks = np.full(num_sets * num_hashes, np.inf)
    signatures = np.zeros(num_sets * num_hashes, np.uint64)
    # This many darts fill every slot with probability about 2/3. Incomplete sets continue with higher ranks.
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    start_ranks = np.zeros(num_sets, np.int64)

    strip_counts = np.ceil(weights).astype(np.int64)
    element_idx = lengths_to_parent_indices(strip_counts)
    level = concat_ranges(0, strip_counts)
    strip_set_ids = set_ids[element_idx]
    strip_keys = keyed_hash(element_hashes[element_idx], level)
    heights = weights[element_idx] - level
    while len(strip_set_ids):
        rank_spans = np.ceil(
            target_darts / np.where(total_weights > 0, total_weights, np.inf)
        ).astype(np.int64)
        strip_idx, ranks, dart_hashes = _find_dart_hits(
            strip_keys, heights, start_ranks[strip_set_ids], rank_spans[strip_set_ids]
        )
        slots = strip_set_ids[strip_idx] * num_hashes + (
            (dart_hashes >> np.uint64(32)) * np.uint64(num_hashes) >> np.uint64(32)
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        min_rank_idx = np.flatnonzero(min_ranks[slots] == ranks)
        signatures[slots[min_rank_idx]] = dart_hashes[min_rank_idx]

        unfilled = np.isinf(min_ranks.reshape(num_sets, num_hashes)).any(axis=1)[
            strip_set_ids
        ]
        strip_set_ids = strip_set_ids[unfilled]
        strip_keys = strip_keys[unfilled]
        heights = heights[unfilled]
        start_ranks = start_ranks + rank_spans
        target_darts = 2 * num_hashes
    return signatures.reshape(num_sets, num_hashes)


def _find_dart_hits(
    strip_keys: np.ndarray,
    heights: np.ndarray,
    start_ranks: np.ndarray,
    cell_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, rank and hash of each dart below ``heights``.

    Scans ``cell_counts`` consecutive cells of each strip, starting at ``start_ranks``.
    """
    strip_idx = lengths_to_parent_indices(cell_counts)
    cell_ranks = concat_ranges(start_ranks, cell_counts)
    cell_keys = keyed_hash(strip_keys[strip_idx], cell_ranks)
    dart_counts = DART_COUNT_BY_HASH.take((cell_keys >> np.uint64(48)).view(np.int64))
    cell_idx = lengths_to_parent_indices(dart_counts)
    strip_idx = strip_idx[cell_idx]
    dart_hashes = keyed_hash(cell_keys[cell_idx], concat_ranges(0, dart_counts))
    ranks = cell_ranks[cell_idx] + hashes_to_uniform(keyed_hash(dart_hashes, 0))
    if heights.min() >= 1:
        return strip_idx, ranks, dart_hashes
    is_hit = hashes_to_uniform(keyed_hash(dart_hashes, 1)) < heights[strip_idx]
    return strip_idx[is_hit], ranks[is_hit], dart_hashes[is_hit]
