"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is randomly rotated and hashed to the nearest signed axis, i.e. its largest-magnitude coordinate. A bucket
key combines several such axes. Besides its home bucket, a vector probes the next-closest buckets (multiprobe LSH).
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from saleslake.llm.arrays import keyed_hash

# Three sign flips, each followed by a Hadamard transform, behave like a fully random rotation.
SIGN_FLIP_ROUNDS = 3
MIN_WIDTH = 32
BUCKETS_PER_VECTOR = 16
CALIBRATION_PAIRS = 1000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, of length n = 2^k, in O(n log n)."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty(columns.shape, columns.dtype)
        np.add(columns[:half], columns[half:], out=transformed[0::2])
        np.subtract(columns[:half], columns[half:], out=transformed[1::2])
        columns = transformed
    return columns


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH for ``width``-dimensional vectors, with ``tables`` independent hash tables and ``axes`` axes per bucket."""

    width: int
    axes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimensions: int,
        min_cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Build a hash that achieves ``recall`` for pairs at exactly ``min_cosine``, and more for closer pairs.

        The number of axes grows with ``num_vectors`` so that unrelated vectors rarely collide. The number of tables is
        calibrated on random pairs, which is valid for any data because only the angle matters after a random rotation.
        """
        width = max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        axes = max(
            2, math.ceil(math.log(BUCKETS_PER_VECTOR * max(num_vectors, 1), 2 * width))
        )
        lsh = cls(width, axes, 1, probes, seed)

        anchors, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, CALIBRATION_PAIRS, width)
        )
        anchors = l2_normalize(anchors)
        orthogonal = l2_normalize(
            orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        )
        left = lsh.buckets(anchors)
        right = lsh.buckets(
            min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
        )
        num_collisions = np.count_nonzero(
            probes_match_bucket(left, right) | probes_match_bucket(right, left)
        )
        collision_prob = (num_collisions + 1) / (CALIBRATION_PAIRS + 2)
        return replace(lsh, tables=math.ceil(math.log(1 - recall, 1 - collision_prob)))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each unit vector and table, with the home bucket first."""
        rotated = unit_vectors.T.astype(np.float32, order="C")[:, None, :]
        for signs in self._signs:
            rotated = hadamard_transform(rotated * signs)
        by_axis = rotated.reshape(
            self.width, self.axes, self.tables, len(unit_vectors)
        ).transpose(1, 3, 2, 0)

        keys = np.tile(
            keyed_hash(self.seed, np.arange(self.tables)), len(unit_vectors)
        )[:, None]
        probe_costs = np.zeros(keys.shape, np.float32)
        for coordinates in by_axis:
            axes, gaps = _nearest_axes(
                coordinates.reshape(-1, self.width), (self.probes + 1) // 2
            )
            candidate_costs = (probe_costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(keys), -1
            )
            best_idx = np.argsort(candidate_costs, axis=1, kind="stable")[
                :, : self.probes
            ]
            prefix_idx, axis_idx = np.divmod(best_idx, axes.shape[1])
            keys = keyed_hash(
                np.take_along_axis(keys, prefix_idx, 1),
                np.take_along_axis(axes, axis_idx, 1),
            )
            probe_costs = np.take_along_axis(candidate_costs, best_idx, 1)
        return keys.view(np.int64).reshape(len(unit_vectors), self.tables, -1)

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = (SIGN_FLIP_ROUNDS, self.width, self.axes * self.tables, 1)
        sign_bits = keyed_hash(
            keyed_hash(self.seed, self.width), np.arange(math.prod(shape))
        ) >> np.uint64(63)
        return (1 - 2 * sign_bits.astype(np.float32)).reshape(shape)


def probes_match_bucket(buckets: np.ndarray, other_buckets: np.ndarray) -> np.ndarray:
    """Return whether any of a vector's probes, listed along the last axis, matches the other vector's home bucket."""
    return (buckets == other_buckets[..., :1]).any(axis=-1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, avoiding overflow and underflow in the norm."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_axes(coordinates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest signed axes and the gaps between their magnitudes and the largest magnitude."""
    rows = np.arange(len(coordinates))
    magnitudes = np.abs(coordinates)
    nearest = np.empty((len(coordinates), k), np.int64)
    for rank in range(k):
        nearest[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, nearest[:, rank]] = -1
    values = np.take_along_axis(coordinates, nearest, 1)
    return 2 * nearest + (values < 0), np.abs(values[:, :1]) - np.abs(values)
