"""Dense cores of hot LSH buckets, whose links do not need pairwise verification.

By the triangle inequality, all vectors within half the threshold angle of a centroid are linked to each other. A
core's link counts therefore follow from its size, even if it holds a third of all rows. Likewise, only vectors within
1.5 times the threshold angle can link to a core member. Centroid placement affects performance, not the links found.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import to_padded_matrix
from saleslake.llm.cross_polytope import CrossPolytopeHash, l2_normalize

# Approximate sample size in vector components, and the maximum number of largest buckets to search for centroids.
SAMPLE_COMPONENTS, MAX_CORES = 1 << 21, 64
MIN_SAMPLE_COUNT = 4
# In radians; well above the floating-point error of an angle.
TOLERANCE = 1e-6
NO_CORE = -1


@dataclass(frozen=True)
class Cores:
    """Unit-length core centroids (``centres``) and the maximum ``angle`` between linked vectors."""

    centres: np.ndarray
    angle: float

    @classmethod
    def find(
        cls,
        nodes: DataFrame,
        num_nodes: int,
        lsh: CrossPolytopeHash,
        min_cosine: float,
        crowd: int,
    ) -> "Cores":
        """Estimate from a sample the centroids of buckets that hold more than roughly ``crowd`` nodes."""
        fraction = min(SAMPLE_COMPONENTS / lsh.width / max(num_nodes, 1), 1)
        sample = (
            nodes.filter(F.pmod(F.xxhash64("vector"), 1 << 53) < fraction * 2**53)
            .select("vector")
            .toArrow()
        )
        unit_vectors = l2_normalize(
            to_padded_matrix(sample["vector"].combine_chunks(), lsh.width)
        )
        angle = math.acos(min_cosine)
        home_buckets = (
            replace(lsh, tables=1, probes=1).buckets(unit_vectors).ravel()
            if len(unit_vectors)
            else np.zeros(0)
        )
        buckets, sizes = np.unique(home_buckets, return_counts=True)
        top_indices = np.argsort(-sizes, kind="stable")[:MAX_CORES]

        centroids = np.zeros((0, lsh.width))
        for bucket in buckets[
            top_indices[sizes[top_indices] > max(crowd * fraction, MIN_SAMPLE_COUNT)]
        ]:
            centroid = l2_normalize(
                unit_vectors[home_buckets == bucket].sum(axis=0, keepdims=True)
            )
            if (centroids @ centroid[0] < math.cos(angle / 2)).all():
                centroids = np.vstack([centroids, centroid])
        return cls(centroids, angle)

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's core id (or ``NO_CORE``) and a mask of the cores it must be compared against.

        For two neighbouring cores, only members of the higher-numbered core probe the other.
        """
        angles = np.arccos(np.clip(unit_vectors @ self.centres.T, -1, 1))
        core_ids = np.arange(len(self.centres))
        first_core = np.where(
            angles < self.angle / 2 - TOLERANCE, core_ids, MAX_CORES
        ).min(axis=1, initial=MAX_CORES)
        probe_mask = (angles < 1.5 * self.angle + TOLERANCE) & (
            core_ids < first_core[:, None]
        )
        return np.where(first_core < MAX_CORES, first_core, NO_CORE), probe_mask
