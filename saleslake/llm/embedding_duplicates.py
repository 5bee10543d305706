"""Near-duplicate embedding detection: candidates from multiprobe cross-polytope LSH, verified by exact cosine.

A vector is on the probe side (``guest``) of every bucket it probes and on the build side (``host``) of its home bucket.
Buckets are verified tile by tile with matrix products. Each tile emits a link count per vector and just enough edges
to preserve connectivity, so the pairs of a dense cluster are never materialized. Pairs within the dense core of a hot
bucket skip the matrix product entirely; see ``cores``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import to_padded_matrix
from saleslake.llm.cores import NO_CORE, Cores
from saleslake.llm.cross_polytope import (
    CrossPolytopeHash,
    probes_match_bucket,
    l2_normalize,
)
from saleslake.llm.groups import build_distinct_nodes, group_linked_nodes
from saleslake.llm.tasks import Columns, map_slices
from saleslake.llm.tiles import compare_in_tiles, with_block_counts
from saleslake.llm.vectors import is_finite
from saleslake.operators.joins import aggregate_for_skew_join
from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch

# Results are joined back to rows on a 128-bit hash, so that the join neither shuffles nor sorts the vectors.
FINGERPRINT_COLUMNS = ["first_half", "second_half"]
BUCKET_ASSIGNMENT_SCHEMA = (
    "node long, key long, table short, guest boolean, host boolean"
)
# Sentinel table index that marks an assignment to a core instead of an LSH bucket.
AT_CORE = -1
LINKS_SCHEMA = "node long, links long, joined_to long"


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.999,
    probes: int = 6,
    block_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked if they collide in a bucket and their double-precision cosine similarity is at least
    ``min_cosine``. ``recall`` is the fraction of pairs found at exactly that threshold, regardless of table size;
    closer pairs are missed far less often, and identical vectors are never missed. ``component_id`` is the smallest id
    in the connected component, and the row with that id is marked ``kept``.

    Rows with a null id are never linked, nor are vectors that are null, empty or zero or that have a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows count as linked to each other. Other columns
    are ignored, and empty input returns no rows.

    Each task compares blocks of about ``block_size`` by ``block_size`` vectors at a time.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the recall between 0 and 1."
        )
    is_valid_vector = is_finite("vector") & F.exists(
        "vector", lambda component: component != 0
    )
    fingerprint_exprs = (
        F.xxhash64(F.lit(name), "embedding").alias(name) for name in FINGERPRINT_COLUMNS
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        *fingerprint_exprs,
        F.col("embedding").alias("vector"),
    )

    with Scratch(embeddings.sparkSession) as scratch:
        valid_rows = rows.filter(F.isnotnull("vec_id") & is_valid_vector)
        nodes = build_distinct_nodes(
            valid_rows, "vec_id", [*FINGERPRINT_COLUMNS, "vector"], scratch
        )
        num_nodes, dimensions = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
        lsh = CrossPolytopeHash.sized_for(
            num_nodes, dimensions or 1, min_cosine, recall, probes, seed
        )
        cores = Cores.find(nodes, num_nodes, lsh, min_cosine, crowd=block_size)
        links = scratch.store(
            _EmbeddingMatcher(lsh, cores, min_cosine).links(nodes, block_size, scratch)
        )

        groups = group_linked_nodes(
            nodes, scratch.store(links.select("node", "joined_to").distinct()), scratch
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        node_results = nodes.join(degrees.join(groups, "node"), "node", "left").select(
            *FINGERPRINT_COLUMNS,
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group_id", "first_id").alias("component_id"),
        )
        joined = rows.drop("vector").join(
            scratch.store(node_results.filter("n_links > 0")),
            FINGERPRINT_COLUMNS,
            "left",
        )
        is_linked = F.isnotnull("vec_id") & F.isnotnull("n_links")
        component_id = (
            F.when(is_linked, F.col("component_id"))
            .otherwise(F.col("vec_id"))
            .alias("component_id")
        )
        n_links = F.when(is_linked, F.col("n_links")).otherwise(0).alias("n_links")
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
        return materialize_as_parquet(
            joined.select("vec_id", n_links, component_id).withColumn(
                "kept", is_canonical
            )
        )


@dataclass(frozen=True)
class _EmbeddingMatcher:
    hashing: CrossPolytopeHash
    cores: Cores
    min_cosine: float

    def links(self, nodes: DataFrame, block_size: int, scratch: Scratch) -> DataFrame:
        """Return, per tile and ``node``, the number of ``links`` found and a node they connect it to (``joined_to``).

        Bucket assignments are shuffled without their vectors, which are joined in only for the few buckets where
        nodes collide.
        """
        assignments = scratch.store(
            map_slices(
                nodes.select("node", "vector"), self._seat, BUCKET_ASSIGNMENT_SCHEMA
            )
        )
        with_vectors = with_block_counts(assignments, block_size).join(
            nodes.select("node", "copies", "vector"), "node"
        )
        verified_links = compare_in_tiles(
            with_vectors, self._verify, LINKS_SCHEMA, rows_per_call=512
        )

        members = assignments.filter((F.col("table") == AT_CORE) & F.col("host")).join(
            nodes, "node"
        )
        totals = aggregate_for_skew_join(
            members,
            "key",
            F.sum("copies").alias("total"),
            F.min("node").alias("joined_to"),
        )
        core_links = members.join(totals, "key").selectExpr(
            "node", "total - copies AS links", "joined_to"
        )
        return verified_links.unionByName(core_links)

    def _seat(self, nodes: pa.RecordBatch) -> Columns:
        """Assign nodes to cores and LSH buckets.

        A core's members form its build side and its neighbours its probe side. Only non-members probe the buckets.
        """
        unit_vectors = self._units(nodes)
        (core_ids, probe_mask), buckets = self.cores.place(
            unit_vectors
        ), self.hashing.buckets(unit_vectors)
        probe_idx, table, probe_rank = np.nonzero(
            np.broadcast_to((core_ids == NO_CORE)[:, None, None], buckets.shape)
        )
        member_idx, (neighbour_idx, probed_cores) = np.flatnonzero(
            core_ids != NO_CORE
        ), np.nonzero(probe_mask)
        assignments = (
            np.broadcast_arrays(
                probe_idx,
                buckets[probe_idx, table, probe_rank],
                table,
                True,
                probe_rank == 0,
            ),
            np.broadcast_arrays(member_idx, core_ids[member_idx], AT_CORE, False, True),
            np.broadcast_arrays(neighbour_idx, probed_cores, AT_CORE, True, False),
        )
        row_idx, key, table, is_probe, is_build = map(np.concatenate, zip(*assignments))
        return {
            "node": nodes["node"].take(row_idx),
            "key": key,
            "table": table,
            "guest": is_probe,
            "host": is_build,
        }

    def _verify(
        self,
        probe_rows: pa.RecordBatch,
        build_rows: pa.RecordBatch,
        candidate_mask: np.ndarray,
    ) -> Columns:
        rows = pa.concat_batches([probe_rows, build_rows])
        unit_vectors = self._units(rows)
        probe_idx, build_idx = np.nonzero(
            candidate_mask
            & (
                unit_vectors[: len(probe_rows)] @ unit_vectors[len(probe_rows) :].T
                >= self.min_cosine
            )
        )
        if not len(probe_idx):
            return {"node": [], "links": [], "joined_to": []}

        linked_idx = np.flatnonzero(
            np.bincount(np.concatenate([probe_idx, len(probe_rows) + build_idx]))
        )
        nodes, first_idx = np.unique(
            rows["node"].to_numpy()[linked_idx], return_index=True
        )
        node_idx = np.searchsorted(nodes, rows["node"].to_numpy())
        buckets = self.hashing.buckets(unit_vectors[linked_idx[first_idx]])
        copies = rows["copies"].to_numpy()[linked_idx[first_idx]]
        left, right = _first_collision_pairs(
            buckets,
            node_idx[probe_idx],
            node_idx[len(probe_rows) + build_idx],
            probe_rows["table"].to_numpy()[probe_idx],
        )

        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, src, copies[dst])
        joined_to = nodes[_min_component_labels(src, dst, len(nodes))]
        return {
            "node": nodes[degrees > 0],
            "links": degrees[degrees > 0],
            "joined_to": joined_to[degrees > 0],
        }

    def _units(self, rows: pa.RecordBatch) -> np.ndarray:
        return l2_normalize(to_padded_matrix(rows["vector"], self.hashing.width))


def _first_collision_pairs(
    buckets: np.ndarray, probe_idx: np.ndarray, build_idx: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collide in an earlier table, so that each link is counted in exactly one tile.

    If both nodes probe each other's bucket, the smaller node's probe is kept. Pairs at a core collide only there.
    """
    keep = (
        (table == AT_CORE)
        | (probe_idx < build_idx)
        | ~probes_match_bucket(buckets[build_idx, table], buckets[probe_idx, table])
    )
    for earlier_table in range(table.max()):
        probe_idx = probe_idx[keep]
        build_idx = build_idx[keep]
        table = table[keep]
        left = buckets[probe_idx, earlier_table]
        right = buckets[build_idx, earlier_table]
        keep = (table <= earlier_table) | ~(
            probes_match_bucket(left, right) | probes_match_bucket(right, left)
        )
    return probe_idx[keep], build_idx[keep]


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges must be listed in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
