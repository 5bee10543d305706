"""Near-duplicate detection using LSH banding of DartMinHash signatures, with exact verification on the texts.

To avoid self-joining buckets, each member is first compared with the bucket's pivot (its lowest document id). This
connects most groups in time linear in their size.

In buckets that still contain several groups, each text's unique shingles are counted to get an upper bound on its
similarity to any other text. This prunes the many texts that only share a template, in linear time and with no false
negatives. The rest are filtered by signature, tile by tile, and a text that is a candidate for another group is
verified against all texts in that group.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import (
    keyed_hash,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
)
from saleslake.llm.darts import dart_minhash_signatures
from saleslake.llm.groups import build_distinct_nodes, group_linked_nodes
from saleslake.llm.rows import select_rows_by_key, row_key
from saleslake.llm.tasks import Columns, map_slices, with_computed_columns
from saleslake.llm.tiles import compare_in_tiles, with_block_counts
from saleslake.llm.words import PassageHashes, Words, utf8_bytes, valid_text
from saleslake.operators.joins import disable_auto_broadcast, aggregate_for_skew_join
from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch

SIGNATURES_PER_BLOCK = 256
TEXT_BYTES_PER_BLOCK = 1 << 19
# Per-row overhead added to a text's byte size, which caps a block of short texts at a few hundred rows.
TEXT_OVERHEAD = 2048
# Skip exact comparison when signature similarity is more than this many standard deviations below the threshold.
SCREEN_DEVIATIONS = 4.5
SHINGLES_PER_PRODUCT = 4096
SHINGLE_SCHEMA = "node long, shingle long, times long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if the weighted Jaccard similarity of their shingles reaches ``threshold``.

    A shingle is ``shingle_words`` consecutive lowercased words, weighted by its occurrence count. A text with fewer
    words is a single shingle. With the default bands, the false negative rate is 1 in 15,000 for a pair at the
    threshold, and 1 in four million for a pair at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes must be positive."
            )

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as arrays of text indices, shingle hashes and occurrence counts."""
        words = Words.between_spaces(pc.utf8_lower(texts))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        text_idx = lengths_to_parent_indices(counts)
        lengths = np.minimum(words.counts, self.shingle_words)[text_idx]
        hashes = PassageHashes(words.hashes()).of(
            concat_ranges(words.offsets[:-1], counts), lengths
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        starts = run_starts(hashes + text_idx.view(np.uint64))
        return (
            text_idx[starts],
            keyed_hash(hashes[starts], self.seed),
            np.diff(starts, append=len(hashes)),
        )

    def sign(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's ``shingles`` count and ``signature`` (one byte per coordinate; null if no shingles)."""
        text_idx, shingles, counts = self.shingles(batch["text"])
        signatures = dart_minhash_signatures(
            text_idx, shingles, counts, len(batch), self.coordinates
        ).astype(np.uint8)
        totals = np.bincount(text_idx, counts, len(batch)).astype(np.int64)
        return {
            "shingles": totals,
            "signature": [
                row.tobytes() if n else None for row, n in zip(signatures, totals)
            ],
        }

    def list_shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per ``node`` and distinct ``shingle``, with its occurrence count as ``times``."""
        text_idx, shingles, counts = self.shingles(batch["text"])
        return {
            "node": batch["node"].take(text_idx),
            "shingle": shingles.view(np.int64),
            "times": counts,
        }

    def exact(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compute the exact similarity matrix between two arrays of texts. Every text must have at least one word."""
        (left_rows, left_items), (right_rows, right_items) = self._occurrences(
            left
        ), self._occurrences(right)
        distinct, inverse = np.unique(
            np.concatenate([left_items, right_items]), return_inverse=True
        )
        item_ids = inverse[: len(left_items)], inverse[len(left_items) :]
        is_shared = np.logical_and(
            *(np.bincount(side, minlength=len(distinct)) for side in item_ids)
        )
        column_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)

        intersection = np.zeros((len(left), len(right)))
        for start in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
            left_matrix = _incidence_matrix(
                left_rows, column_idx[item_ids[0]] - start, len(left)
            )
            intersection += (
                left_matrix
                @ _incidence_matrix(
                    right_rows, column_idx[item_ids[1]] - start, len(right)
                ).T
            )
        return intersection / (
            np.bincount(left_rows)[:, None] + np.bincount(right_rows) - intersection
        )

    def screen(
        self, left: pa.RecordBatch, right: pa.RecordBatch, pair_mask: np.ndarray
    ) -> Columns:
        """Pair each left ``node`` with the ``label`` of every larger group in ``right`` that may contain a match."""

        def pair_values(column: str) -> tuple[np.ndarray, np.ndarray]:
            return left[column].to_numpy()[:, None], right[column].to_numpy()

        right_is_larger = np.less(*pair_values("size")) | (
            np.equal(*pair_values("size")) & np.less(*pair_values("label"))
        )
        max_overlap = np.minimum(*pair_values("shared"))
        can_match = (
            max_overlap / (np.add(*pair_values("shingles")) - max_overlap)
            >= self.threshold
        )
        left_idx, right_idx = np.nonzero(pair_mask & right_is_larger & can_match)
        left_sig, right_sig = (
            utf8_bytes(side["signature"])[0].reshape(-1, self.coordinates)
            for side in (left, right)
        )
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / self.coordinates)
        is_similar = (left_sig[left_idx] == right_sig[right_idx]).mean(
            axis=1
        ) >= self.threshold - SCREEN_DEVIATIONS * stddev
        candidates = [
            left["node"].to_numpy()[left_idx[is_similar]],
            right["label"].to_numpy()[right_idx[is_similar]],
        ]
        return dict(zip(("node", "label"), np.unique(candidates, axis=1)))

    def confirm(
        self, left: pa.RecordBatch, right: pa.RecordBatch, pair_mask: np.ndarray
    ) -> Columns:
        """Return the ``node`` and candidate ``label`` of each left row that is a near duplicate of a right row."""
        matches = left.filter(
            (
                pair_mask & (self.exact(left["text"], right["text"]) >= self.threshold)
            ).any(axis=1)
        )
        return {"node": matches["node"], "label": matches["label"]}

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expand shingles to one distinct item per occurrence, so that set overlap equals weighted overlap."""
        text_idx, shingles, counts = self.shingles(texts)
        return np.repeat(text_idx, counts), np.repeat(shingles, counts) + concat_ranges(
            0, counts
        ).view(np.uint64)


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``group_id`` and a ``kept`` flag for each row of ``documents``.

    A group is a connected component of near duplicates, identified by its smallest id. Rows with a null id, a null
    text or no words never match; each is kept as its own group. Rows that share an id are compared independently on
    their full text, regardless of length. Other columns are ignored, and an empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, similarity).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that ``find_duplicate_groups`` marks as kept, deduplicated on id and text."""
    kept_keys = (
        _assign_duplicate_groups(documents, similarity)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    return select_rows_by_key(documents, row_key("text"), kept_keys)


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"),
        row_key("text").alias("row_key"),
        F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("fingerprint"),
        (F.octet_length("text") + TEXT_OVERHEAD).alias("weight"),
        F.when(F.isnotnull("doc_id"), valid_text()).alias("text"),
    )
    signatures = with_computed_columns(
        texts, similarity.sign, "shingles long, signature binary", text=F.col("text")
    )
    with Scratch(documents.sparkSession) as scratch, disable_auto_broadcast(
        documents.sparkSession
    ):
        signatures = scratch.store(signatures.drop("text"))
        comparable = signatures.filter(F.isnotnull("signature"))
        nodes = build_distinct_nodes(
            comparable,
            "doc_id",
            ["fingerprint", "signature", "shingles", "weight"],
            scratch,
        )
        groups = _NearDuplicateSearch(texts, nodes, similarity, scratch).groups()
        group_ids = nodes.join(groups, "node", "left").select(
            "fingerprint", F.coalesce("group_id", "first_id").alias("id")
        )
        assignments = comparable.join(group_ids, "fingerprint").unionByName(
            signatures.filter(F.isnull("signature")).withColumn("id", F.col("doc_id"))
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("id")).alias("kept")
        return materialize_as_parquet(
            assignments.select(
                "doc_id", F.col("id").alias("group_id"), is_kept, "row_key"
            )
        )


class _NearDuplicateSearch:
    """Groups ``nodes`` (distinct texts) by similarity. Text is fetched only for nodes that share an LSH bucket."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        scratch: Scratch,
    ):
        self.similarity = similarity
        self.scratch = scratch
        self.members = scratch.store(self._bucket_members(nodes))
        candidate_nodes = nodes.join(self.members.select("node").distinct(), "node")
        join_keys = ["first_id", "fingerprint"]
        with_texts = candidate_nodes.join(
            texts.selectExpr("doc_id AS first_id", "fingerprint", "text"), join_keys
        )
        self.nodes = scratch.store(with_texts.dropDuplicates(join_keys))

    def groups(self) -> DataFrame:
        """Return the groups of nodes that have a near duplicate, in the schema of ``group_linked_nodes``."""
        candidates = self.members.filter("node != pivot").selectExpr(
            "node", "pivot AS label"
        )
        edges = self._confirmed(
            candidates,
            residents=self.members.selectExpr("pivot AS node", "pivot AS label"),
        )
        groups = self.scratch.store(group_linked_nodes(self.nodes, edges, self.scratch))

        labels = self.nodes.select("node").join(groups.drop("group_id"), "node", "left")
        labels = labels.withColumns(
            {"label": F.coalesce("label", "node"), "size": F.coalesce("size", F.lit(1))}
        )
        new_edges = self._confirmed(
            self._visits_between_groups(labels),
            residents=labels.select("node", "label"),
        )
        if new_edges.isEmpty():
            return groups
        return group_linked_nodes(
            self.nodes, groups.select("node", "label").union(new_edges), self.scratch
        )

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        """Return (key, node, pivot) for buckets with multiple nodes. The pivot has the lowest ``first_id``."""
        band = F.col("band")
        size = self.similarity.band_size
        entries = nodes.withColumn(
            "band", F.explode(F.lit(list(range(self.similarity.bands))))
        ).select(
            F.xxhash64(band, F.substring("signature", band * size + 1, size)).alias(
                "key"
            ),
            "node",
            "first_id",
        )
        pivot = F.min_by("node", "first_id").alias("pivot")
        buckets = aggregate_for_skew_join(
            entries, "key", pivot, F.count("*").alias("nodes")
        ).filter("nodes > 1")
        return entries.join(buckets, "key").select("key", "node", "pivot")

    def _visits_between_groups(self, labels: DataFrame) -> DataFrame:
        """Find cross-group (node, label) candidates for the nodes outside each bucket's largest group."""
        labelled_members = self.scratch.store(
            self.members.drop("pivot").join(labels, "node")
        )
        buckets = labelled_members.groupBy("key").agg(
            F.max(F.struct("size", "label"))["label"].alias("largest"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        mixed = labelled_members.join(
            self.scratch.store(buckets.filter("mixed").drop("mixed")), "key"
        )
        flagged = mixed.withColumns(
            {"guest": F.col("label") != F.col("largest"), "host": F.lit(True)}
        ).drop("largest")
        candidate_nodes = self.scratch.store(self._contenders(mixed.select("node")))
        tiled = with_block_counts(
            flagged.join(candidate_nodes, "node"), SIGNATURES_PER_BLOCK
        )
        return compare_in_tiles(
            tiled, self.similarity.screen, "node long, label long", rows_per_call=256
        )

    def _contenders(self, node_ids: DataFrame) -> DataFrame:
        """Filter to nodes with enough shingles ``shared`` with the rest of ``node_ids`` to reach the threshold."""
        nodes = self.nodes.join(node_ids.distinct(), "node")
        shingles = map_slices(
            nodes.select("node", "text"), self.similarity.list_shingles, SHINGLE_SCHEMA
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.sum("times").alias("times"),
        )
        unique_counts = (
            shingle_stats.filter("holders = 1")
            .groupBy("node")
            .agg(F.sum("times").alias("unique"))
        )
        shared_count = (F.col("shingles") - F.zeroifnull("unique")).alias("shared")
        node_stats = nodes.join(unique_counts, "node", "left").select(
            "node", "signature", "shingles", shared_count
        )
        return node_stats.filter(
            F.col("shared") / F.col("shingles") >= self.similarity.threshold
        )

    def _confirmed(self, candidates: DataFrame, residents: DataFrame) -> DataFrame:
        """Keep the (node, label) ``candidates`` that are near duplicates of a ``residents`` node with that label."""
        flagged = candidates.withColumn("guest", F.lit(True)).unionByName(
            residents.withColumn("guest", F.lit(False))
        )
        flagged = flagged.distinct().withColumns(
            {"key": F.col("label"), "host": ~F.col("guest")}
        )
        with_weights = self.scratch.store(
            flagged.join(self.nodes.select("node", "weight"), "node")
        )
        tiled = with_block_counts(with_weights, TEXT_BYTES_PER_BLOCK, F.col("weight"))
        with_texts = tiled.join(self.nodes.select("node", "text"), "node")
        matches = compare_in_tiles(
            with_texts,
            self.similarity.confirm,
            "node long, label long",
            rows_per_call=8,
        )
        return self.scratch.store(matches)


def _incidence_matrix(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    """Build a binary matrix with ones at (``rows``, ``columns``), ignoring out-of-range columns."""
    in_bounds = (columns >= 0) & (columns < SHINGLES_PER_PRODUCT)
    matrix = np.zeros((n_rows, SHINGLES_PER_PRODUCT), np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
