"""Substring deduplication by seed and extend.

1. *Seed.* Every window of ``min_words`` words elects its shorter passage with the least hash as its anchor
   (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows elect the same anchor, so no repeat is missed, and
   neighbouring windows mostly agree, so there are few anchors. The windows that elect an anchor make up its stretch.
2. *Join.* Documents meet on their anchors. Most anchors occur in one document only and go no further.
3. *Extend.* From a shared anchor, a match grows word by word to the left and to the right. A stretch that equals the
   anchor's first one is known to match from end to end, so copies need not send their words anywhere.
4. *Chain.* Overlapping matches with the same source are joined into maximal repeats.

Words and passages are compared by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.arrays import (
    keyed_hash,
    list_lengths,
    build_list_array,
    lengths_to_parent_indices,
    to_padded_matrix,
    concat_ranges,
    run_starts,
)
from saleslake.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    unique_column_name,
    with_computed_columns,
)
from saleslake.llm.words import PassageHashes, Words, valid_text
from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch

SEED_SCHEMA = "doc_id long, row_hash long, start int, end int, anchor long, anchor_at int, stretch long"
FLANKED_SEED_SCHEMA = "doc_id long, row_hash long, anchor long, anchor_at int, parts long, before array<long>, after array<long>"
MATCH_SCHEMA = "doc_id long, row_hash long, start int, end int, source_id long, source_start int, anchor long, passage long"
DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long"
REPEAT_COLUMNS = ["doc_id", "row_hash", "start", "end", "source_id", "source_start"]
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeats(
    documents: DataFrame, min_words: int = 50, **search: int
) -> DataFrame:
    """``documents`` without the passages of at least ``min_words`` words that a smaller ``doc_id`` also has.

    ``text`` loses the repeated words, with the white space after them, and keeps its layout otherwise. ``n_words`` and
    ``n_removed`` count the words before the cut and those removed; they replace columns of these names. Every row is
    returned with its other columns, a null text as null with no words, and an empty table stays empty. Texts may have
    any length. See ``maximal_repeats`` for the rules on ids and repeated rows, and for the ``search`` options.
    """
    found = find_maximal_repeats(documents, min_words, **search)
    doc_id, row_hash, spans = (
        unique_column_name(documents, name) for name in ("cut_id", "row_hash", "spans")
    )
    cuts = found.groupBy(
        F.col("doc_id").alias(doc_id), F.col("row_hash").alias(row_hash)
    ).agg(F.collect_list(F.struct("start", "end")).alias(spans))
    marked = documents.join(
        cuts,
        (F.col("doc_id") == F.col(doc_id)) & (_row_hash() == F.col(row_hash)),
        "left",
    )
    return with_computed_columns(
        marked,
        _remove_repeated_words,
        DEDUPLICATED_TEXT_SCHEMA,
        text=valid_text(),
        spans=F.col(spans),
    ).drop(doc_id, row_hash, spans)


def find_maximal_repeats(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 20, crowd: int = 256
) -> DataFrame:
    """The passages of at least ``min_words`` words that a document shares with one of a smaller ``doc_id``.

    A row says that the words from ``start`` up to ``end`` of ``doc_id`` also stand at ``source_start`` in
    ``source_id``. Words are runs of anything but ASCII white space, numbered from 0. A passage that thousands share is
    not listed against each of them, but the rows cover exactly the words in windows that an earlier document has.

    Repeats within one document do not count. Rows that share an id are each judged on their own text, and told apart
    by ``row_hash``. Rows with a null id or a null text take no part.

    An anchor that occurs more than ``crowd`` times is split over several tasks. Neither that nor the length of
    anchors changes which words are covered.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("Repeats and anchors must have at least one word.")
    matcher = _Matcher(min_words, min(anchor_words, min_words))
    texts = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        _row_hash().alias("row_hash"),
        valid_text().alias("text"),
    )
    with Scratch(documents.sparkSession) as scratch:
        seeds = scratch.store(map_slices(texts, matcher.seeds, SEED_SCHEMA))
        shared = scratch.store(
            seeds.join(scratch.store(_find_shared_anchors(seeds, crowd)), "anchor")
        )
        is_copy = (F.col("stretch") == F.col("source_stretch")) & (
            F.col("doc_id") > F.col("source_id")
        )
        extended = _extend_matches(
            texts, shared.filter(F.col("varies") & ~is_copy), matcher, scratch
        )
        return materialize_as_parquet(
            _merge_adjacent_matches(
                shared.filter(is_copy).select(REPEAT_COLUMNS).unionByName(extended)
            )
        )


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_shared_anchors(seeds: DataFrame, crowd: int) -> DataFrame:
    """The anchors of several documents, each with an occurrence in the first of them and its number of ``parts``.

    A crowd of n is split into √n parts, so that neither a part nor what the parts have in common exceeds √n rows.
    """
    occurrences = F.count("*")
    anchors = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc_id", "start", "stretch")).alias("first"),
        F.max("doc_id").alias("last_id"),
        (F.min("stretch") != F.max("stretch")).alias("varies"),
        F.when(occurrences > crowd, F.ceil(F.sqrt(occurrences)))
        .otherwise(1)
        .alias("parts"),
    )
    return anchors.filter("first.doc_id < last_id").selectExpr(
        "anchor",
        "varies",
        "parts",
        "first.doc_id AS source_id",
        "first.start AS source_start",
        "first.stretch AS source_stretch",
    )


def _extend_matches(
    texts: DataFrame, seeds: DataFrame, matcher: "_Matcher", scratch: Scratch
) -> DataFrame:
    """Fetch the words on both sides of ``seeds``, and extend the matches between those of one anchor."""
    wanted = seeds.groupBy("doc_id", "row_hash").agg(
        F.collect_set(F.struct("start", "end", "anchor", "anchor_at", "parts")).alias(
            "seeds"
        )
    )
    fetched = texts.join(wanted, ["doc_id", "row_hash"]).dropDuplicates(
        ["doc_id", "row_hash"]
    )
    part = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("doc_id", "row_hash", "anchor_at"), F.col("parts"))
    )
    dealt = map_slices(fetched, matcher.flanks, FLANKED_SEED_SCHEMA).withColumn(
        "part", part
    )
    matches = scratch.store(
        map_groups(dealt, "part", matcher.extend, MATCH_SCHEMA, rows=2048)
    )

    # A window that is the first of its kind in one part of a crowd may have an earlier one in another part.
    first = F.min(F.struct("doc_id", "start")).over(
        Window.partitionBy("anchor", "passage")
    )
    across_parts = matches.filter(F.isnull("source_id")).withColumns(
        {"source_id": first["doc_id"], "source_start": first["start"]}
    )
    return (
        matches.unionByName(across_parts)
        .filter("source_id < doc_id")
        .select(REPEAT_COLUMNS)
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Join the matches that touch each other in both documents."""
    diagonal = ["doc_id", "row_hash", "source_id", "shift"]
    along = Window.partitionBy(diagonal).orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("shift", F.col("source_start") - F.col("start"))
        .withColumn("after_gap", F.col("start") > reached)
        .withColumn("repeat", F.count_if("after_gap").over(along))
        .groupBy(*diagonal, "repeat")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_start").alias("source_start"),
        )
        .select(REPEAT_COLUMNS)
    )


@dataclass(frozen=True)
class _Matcher:
    """The steps that run on batches inside tasks."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The words that a match needs besides its anchor."""
        return self.min_words - self.anchor_words

    def seeds(self, texts: pa.RecordBatch) -> Columns:
        """One row for each anchor, with the bounds and the hash of its stretch."""
        words = Words.between_spaces(texts["text"])
        passages = PassageHashes(words.hashes())
        candidates = passages.of(
            np.arange(len(words) - self.anchor_words + 1), self.anchor_words
        )
        windows = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        elected = _sliding_argmin(candidates, self.reach + 1)[windows]
        firsts = run_starts(elected)
        anchors_at = elected[firsts]
        starts = windows[firsts]
        lengths = np.diff(firsts, append=len(windows)) + self.min_words - 1
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        origins = words.offsets[rows]
        return {
            "doc_id": texts["doc_id"].take(rows),
            "row_hash": texts["row_hash"].take(rows),
            "start": starts - origins,
            "end": starts + lengths - origins,
            "anchor": candidates[anchors_at].view(np.int64),
            "anchor_at": anchors_at - origins,
            "stretch": passages.of(starts, lengths).view(np.int64),
        }

    def flanks(self, texts: pa.RecordBatch) -> Columns:
        """Each listed seed with the hashed words of its stretch, read outwards from the anchor."""
        words = Words.between_spaces(texts["text"])
        seeds = texts["seeds"].flatten()
        hashes = words.hashes().view(np.int64)
        rows = lengths_to_parent_indices(list_lengths(texts["seeds"]))
        start, at, end = (
            seeds.field(name).to_numpy() + words.offsets[rows]
            for name in ("start", "anchor_at", "end")
        )
        left = at - start
        right = end - at - self.anchor_words
        return {
            **{name: texts[name].take(rows) for name in ("doc_id", "row_hash")},
            **{name: seeds.field(name) for name in ("anchor", "anchor_at", "parts")},
            "before": build_list_array(
                hashes[np.repeat(at, left) - concat_ranges(1, left)], left
            ),
            "after": build_list_array(
                hashes[concat_ranges(at + self.anchor_words, right)], right
            ),
        }

    def extend(self, seeds: pa.RecordBatch) -> Columns:
        """The matches among the seeds of some parts, and, without a source, the windows that a crowd leaves open.

        A seed is not tried against all earlier ones. For each way to divide the ``reach`` between left and right, its
        partner is the earliest seed that agrees with it that far, which keeps the work linear in the number of seeds.
        """
        seeds = seeds.sort_by([("doc_id", "ascending"), ("anchor_at", "ascending")])
        doc_id, at, anchor, parts = (
            seeds[name].to_numpy()
            for name in ("doc_id", "anchor_at", "anchor", "parts")
        )
        before = _Flanks(seeds["before"], self.reach)
        after = _Flanks(seeds["after"], self.reach)

        splits = np.arange(self.reach + 1)
        seed, left = np.nonzero(
            (splits <= before.lengths[:, None])
            & (self.reach - splits <= after.lengths[:, None])
        )
        passage = keyed_hash(
            keyed_hash(anchor[seed], before.read[seed, left]),
            after.read[seed, self.reach - left],
        )
        in_part = keyed_hash(passage, seeds["part"].to_numpy()[seed])
        _, earliest, kind = np.unique(in_part, return_index=True, return_inverse=True)
        partner = seed[earliest][kind]
        has_source = doc_id[partner] < doc_id[seed]

        later, source = np.divmod(
            np.unique((seed * len(seeds) + partner)[has_source]), len(seeds)
        )
        leftwards = before.agreement(later, source)
        rightwards = after.agreement(later, source)

        is_open = ~has_source & (parts[seed] > 1)
        open_starts = (at[seed] - left)[is_open]
        rows = np.concatenate([later, seed[is_open]])
        unknown = pa.nulls(len(open_starts), pa.int64())
        return {
            **{
                name: seeds[name].take(rows)
                for name in ("doc_id", "row_hash", "anchor")
            },
            "start": np.concatenate([at[later] - leftwards, open_starts]),
            "end": np.concatenate(
                [
                    at[later] + self.anchor_words + rightwards,
                    open_starts + self.min_words,
                ]
            ),
            "source_id": pa.concat_arrays([pa.array(doc_id[source]), unknown]),
            "source_start": pa.concat_arrays(
                [pa.array(at[source] - leftwards), unknown]
            ),
            "passage": pa.concat_arrays(
                [
                    pa.nulls(len(later), pa.int64()),
                    pa.array(passage[is_open].view(np.int64)),
                ]
            ),
        }


class _Flanks:
    """The words on one side of some seeds. ``read[seed, n]`` is a hash of the ``n`` words nearest to the anchor."""

    def __init__(self, lists: pa.Array, reach: int):
        self.lengths = list_lengths(lists)
        self.words = to_padded_matrix(lists, reach + 1)
        placed = keyed_hash(self.words, np.arange(reach + 1))
        self.read = np.cumsum(placed, axis=1) - placed

    def agreement(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For pairs of seeds, the number of words before the first difference or the end of either flank."""
        shorter = np.minimum(self.lengths[ones], self.lengths[others])
        agree = (self.words[ones] == self.words[others]) & (
            np.arange(self.words.shape[1]) < shorter[:, None]
        )
        return agree.argmin(axis=1)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of the one with the least upper half, the leftmost among equals."""
    least = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return (least & LOW_32_BITS_MASK).view(np.int64)


def _remove_repeated_words(batch: pa.RecordBatch) -> Columns:
    words = Words.between_spaces(batch["text"])
    spans = batch["spans"].flatten()
    origins = np.repeat(words.offsets[:-1], list_lengths(batch["spans"]))
    opened, closed = (
        np.bincount(spans.field(edge).to_numpy() + origins, minlength=len(words) + 1)
        for edge in ("start", "end")
    )
    removed = np.flatnonzero(np.cumsum(opened - closed))
    return {
        "text": pc.if_else(batch["text"].is_null(), None, words.texts_without(removed)),
        "n_words": words.counts,
        "n_removed": np.diff(np.searchsorted(removed, words.offsets)),
    }
