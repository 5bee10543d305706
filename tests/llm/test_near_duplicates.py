"""Tests for DartMinHash against weighted Jaccard similarity, and for duplicate groups against an all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from saleslake.llm import near_duplicates
from saleslake.llm.darts import dart_minhash_signatures
from saleslake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from saleslake.llm.queries import near_duplicate_groups
from saleslake.session import materialize_as_parquet
from tests.compare import to_tuples, to_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text: str) -> Counter:
    tokens = re.findall(r"[^\x20\x09-\x0d]+", text.lower())
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


def brute_force_near_duplicates(rows: list[tuple[int, str]]) -> list[tuple]:
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_doc.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    groups = find_connected_components(
        shingles_by_doc,
        (
            pair
            for pair in candidate_pairs
            if similarity(*map(shingles_by_doc.get, pair)) >= 0.8
        ),
    )
    return sorted((doc_id, group, doc_id == group) for doc_id, group in groups.items())


def apply_random_edits(original: list[str], num_edits: int, seed: object) -> str:
    edit_positions = random.Random(str(seed)).sample(range(len(original)), num_edits)
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(original)
    )


@pytest.mark.parametrize("scale", [0.05, 1, 40])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    weights = np.random.default_rng(1).exponential(scale, (2, 60))
    weights[0, :10] = 0
    elements = np.tile(np.arange(60, dtype=np.uint64) * np.uint64(2**40 + 1), 2)
    left_sig, right_sig, empty_sig = dart_minhash_signatures(
        np.repeat([0, 1], 60), elements, weights.ravel(), 3, 4096
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert left_sig.all() and right_sig.all() and not empty_sig.any()


def test_signature_is_independent_of_batch():
    texts = [generate_text(size, size) for size in (1, 7, 300, 5000)]
    unbatched_signatures = [
        SimilarityConfig().sign(pa.record_batch({"text": [text]}))["signature"][0]
        for text in texts
    ]
    assert SimilarityConfig().sign(pa.record_batch({"text": [None, *texts, " "]}))[
        "signature"
    ] == [None, *unbatched_signatures, None]


def test_exact_similarity_weights_shingles_by_frequency():
    texts = [" ".join(words(size, size, 2)) for size in (3, 5, 40, 90)] + [
        generate_text(9000, 1),
        generate_text(7000, 1),
        "A b",
        "a B",
    ]
    expected = [
        [similarity(shingles(left), shingles(right)) for right in texts]
        for left in texts[2:]
    ]
    assert (
        SimilarityConfig().exact(pa.array(texts[2:]), pa.array(texts)).tolist()
        == expected
    )


def test_groups_match_brute_force_around_threshold_with_hot_buckets_split(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "TEXT_BYTES_PER_BLOCK", 40_000)
    texts = [
        apply_random_edits(words(100, cluster), variant % 5, (cluster, variant))
        for cluster in range(30)
        for variant in range(8)
    ]
    # Skew: a third of all rows are near-duplicates of one original, added after them, but few are near-duplicates of each other.
    texts += [
        apply_random_edits(words(100, "hot"), 2, variant) for variant in range(150)
    ] + [generate_text(100, "hot")]
    # In this chain, only neighbouring documents meet the similarity threshold.
    texts += [
        " ".join(words(400, "chain")[start : start + 104])
        for start in range(0, 290, 10)
    ]
    rows = list(zip(random.Random(2).sample(range(10_000), len(texts)), texts))
    assert to_sorted_tuples(
        find_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)


def test_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text(104, "a")),
        (2, generate_text(84, "a")),
        (3, generate_text(104, "b")),
        (4, generate_text(83, "b")),
    ]
    assert to_sorted_tuples(
        find_duplicate_groups(make_documents_df(spark, rows)), "doc_id", "group_id"
    ) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_small_file_size_does_not_trigger_broadcast_of_texts_or_bands(
    spark, configure, unmeasured_broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    rows = [
        (doc_id, " ".join(words(20, "refrain") * 100 + [f"end{doc_id}"]))
        for doc_id in range(40)
    ]
    assert sum(len(text) for _, text in rows) > 400_000
    assert to_sorted_tuples(
        find_duplicate_groups(materialize_as_parquet(make_documents_df(spark, rows)))
    ) == brute_force_near_duplicates(rows)
    assert unmeasured_broadcasts == []
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "100k"


def test_duplicate_search_needs_no_broadcast_memory(spark, configure):
    configure(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
            "spark.sql.maxBroadcastTableSize": "1",
        }
    )
    rows = [
        (start, " ".join(words(200, "chain")[start : start + 104]))
        for start in range(0, 90, 10)
    ]
    rows += [
        (100, generate_text(100, "copied")),
        (101, generate_text(100, "copied")),
        (102, generate_text(100, "alone")),
    ]
    assert to_sorted_tuples(
        find_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "10m"


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(150_000, "long")
    expected_rows = [
        (None, "Short one"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "short  ONE"),
        (7, long_text),
        (9, "another"),
    ]
    duplicate_rows = [
        (5, "short  ONE"),
        (6, "Short one"),
        (8, f"{long_text} and more"),
        (9, long_text),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, expected_rows + duplicate_rows),
        "row_key",
        "node",
        "kept",
        "copy",
        "signature",
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(to_tuples(deduplicated, "doc_id", "text", "kept")) == Counter(
        (*row, "mine") for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_near_duplicates(
        to_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert to_sorted_tuples(near_duplicate_groups(spark, sample_dir)) == expected
