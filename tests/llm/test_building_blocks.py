"""Tests for the helpers shared by all operators."""

import re
from collections import Counter
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from saleslake.llm.arrays import LookupTable
from saleslake.llm.tasks import split_batch, rebatch_by_group
from saleslake.llm.tiles import compare_in_tiles, with_block_counts
from saleslake.llm.words import PassageHashes, Words
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_partitioned_df

KEY_STRATEGY = st.integers(0, 2**63 - 1)


@given(
    st.dictionaries(KEY_STRATEGY, st.integers(0, 2**31 - 1), max_size=300),
    st.lists(KEY_STRATEGY),
)
def test_lookup_table_matches_dict(mapping, extra_keys):
    keys = [*mapping, *extra_keys, 0]
    assert LookupTable(mapping, -1)[np.array(keys)].tolist() == [
        mapping.get(key, -1) for key in keys
    ]


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("abé \n", max_size=60), min_size=1
    )
)
def test_words_and_hashes_match_regex_tokenization(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    actual = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected_words = list(chain(*expected))
    assert (
        actual.counts.tolist() == list(map(len, expected))
        and actual.strings().to_pylist() == expected_words
    )
    assert (
        len(set(zip(expected_words, actual.hashes())))
        == len(set(expected_words))
        == len(set(actual.hashes()))
    )


def test_letter_tokenization_excludes_digits_and_symbols():
    texts = [text for text in EDGE_CASE_TEXTS if "İ" not in (text or "")]
    expected = regex.findall(r"[\p{L}\p{M}]+", " ".join(filter(None, texts)).lower())
    assert Words.of_letters(pa.array(texts)).strings().to_pylist() == expected


def test_very_long_word_is_split_losslessly():
    long_word = "a" + "語é" * 5000
    actual = Words.of_letters(pa.array([f"one {long_word}", "two"]))
    first, *parts, last = actual.strings().to_pylist()
    assert (first, "".join(parts), last, actual.counts.tolist()) == (
        "one",
        long_word,
        "two",
        [13, 1],
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [
        "a" * position + "b" + "a" * (39 - position) for position in range(40)
    ] + ["a" * size for size in range(1, 41)]
    assert (
        len(set(Words.between_spaces(pa.array([" ".join(variants), "a\x00"])).hashes()))
        == 81
    )


@given(st.lists(st.none() | st.text("abé ", max_size=30), min_size=1))
def test_prefix_hashes_match_only_for_identical_bytes(texts):
    words = Words.of_letters(pa.array(texts, pa.string()))
    sizes = (2, 5, 8)
    encoded_words = [word.encode() for word in words.strings().to_pylist()]
    expected = [
        (index, word[:size])
        for index, word in enumerate(encoded_words)
        for size in sizes
        if size <= len(word)
    ]
    (word_indices, hashes), prefixes = words.beginnings(sizes), [
        prefix for _, prefix in expected
    ]
    assert word_indices.tolist() == [index for index, _ in expected]
    assert len(set(zip(prefixes, hashes))) == len(set(prefixes)) == len(set(hashes))


def test_passage_hash_depends_on_word_order_but_not_offset():
    passages = PassageHashes(
        Words.between_spaces(pa.array(["a b c x", "a b c b a c"])).hashes()
    )
    original, shifted, reordered = passages.of(np.array([0, 4, 7]), 3)
    assert original == shifted != reordered


def test_split_batch_bounds_slice_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 100] * 50 + ["y" * 5000, None, "z"]})
    slices = split_batch(batch, 1000)
    assert pa.concat_batches(slices) == batch and max(map(len, slices)) <= 7


@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 8))
def test_rebatching_keeps_each_group_in_one_batch(keys, batch_size, target_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_size), "key", target_rows)
    ]
    assert list(chain(*keys_per_batch)) == sorted(keys) and sum(
        len(set(batch_keys)) for batch_keys in keys_per_batch
    ) == len(set(keys))


def test_tiling_compares_each_pair_once_and_splits_hot_keys(spark):
    rows = [(1, node, node % 3 > 0, node % 2 > 0) for node in range(240)] + [
        (2, 0, True, True),
        (3, 1, True, False),
    ]

    def emit_pairs(left, right, pair_mask):
        left_indices, right_indices = pair_mask.nonzero()
        return {
            "guest": left["node"].take(left_indices),
            "host": right["node"].take(right_indices),
            "size": [pair_mask.size] * len(right_indices),
        }

    tiled = with_block_counts(
        make_partitioned_df(
            spark, "key long, node long, guest boolean, host boolean", rows
        ),
        20,
    )
    actual = to_sorted_tuples(
        compare_in_tiles(tiled, emit_pairs, "guest long, host long, size long")
    )
    expected = [
        (left_node, right_node)
        for left_node, right_node in permutations(range(240), 2)
        if left_node % 3 and right_node % 2
    ]
    assert (
        Counter(row[:2] for row in actual) == Counter(expected)
        and max(row[2] for row in actual) < 40 * 40
    )
