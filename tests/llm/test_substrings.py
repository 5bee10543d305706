"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import random
import re
from collections import Counter

import pytest

from saleslake.llm.queries import repeated_passage_removal
from saleslake.llm.substrings import find_maximal_repeats, remove_repeats
from tests.compare import assert_results_equal, to_tuples, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_expected_sql,
    with_conflicting_columns,
    words,
)


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0d]+", text or ""))


def brute_force_substring_dedup(rows: list[tuple], min_words: int) -> Counter:
    """Return a multiset with each row's expected (doc_id, word count, removed word count, remaining words)."""
    first_doc_by_ngram, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        tokens, removed_positions = split(text), set()
        for start in range(len(tokens) - min_words + 1 if doc_id is not None else 0):
            if (
                first_doc_by_ngram.setdefault(tokens[start : start + min_words], doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + min_words))
        results[
            doc_id,
            len(tokens),
            len(removed_positions),
            tuple(
                token for i, token in enumerate(tokens) if i not in removed_positions
            ),
        ] += 1
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_words: int, **search_options: int
) -> None:
    cleaned = remove_repeats(
        make_documents_df(spark, rows), min_words, **search_options
    )
    actual = Counter(
        (*row[:3], split(row[3]))
        for row in to_tuples(cleaned, "doc_id", "n_words", "n_removed", "text")
    )
    assert actual == brute_force_substring_dedup(rows, min_words) and any(
        n_removed for _, _, n_removed, _ in actual
    )


@pytest.mark.parametrize(
    ("anchor_words", "crowd"), [(1, 10**6), (3, 10**6), (3, 2), (8, 20)]
)
def test_matches_brute_force_on_three_word_vocabulary(spark, anchor_words, crowd):
    rng = random.Random(anchor_words)
    rows = [
        (rng.randrange(-50, 150), " ".join(words(rng.randrange(60), seed, 3)))
        for seed in range(150)
    ]
    rows += [*rows[:5], (None, rows[9][1]), (500, "w0 " * 300)]
    assert_matches_brute_force(spark, rows, 8, anchor_words=anchor_words, crowd=crowd)


def test_finds_repeat_whose_anchors_first_occur_in_other_documents(spark):
    passage = words(50, "passage")
    fragment_rows = [(start, " ".join(passage[start : start + 49])) for start in (0, 1)]
    full_passage_rows = [
        (
            doc_id,
            f"{generate_text(30, doc_id)} {' '.join(passage)} {generate_text(30, -doc_id)}",
        )
        for doc_id in (7, 8)
    ]
    assert_matches_brute_force(spark, fragment_rows + full_passage_rows, 50)


def test_handles_boilerplate_and_many_near_duplicates(spark):
    boilerplate = generate_text(45, "line")
    original = words(200, "original")
    boilerplate_rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id % 150)} {boilerplate} {generate_text(20, -doc_id)}",
        )
        for doc_id in range(400)
    ]
    near_duplicate_rows = [
        (
            400 + n,
            " ".join([*original[: n % 200], f"edit{n % 7}", *original[n % 200 + 1 :]]),
        )
        for n in range(400)
    ]
    assert_matches_brute_force(spark, boilerplate_rows + near_duplicate_rows, 50)


def test_repeats_are_maximal_and_reference_their_source(spark):
    long_passage = generate_text(400, "long")
    short_passage = generate_text(49, "short")
    rows = [
        (1, f"{generate_text(5, 1)} {long_passage} a {short_passage}"),
        (2, f"{short_passage} b {long_passage} {generate_text(9, 2)}"),
        (3, f"{generate_text(60, 3)} " * 2),
    ]
    repeats = find_maximal_repeats(make_documents_df(spark, rows))
    assert to_sorted_tuples(
        repeats, "doc_id", "start", "end", "source_id", "source_start"
    ) == [(2, 50, 450, 1, 5)]


def test_removal_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "x a b c y", "en"),
        (2, " keep\tthis\n a  b\nc \n and\n\nthis ", "fr"),
        (3, None),
        (4, "a b c", "de"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows),
        "row_hash",
        "spans",
        "start",
        "n_words",
        "computed",
    )
    cleaned = remove_repeats(documents, 3)
    assert cleaned.columns == [*documents.columns, "n_removed"]
    assert to_sorted_tuples(cleaned, "doc_id", "text", "lang", "n_words", "spans") == [
        (1, "x a b c y", "en", 5, "mine"),
        (2, " keep\tthis\n and\n\nthis ", "fr", 7, "mine"),
        (3, None, None, 0, "mine"),
        (4, "", "de", 3, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_on_sample_edge_case_and_long_texts(
    spark, sample_dir, tmp_path
):
    edge_cases = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(120_000, "long"),
        f"start {generate_text(60_000, 'long')}",
        "x" * 500_000,
    ]
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sample.union(
        make_documents_df(spark, enumerate(edge_cases, 10**6))
    ).write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_expected_sql("repeated_passage_removal", "documents", tmp_path)
    assert_results_equal(repeated_passage_removal(spark, str(tmp_path)), expected)
