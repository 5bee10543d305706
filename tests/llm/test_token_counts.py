"""Tests for token attribution against the offsets that Hugging Face Tokenizers reports for the same vocabulary."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleslake.llm.queries import section_token_counts
from saleslake.llm.token_counts import (
    BOUNDARY_RULES,
    count_section_tokens,
    concat_fields_with_sections,
    split_prose_sections,
    with_token_count,
)
from saleslake.llm.vocabulary import BYTE_RANKS_FILE, byte_tokenizer, read_tokenizer
from tests.compare import to_tuples, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)

OUTLINED_DOCUMENTS_SCHEMA = "doc_id long, text string, outline array<struct<name: string, start: int, length: int>>"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    hf_tokenizer = Tokenizer.from_buffer(read_tokenizer("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None
    return hf_tokenizer


def share(rule: str, token_span: range, section_span: range) -> float:
    if rule == "proportional":
        return len(set(token_span) & set(section_span)) / len(token_span)
    return (
        token_span[{"first": 0, "middle": len(token_span) // 2, "last": -1}[rule]]
        in section_span
    )


@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_overlapping_section_counts_match_per_token_boundary_rule(
    spark, tokenizer, rule
):
    rng, rows, expected = random.Random(1), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, "Internationalization isn't   straightforward.\n\nOr is it?"]
        * 3
    ):
        tokens, text_length = [
            range(*span) for span in tokenizer.encode(text or "").offsets
        ], len(text or "")
        outline = [
            {"start": rng.randint(-2, text_length + 2), "length": rng.randint(-1, 20)}
            for _ in range(6)
        ]
        rows.append((doc_id, text, outline))
        for section_index, section in enumerate(outline):
            start, end = (
                min(max(offset, 0), text_length)
                for offset in (
                    section["start"],
                    section["start"] + max(section["length"], 0),
                )
            )
            crossing = sum(
                0 < share("proportional", token, range(start, end)) < 1
                for token in tokens
            )
            count = pytest.approx(
                sum(share(rule, token, range(start, end)) for token in tokens)
            )
            expected.append(
                (doc_id, section_index, None, start, end, count, crossing, len(tokens))
            )
    assert (
        to_sorted_tuples(
            count_section_tokens(
                make_partitioned_df(spark, OUTLINED_DOCUMENTS_SCHEMA, rows),
                F.col("outline"),
                rule,
            )
        )
        == expected
    )


@settings(deadline=None, max_examples=500)
@given(
    st.text("as1'. \n\t\x1c\x85\xa0\u2003")
    | st.text(st.characters(codec="utf-8", max_codepoint=0x2FF))
)
def test_whitespace_splitting_matches_reference_tokenizer(tokenizer, text):
    sizes = byte_tokenizer(read_tokenizer(BYTE_RANKS_FILE)).token_sizes(text)
    assert sizes.tolist() == list(map(len, tokenizer.encode(text).tokens))


def test_token_spanning_two_fields_is_counted_once(spark):
    fields = {"stem": F.lit("inter"), "gap": F.lit(None), "rest": F.lit("national")}
    text, sections = concat_fields_with_sections(fields, separator="")
    counts_df = count_section_tokens(
        spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text")), sections
    )
    assert to_tuples(counts_df, "name", "tokens", "crossing") == [
        ("stem", 0, 1),
        ("gap", 0, 0),
        ("rest", 1, 1),
    ]


def test_prose_sections_handle_edge_case_and_duplicate_rows(spark):
    rows = [
        (None, ""),
        (1, None),
        (2, "Big news. It rained\n\nThe end"),
        (3, "Hi"),
        (3, "Hi"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "sections", "tokens", "start", "name"
    )
    assert to_sorted_tuples(
        count_section_tokens(documents, split_prose_sections("text"))
    ) == [
        (1, None, None, None, None, None, None, 0),
        (2, 0, "headline", 0, 10, 3, 1, 10),
        (2, 1, "lead", 10, 20, 4, 1, 10),
        (2, 2, "paragraph", 20, 21, 1, 0, 10),
        (2, 3, "paragraph", 21, 28, 2, 0, 10),
        *[(3, 0, "headline", 0, 2, 1, 0, 1)] * 2,
        (None, 0, "headline", 0, 0, 0, 0, 0),
    ]
    assert count_section_tokens(
        documents.limit(0), split_prose_sections("text")
    ).isEmpty()


def test_very_long_texts_and_character_runs_are_counted_in_full(spark, tokenizer):
    texts = [generate_text(50_000, 1), "ab" * 200_000, "a" + " \n" * 600_000 + "b"]
    counts_df = with_token_count(make_documents_df(spark, enumerate(texts)))
    assert to_sorted_tuples(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, tokenizer.encode_batch(texts)))
    )


def test_query_section_counts_sum_to_document_totals(spark, sample_dir, tokenizer):
    doc_ids, texts = zip(
        *to_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    totals = (
        section_token_counts(spark, sample_dir)
        .groupBy("doc_id", "document_tokens")
        .sum("tokens")
    )
    assert to_sorted_tuples(totals) == [
        (doc_id, len(encoding), len(encoding))
        for doc_id, encoding in zip(doc_ids, tokenizer.encode_batch(texts))
    ]
