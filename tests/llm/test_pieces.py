"""Tests for BPE-dropout encoding: parity with SentencePiece and round-trip decoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.llm import pieces
from saleslake.llm.pieces import PieceCodec, decode_pieces, encode_pieces, piece_codec
from saleslake.llm.queries import dropout_encoding
from saleslake.llm.vocabulary import PIECE_MODEL_FILE, PieceVocabulary, read_tokenizer
from tests.compare import to_tuples, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SENTENCE = "Unbelievably, the international conference   discussed tokenization. "
TEXTS_STRATEGY = st.lists(
    st.text()
    | st.text("theai n▁", max_size=200)
    | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    min_size=1,
)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return piece_codec(read_tokenizer(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def sentencepiece():
    return PieceVocabulary(read_tokenizer(PIECE_MODEL_FILE)).processor


def encode_texts(
    codec: PieceCodec, texts: list[str], dropout: float
) -> list[list[int]]:
    return codec.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)) * 10**9, dropout
    ).to_pylist()


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_ids_match_sentencepiece_without_dropout(codec, sentencepiece, texts):
    texts = [text.replace("▁", " " * 30) for text in texts]
    assert encode_texts(codec, texts, 0) == sentencepiece.encode(texts)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from([0, 0.1, 0.6, 1]))
def test_any_text_round_trips_through_both_decoders(
    codec, sentencepiece, texts, dropout
):
    encoded = encode_texts(codec, texts, dropout)
    assert [sentencepiece.decode(ids) for ids in encoded] == texts
    assert codec.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist() == [
        text.encode() for text in texts
    ]


def test_vectorized_and_heap_encoders_drop_same_merges(codec, monkeypatch):
    texts = [SENTENCE * 20, "abracadabra" * 5, " " * 60]
    vectorized_ids = encode_texts(codec, texts, 0.3)
    monkeypatch.setattr(pieces, "WIDTHS", (1,))
    assert encode_texts(codec, texts, 0.3) == vectorized_ids


def test_candidate_merges_are_skipped_at_dropout_rate(codec):
    assert np.mean(
        [len(ids) == 2 for ids in encode_texts(codec, ["a"] * 20_000, 0.25)]
    ) == pytest.approx(0.25, abs=0.015)
    lengths = [
        len(encode_texts(codec, [SENTENCE * 50], dropout)[0])
        for dropout in (0, 0.1, 0.5, 1)
    ]
    assert lengths == sorted(set(lengths)) and lengths[-1] == 50 * len(SENTENCE) + 1


def test_segmentations_vary_by_document_and_seed_but_not_by_partitioning(spark):
    documents = make_documents_df(
        spark, [(doc_id, SENTENCE * 5) for doc_id in (None, 1, 2, 2)]
    )

    def collect_segmentations(df, seed) -> set[tuple]:
        return {
            tuple(ids)
            for (ids,) in to_tuples(encode_pieces(df, 0.2, seed), "piece_ids")
        }

    assert len(collect_segmentations(documents, 1)) == 3 and collect_segmentations(
        documents.coalesce(1), F.lit(1)
    ) == collect_segmentations(documents, 1)
    assert not collect_segmentations(documents, 2) & collect_segmentations(documents, 1)


def test_edge_case_and_very_long_texts_round_trip(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(200_000, 1), "ab" * 100_000])
    )
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "piece_ids", "key", "computed"
    )
    decoded = decode_pieces(encode_pieces(documents, 0.1, verify=True).drop("text"))
    assert to_sorted_tuples(decoded, "doc_id", "text", "lossless", "key") == [
        (*row, True, "mine") for row in rows
    ]
    assert decode_pieces(encode_pieces(documents.limit(0))).isEmpty()


def test_decode_skips_control_tokens_and_replaces_invalid_ids(spark, sentencepiece):
    hello_ids = sentencepiece.encode("Hello")
    invalid_byte_id = sentencepiece.piece_to_id("<0xFF>")
    encoded = spark.createDataFrame(
        [([1, *hello_ids, 2],), ([None, -1, 10**6, invalid_byte_id],)],
        "piece_ids array<long>",
    )
    assert to_tuples(decode_pieces(encoded), "text") == [("Hello",), ("����",)]


def test_query_encodes_every_document_losslessly(spark, sample_dir, sentencepiece):
    texts = dict(
        to_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    rows = to_tuples(dropout_encoding(spark, sample_dir))
    assert {
        doc_id: sentencepiece.decode(ids)
        for doc_id, _, lossless, ids in rows
        if lossless
    } == texts
    assert (
        1.03
        < sum(row[1] for row in rows)
        / sum(map(len, sentencepiece.encode(list(texts.values()))))
        < 1.3
    )
