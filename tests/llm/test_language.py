"""Tests for the forward algorithm against brute-force enumeration, and language identification on held-out data."""

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleslake.llm.language import LanguageModel
from saleslake.llm.lattice import OTHER_CHARACTER, Lattice, piece_trie
from saleslake.llm.queries import document_languages
from saleslake.llm.vocabulary import PIECE_MODEL_FILE, read_tokenizer
from tests.compare import (
    to_arrow_table,
    assert_results_equal,
    to_tuples,
    to_sorted_tuples,
    values,
)
from tests.llm.corpus import make_documents_df, with_conflicting_columns

ENGLISH = "the weather is fine and the children are playing in the garden with their friends. "
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten. "


def enumerate_segmentations(text: str, numbers: dict[str, int]) -> Iterator[list[int]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if length == 1 or text[:length] in numbers:
            first_id = numbers.get(text[:length], OTHER_CHARACTER)
            yield from (
                [first_id, *rest]
                for rest in enumerate_segmentations(text[length:], numbers)
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    trie = piece_trie(read_tokenizer(PIECE_MODEL_FILE))
    words = ["a", "there", "straße", "nationale", "x𐌰y"]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    probs = np.random.default_rng(0).random(len(piece_to_id))
    likelihoods = []
    expected_counts = Counter()
    for word in words:
        paths = [
            (path, math.prod(probs[path]))
            for path in enumerate_segmentations(f" {word}", piece_to_id)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for piece, prob in ((piece, prob) for path, prob in paths for piece in path):
            expected_counts[piece] += prob / likelihoods[-1]

    lattice = Lattice(pa.array(words), trie)
    log_probs = np.log(probs[lattice.edge_pieces])
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    counts = np.bincount(lattice.edge_pieces, lattice.edge_shares(log_probs))
    assert {piece: counts[piece] for piece in counts.nonzero()[0]} == pytest.approx(
        dict(expected_counts)
    )


def test_fit_and_identify_handle_edge_case_rows(spark):
    edge_cases = [(None, None, "xx"), (3, "123", "yy"), (4, "sans étiquette", None)]
    model = LanguageModel.fit(
        make_documents_df(
            spark, [(1, ENGLISH * 200, "en"), (2, GERMAN * 200, "de"), *edge_cases] * 2
        )
    )
    assert model.languages == ["de", "en"] and np.exp(model.log_chances).sum(
        axis=0
    ) == pytest.approx(1)

    texts = [None, "", "12 !?", "́", "THE GARDEN!!", "die Kinder", GERMAN * 30_000]
    texts += ["qxjyz" * 400_000, "Привет, мир! " * 9]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "score", "computed"
    )
    _, languages, scores = zip(
        *to_sorted_tuples(model.identify(documents_df), "doc_id", "lang_pred", "score")
    )
    assert languages[:7] == ("und",) * 4 + ("en", "de", "de") and set(
        languages[7:]
    ) <= set(model.languages)
    assert (
        scores[:4] == (0,) * 4
        and 0.99 < min(scores[4:7]) <= 1
        and 0 <= max(scores[7:]) < 0.1
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = make_documents_df(
        spark, [(1, ENGLISH * 50, "b"), (2, ENGLISH * 50, "a")]
    )
    assert (
        to_tuples(
            LanguageModel.fit(same_text_df, 0).identify(same_text_df), "lang_pred"
        )
        == [("a",)] * 2
    )
    empty_model = LanguageModel.fit(same_text_df.limit(0))
    assert (
        values(empty_model.identify(same_text_df), "lang_pred") == ["und"] * 2
        and empty_model.identify(same_text_df.limit(0)).isEmpty()
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = to_arrow_table(document_languages(spark, sample_dir))
    labels = dict(to_tuples(documents_df, "doc_id", "lang"))
    rows = to_sorted_tuples(predictions)
    assert [row[:2] for row in rows] == [
        (doc_id, crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.99
    )

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in rows if held_out]
    )
    relabelled_df = documents_df.withColumn(
        "lang", F.when(is_held_out, "secret").otherwise(F.col("lang"))
    )
    relabelled_df.drop("source").write.parquet(str(tmp_path / "documents.parquet"))
    assert_results_equal(document_languages(spark, str(tmp_path)), predictions)
