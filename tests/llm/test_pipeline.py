"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm.pieces import decode_pieces
from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch
from tests.compare import to_tuples, values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

NO_LANGUAGE = [2001, 2002, 2003, 2004]
COPY = 2005
QUOTING = 2006
PATCHWORK = 2007


@pytest.fixture(scope="module")
def stages(spark, sample_dir) -> dict[str, DataFrame]:
    """Return the input and each stage's output. The input is the sample, skewed to one source, plus injected test cases."""
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet")
    base_docs = (
        sample.filter("lang = 'en' AND n_chars > 5000").orderBy("doc_id").limit(2)
    )
    first_words, second_words = (
        text.split() for (text,) in to_tuples(base_docs, "text")
    )
    injected_rows = [
        *zip(
            NO_LANGUAGE,
            [None, "", "404 :-)", "Это предложение написано на другом языке."],
        ),
        (COPY, " ".join(first_words[1:])),
        (QUOTING, " ".join([*first_words[:80], *reversed(second_words)])),
        (PATCHWORK, " ".join([*first_words[:80], *second_words[:80]])),
        *[(None, " ".join(first_words[::2]))] * 2,
    ]
    skewed_sample = sample.withColumn(
        "source", F.when(F.col("doc_id") % 2 == 0, "hot").otherwise(F.col("source"))
    )
    docs = with_conflicting_columns(
        skewed_sample.union(make_documents_df(spark, injected_rows)),
        "score",
        "n_words",
        "kept",
        "progress",
    )
    results = {"input": materialize_as_parquet(docs)}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize_as_parquet(stage(spark, docs, sample_dir))
    return results


def ids(df: DataFrame) -> set[int | None]:
    return set(values(df, "doc_id"))


def test_all_stages_except_last_preserve_columns(stages):
    for df in list(stages.values())[:-1]:
        assert df.dtypes == stages["input"].dtypes and set(
            to_tuples(df, "score", "n_words")
        ) == {("mine", "mine")}


def test_language_id_drops_unknown_languages_and_keeps_clean_documents(stages):
    rejected_ids = ids(stages["input"]) - ids(stages["language_id"])
    assert set(NO_LANGUAGE) <= rejected_ids and not rejected_ids & ids(
        stages["input"].filter("n_chars > 100")
    )
    assert None not in values(stages["language_id"], "lang")


def test_near_dedup_keeps_one_document_per_group(stages):
    texts = values(stages["near_dedup"], "text")
    assert len(set(texts)) == len(texts) > 800
    assert {COPY, QUOTING, PATCHWORK, None} - ids(stages["near_dedup"]) == {COPY}


def test_substring_dedup_removes_repeated_passages(stages):
    before, after = (
        dict(to_tuples(stages[name], "doc_id", "text"))
        for name in ("near_dedup", "substring_dedup")
    )
    assert (
        after[QUOTING].split() == before[QUOTING].split()[80:]
        and PATCHWORK not in after
    )
    assert stages["substring_dedup"].filter("n_chars != length(text)").isEmpty()


def test_mixing_downsamples_dominant_source_and_upsamples_small_sources(stages):
    before, after = (
        Counter(values(stages[name], "source"))
        for name in ("substring_dedup", "source_mixing")
    )
    assert after["hot"] < 0.7 * before["hot"] and after["src1"] > before["src1"]


def test_piece_ids_decode_to_mixed_documents(stages):
    decoded = to_tuples(
        decode_pieces(stages["piece_encoding"].filter("lossless")), "doc_id", "text"
    )
    assert Counter(decoded) == Counter(
        to_tuples(stages["source_mixing"], "doc_id", "text")
    )


def test_repeated_samples_of_a_document_get_distinct_segmentations(spark, tmp_path):
    sampled_rows = [
        (doc_id, generate_text(200, seed))
        for seed, doc_id in enumerate([3, 1, None, None, 1])
    ] * 4
    docs = with_conflicting_columns(
        spark.createDataFrame(sampled_rows, "doc_id bigint, text string"),
        "draw",
        "position",
        "row_key",
    )
    encoded = materialize_as_parquet(
        corpus_pipeline.encode_for_training(spark, docs, str(tmp_path)).coalesce(1)
    )
    assert encoded.select("piece_ids").distinct().count() == len(sampled_rows)
    assert (
        to_tuples(decode_pieces(encoded.filter("lossless")), "doc_id", "text")
        == sampled_rows
    )
    assert encoded.columns == [*docs.drop("text").columns, "piece_ids", "lossless"]
    assert set(to_tuples(encoded, "draw", "position", "row_key")) == {("mine",) * 3}

    encoded_after_repartition = corpus_pipeline.encode_for_training(
        spark, docs.repartition(7), str(tmp_path)
    )
    assert sorted(to_tuples(encoded_after_repartition, "piece_ids")) == sorted(
        to_tuples(encoded, "piece_ids")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.isEmpty() and "piece_ids" in encoded.columns


def test_near_dedup_does_not_broadcast_based_on_size_estimates(
    spark, unmeasured_broadcasts
):
    docs = materialize_as_parquet(
        make_documents_df(
            spark,
            [
                (1, generate_text(104, "a")),
                (2, generate_text(100, "a")),
                (3, generate_text(100, "b")),
            ],
        )
    )
    with Scratch(spark) as scratch:
        assert ids(
            scratch.store(corpus_pipeline.keep_one_of_each_group(spark, docs, ""))
        ) == {1, 3}
    assert unmeasured_broadcasts == []
