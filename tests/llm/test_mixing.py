"""Tests for temperature mixing: the exponent meets its target, and the samples match the source weights."""

import math

import numpy as np
import pytest

from saleslake.llm.mixing import MixTarget, mix_documents, build_mix_schedule
from saleslake.llm.queries import source_mix
from tests.compare import to_arrow_table, to_tuples, to_sorted_tuples, values
from tests.llm.corpus import make_documents_df, with_conflicting_columns

SIZES = np.array([1e3, 1e5, 1e7])
SOURCES = np.array([5.0, 2.0, 1.0])
# Each word and its leading space encode as one token.
SKEWED_DOCUMENTS = [
    (len(source) * 10_000 + index, " word" * (5 + index % 11), None, source)
    for source, count in (("web", 2400), ("news", 450), ("books", 150))
    for index in range(count)
]


def weights(exponent: float) -> np.ndarray:
    unnormalized = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


@pytest.mark.parametrize("entropy", [0.3, 0.8, 0.99])
def test_exponent_meets_target_entropy(entropy):
    source_weights = weights(
        MixTarget(entropy, max_epochs=math.inf).exponent(SIZES, SOURCES)
    )
    assert -(source_weights @ np.log(source_weights)) == pytest.approx(
        entropy * math.log(8)
    )


def test_max_epochs_takes_precedence_over_entropy():
    source_weights = weights(
        MixTarget(entropy=1, max_epochs=3, budget=10**6).exponent(SIZES, SOURCES)
    )
    assert source_weights[0] * 10**6 / SIZES[0] == pytest.approx(3)


def test_keeps_weights_that_meet_target_and_rejects_infeasible_budgets():
    assert (
        MixTarget(entropy=0.01).exponent(SIZES, SOURCES)
        == MixTarget().exponent(SIZES[-1:], SOURCES[-1:])
        == 1
    )
    with pytest.raises(ValueError, match="cannot fill"):
        MixTarget(max_epochs=2, budget=10**9).exponent(SIZES, SOURCES)


def test_schedule_fills_each_source_budget_with_permuted_blocks(spark):
    target = MixTarget(entropy=0.9, max_epochs=10, budget=24_000)
    schedule = (
        to_arrow_table(
            build_mix_schedule(make_documents_df(spark, SKEWED_DOCUMENTS), target)
        )
        .to_pandas()
        .sort_values("progress")
    )
    source_weights = schedule.groupby("source")["weight"].first()
    assert source_weights.sum() == pytest.approx(1) and -(
        source_weights @ np.log(source_weights)
    ) == pytest.approx(0.9 * math.log(3))

    for source, source_rows in schedule.groupby("source"):
        assert (
            -0.5
            <= source_weights[source] * target.budget - source_rows["n_tokens"].sum()
            <= 15
        )
        assert (
            source_rows["source_offset"].tolist()
            == (source_rows["n_tokens"].cumsum() - source_rows["n_tokens"]).tolist()
        )
        epochs = [epoch for _, epoch in source_rows.groupby("epoch")]
        assert all(
            sorted(epoch["doc_id"])
            == [row[0] for row in SKEWED_DOCUMENTS if row[3] == source]
            for epoch in epochs[:-1]
        )
        assert all(epoch["doc_id"].is_unique for epoch in epochs)
        assert all(
            epoch["block"].diff().ne(0).sum() == epoch["block"].nunique()
            for epoch in epochs
        )
        assert len({tuple(epoch["block"].unique()) for epoch in epochs}) == len(epochs)
    assert schedule.groupby("source")["epoch"].max().to_dict() == {
        "books": 2,
        "news": 1,
        "web": 0,
    }

    early_token_counts = (
        schedule[schedule["progress"] < 0.1].groupby("source")["n_tokens"].sum()
    )
    assert (early_token_counts / early_token_counts.sum()).tolist() == pytest.approx(
        source_weights.tolist(), abs=0.01
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = make_documents_df(spark, SKEWED_DOCUMENTS)
    scheduled_ids = to_tuples(
        build_mix_schedule(documents.coalesce(1)).orderBy("progress", "source"),
        "doc_id",
    )
    assert to_tuples(mix_documents(documents), "doc_id") == scheduled_ids
    assert (
        to_tuples(mix_documents(documents, MixTarget(seed=1)), "doc_id")
        != scheduled_ids
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    expected_rows = [
        (1, "a b", None, None),
        (1, "other", None, "web"),
        (4, long_text, None, "web"),
        (None, "c", None, None),
    ]
    rows = [
        *expected_rows,
        expected_rows[0],
        (2, None, None, "void"),
        (3, "", None, "web"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows),
        "weight",
        "epoch",
        "n_tokens",
        "progress",
        "row_key",
    )
    mixed = mix_documents(documents, MixTarget(entropy=0))
    assert mixed.columns == documents.columns
    assert to_sorted_tuples(mixed, "doc_id", "text", "lang", "source", "progress") == [
        (*row, "mine") for row in expected_rows
    ]
    assert mix_documents(documents.limit(0)).isEmpty()


def test_query_leaves_balanced_corpus_unchanged(spark, sample_dir):
    expected_ids = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert values(source_mix(spark, sample_dir), "doc_id") == expected_ids
