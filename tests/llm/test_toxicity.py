"""Test ordinal regression against known parameters and toxicity on held-out documents. The insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm.ordinal import (
    SparseMatrix,
    fit_cumulative_link,
    logistic,
    loss_gradients,
)
from saleslake.llm.queries import toxicity_severity
from saleslake.llm.toxicity import SeverityModel
from tests.compare import to_arrow_table, to_sorted_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_partitioned_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, grade int"
FILLER_WORDS = "we went to the market and bought apples bread cheese then walked home along a quiet river".split()
INSULTS = {0: "neighbour", 1: "snerd", 2: "glorpish", 3: "vraxhead"}


def generate_comment(grade: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [
            *rng.choices(FILLER_WORDS, k=rng.randint(3, 30)),
            INSULTS[grade],
            *rng.choices(FILLER_WORDS, k=5),
        ]
    )


def simulate_ordinal_data(
    weights: np.ndarray, thresholds: np.ndarray, num_examples: int
) -> tuple[SparseMatrix, np.ndarray]:
    rng = np.random.default_rng(0)
    rows, columns = np.nonzero(rng.random((num_examples, len(weights))) < 0.3)
    features = SparseMatrix(
        rows, columns, np.ones(len(rows)), (num_examples, len(weights))
    )
    return features, np.searchsorted(
        thresholds, features.times(weights) + rng.logistic(size=num_examples)
    )


def test_loss_gradients_match_finite_differences():
    parameters = np.array([-0.5, 1.0, 1.5, 0.3, 2.0])
    features, grades = simulate_ordinal_data(parameters[3:], parameters[:3], 200)

    def loss(point: np.ndarray) -> float:
        bounds = np.array([-np.inf, *point[:3], np.inf])
        scores = features.times(point[3:])
        return -np.log(
            logistic(bounds[grades + 1] - scores) - logistic(bounds[grades] - scores)
        ).sum()

    numerical_gradients = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert np.concatenate(
        loss_gradients(features, grades, parameters[3:], parameters[:3])
    ) == pytest.approx(numerical_gradients)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    weights = np.array([0, 0.5, 2, 4])
    thresholds = np.array([1, 2.5, 5])
    fitted = fit_cumulative_link(
        *simulate_ordinal_data(weights, thresholds, 20_000), top_grade=3, penalty=0.5
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_model_learns_labeled_grades_and_handles_edge_case_rows(spark):
    examples = [(doc_id, generate_comment(doc_id % 4, doc_id)) for doc_id in range(400)]
    documents_df = make_documents_df(
        spark, [*examples, examples[1], (None, "snerd"), (400, None), (401, "")]
    )
    edge_case_labels = [(None, 3), (3, 0), (4, None), (400, 0), (401, -1), (999, 2)]
    labels_df = make_partitioned_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 4) for doc_id in range(400)] + edge_case_labels,
    )
    model = SeverityModel.fit(
        with_conflicting_columns(documents_df, "grade", "columns"),
        labels_df,
        max_examples=300,
    )
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3

    long_toxic_text = " ".join([*FILLER_WORDS * 20_000, "VRAXHEAD!"])
    inflected_insult = "vraxes"
    unseen_texts = [
        *(generate_comment(grade, 1000) for grade in range(4)),
        long_toxic_text,
        inflected_insult,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(
        with_conflicting_columns(
            make_documents_df(spark, enumerate(unseen_texts)), "toxic", "grade"
        )
    )
    rows = to_sorted_tuples(
        scored_df, "doc_id", "grade", "toxic", "expected_severity", "grade_chances"
    )
    _, grades, toxic, expected_severities, probabilities = zip(*rows)
    assert grades[:5] == (0, 1, 2, 3, 3) and toxic[1:] == (True,) * 5 + (False,) * len(
        EDGE_CASE_TEXTS
    )
    assert np.sum(probabilities, axis=1) == pytest.approx(1) and np.dot(
        probabilities, range(4)
    ) == pytest.approx(expected_severities)


def test_model_distinguishes_unseen_insult_variants_from_benign_words_with_same_prefix(
    spark,
):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "bdfgklmnprst"]
    examples = list(
        enumerate(
            f"what a {stem}{suffix}"
            for suffix in suffixes
            for stem in ("glorbi", "glorpa")
        )
    )
    labels_df = make_partitioned_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in examples]
    )
    model = SeverityModel.fit(make_documents_df(spark, examples), labels_df)
    unseen_df = make_documents_df(
        spark, enumerate(["what a glorbiyx", "what a glorpayx", "what a glory"])
    )
    assert to_sorted_tuples(model.score(unseen_df), "doc_id", "toxic") == [
        (0, False),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_model_handles_empty_or_single_class_labels(spark, labels):
    documents_df = make_documents_df(spark, [(0, "snerd")])
    model = SeverityModel.fit(
        documents_df,
        make_partitioned_df(spark, LABELS_SCHEMA, labels),
        split_toxic_into=3,
    )
    assert values(model.score(documents_df), "toxic") == [labels == [(0, 1)]]
    assert model.score(documents_df.limit(0)).isEmpty()


def test_query_detects_held_out_toxic_documents(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    labels_df.where(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored_df = toxicity_severity(spark, str(tmp_path))
    held_out_df = labels_df.where(is_held_out).selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    eval_pdf = to_arrow_table(scored_df.join(held_out_df, "doc_id")).to_pandas()
    assert (
        eval_pdf["toxic"][eval_pdf["truth"]].mean() >= 0.8
        and eval_pdf["toxic"][~eval_pdf["truth"]].mean() <= 0.02
    )
    assert set(values(scored_df, "grade")) == {0, 1, 2, 3}
