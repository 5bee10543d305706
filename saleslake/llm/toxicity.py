"""Ordinal toxicity grading using cumulative-link regression on bag-of-words features.

The features are hashed lowercase words and their prefixes, so a learned toxic term also matches its inflections.
Feature values are log-scaled term frequencies and are not normalized by text length, so abuse is not diluted in a long
document. Spark counts all features of the training examples and selects those associated with toxicity; only that
reduced matrix is collected and fitted on the driver. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import (
    LookupTable,
    list_lengths,
    build_list_array,
    lengths_to_parent_indices,
)
from saleslake.llm.ordinal import SparseMatrix, fit_cumulative_link, logistic
from saleslake.llm.tasks import Columns, map_slices, with_computed_columns
from saleslake.llm.words import Words, valid_text
from saleslake.sources.scratch import Scratch

# Stem lengths are unknown, so generate prefixes of several lengths and let the fit select the predictive one.
STEM_BYTES = range(4, 9)
# Feature selection thresholds: the number of toxic examples containing the feature, and its odds ratio for toxicity.
MIN_TOXIC_EXAMPLES, MIN_ODDS_RATIO = 2, 4
COUNTING_SLICE_BYTES = 1 << 21
SCORES_SCHEMA = "toxic boolean, expected_severity double, grade int, toxic_chance double, grade_chances array<double>"


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal toxicity model: hashed ``features``, their ``weights``, and the ``thresholds`` between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        split_toxic_into: int | None = None,
        max_examples: int = 50_000,
        max_features: int = 8192,
        penalty: float = 0.5,
    ) -> "SeverityModel":
        """Fit on the ``documents`` (doc_id, text) that have ``labels`` (doc_id, grade), where grade 0 is non-toxic.

        Uses at most ``max_examples`` labelled ids, sampled by hash, and ``max_features`` features, which bounds the
        data that is broadcast or collected. Labels with a null id, or a null or negative grade, are ignored. An id with
        several labels takes the highest grade, and rows that share an id count as one example. With no examples, the
        model scores every text as non-toxic.

        Binary labels carry no severity. With ``split_toxic_into``, an initial binary fit learns which words are toxic,
        and the toxic examples are binned by its scores into that many equal-frequency grades.
        """
        doc_grades = labels.filter("doc_id IS NOT NULL AND grade >= 0").groupBy(
            "doc_id"
        )
        doc_grades = doc_grades.agg(F.max("grade").cast("int").alias("grade"))
        with Scratch(documents.sparkSession) as scratch:
            sample = scratch.store(
                doc_grades.orderBy(F.xxhash64("doc_id")).limit(max_examples)
            )
            examples = documents.select("doc_id", valid_text().alias("text")).join(
                F.broadcast(sample), "doc_id"
            )
            toxic_rate = (
                sample.agg(F.avg((F.col("grade") > 0).cast("int"))).first()[0] or 0.0
            )
            features = _select_features(examples, toxic_rate, max_features)
            matrix, grades = _collect_training_data(examples, features)
        if not grades.any():
            return cls(
                features[:0], np.zeros(0), np.full(split_toxic_into or 1, np.inf)
            )
        if split_toxic_into:
            grades = _grade_by_evidence(matrix, grades > 0, split_toxic_into, penalty)
        weights, thresholds = fit_cumulative_link(
            matrix, grades, split_toxic_into or grades.max(), penalty
        )
        return cls(features[weights > 0], weights[weights > 0], thresholds)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add toxicity predictions for each document's full ``text``, overwriting existing columns of the same name.

        ``grade_chances`` is the probability distribution over grades, ``expected_severity`` its mean and ``grade`` its
        median. ``toxic_chance`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5. Null
        or empty text scores the same as any text with no toxic words. Texts may have any length, duplicate rows are
        scored separately, and empty input gives empty output.
        """
        return with_computed_columns(
            documents,
            partial(self._judge, _build_feature_index(self.features)),
            SCORES_SCHEMA,
            text=valid_text(),
        )

    def _judge(self, numbers: LookupTable, batch: pa.RecordBatch) -> Columns:
        linear_scores = _feature_matrix(
            batch["text"], numbers, len(self.features)
        ).times(self.weights)
        exceedance_probs = logistic(linear_scores[:, None] - self.thresholds)
        grade_probs = np.diff(1 - exceedance_probs, axis=1, prepend=0, append=1)
        return {
            "toxic": exceedance_probs[:, 0] > 0.5,
            "expected_severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1),
            "toxic_chance": exceedance_probs[:, 0],
            "grade_chances": build_list_array(
                grade_probs.ravel(), np.full(len(batch), grade_probs.shape[1])
            ),
        }


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and word prefix."""
    words = Words.of_letters(texts)
    row_idx, (prefix_word_idx, prefix_hashes) = words.owners(), words.beginnings(
        STEM_BYTES
    )
    hashes = np.concatenate([words.hashes(), prefix_hashes])
    return np.concatenate([row_idx, row_idx.take(prefix_word_idx)]), (
        hashes >> np.uint64(1)
    ).view(np.int64)


def _build_feature_index(features: np.ndarray) -> LookupTable:
    return LookupTable(
        {feature: idx for idx, feature in enumerate(features.tolist())}, -1
    )


def _feature_matrix(texts: pa.Array, numbers: LookupTable, width: int) -> SparseMatrix:
    row_idx, features = _extract_features(texts)
    col_idx = numbers[features]
    packed_coords, counts = np.unique(
        (row_idx << 32 | col_idx)[col_idx >= 0], return_counts=True
    )
    return SparseMatrix(
        packed_coords >> 32,
        packed_coords & 0xFFFFFFFF,
        1 + np.log(counts),
        (len(texts), width),
    )


def _select_features(examples: DataFrame, toxic_rate: float, limit: int) -> np.ndarray:
    """Return up to ``limit`` features most significantly overrepresented in toxic examples, in ascending hash order."""
    partial_counts = map_slices(
        examples,
        _count_examples,
        "feature long, toxic long, total long",
        COUNTING_SLICE_BYTES,
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic, total = F.col("toxic"), F.col("total")
    meets_odds_ratio = (
        toxic * (1 - toxic_rate) >= MIN_ODDS_RATIO * (total - toxic) * toxic_rate
    )
    association_score = (toxic - total * toxic_rate) / F.sqrt(total)
    ranked = feature_counts.filter(
        meets_odds_ratio & (toxic >= MIN_TOXIC_EXAMPLES)
    ).orderBy(association_score.desc(), toxic.desc(), "feature")
    return np.sort(ranked.limit(limit).toArrow()["feature"].to_numpy())


def _count_examples(batch: pa.RecordBatch) -> Columns:
    row_idx, features = _extract_features(batch["text"])
    encoded = pa.array(features).dictionary_encode()
    packed_pairs = (
        pa.array(row_idx << 32 | encoded.indices.to_numpy()).unique().to_numpy()
    )
    feature_idx = packed_pairs & 0xFFFFFFFF
    is_toxic = batch["grade"].to_numpy()[packed_pairs >> 32] > 0
    toxic_counts = np.bincount(feature_idx[is_toxic], minlength=len(encoded.dictionary))
    return {
        "feature": encoded.dictionary,
        "toxic": toxic_counts,
        "total": np.bincount(feature_idx),
    }


def _collect_training_data(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the examples' feature matrix and grades to the driver, ordered by ``doc_id``."""
    vectorize = partial(
        _vectorize_batch, numbers=_build_feature_index(features), width=len(features)
    )
    vectorized = with_computed_columns(
        examples,
        vectorize,
        "columns array<int>, values array<double>",
        text=F.col("text"),
    )
    deduplicated = vectorized.groupBy("doc_id", "grade").agg(
        F.max(F.struct("columns", "values")).alias("row")
    )
    table = deduplicated.select("doc_id", "grade", "row.*").toArrow().sort_by("doc_id")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (
        lengths_to_parent_indices(list_lengths(columns)),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
    )
    return (
        SparseMatrix(*coo_arrays, (len(table), len(features))),
        table["grade"].to_numpy(),
    )


def _vectorize_batch(
    batch: pa.RecordBatch, numbers: LookupTable, width: int
) -> Columns:
    matrix = _feature_matrix(batch["text"], numbers, width)
    lengths = np.bincount(matrix.rows, minlength=len(batch))
    return {
        "columns": build_list_array(matrix.columns.astype(np.int32), lengths),
        "values": build_list_array(matrix.values, lengths),
    }


def _grade_by_evidence(
    matrix: SparseMatrix, is_toxic: np.ndarray, n_grades: int, penalty: float
) -> np.ndarray:
    weights, _ = fit_cumulative_link(matrix, is_toxic.astype(np.int64), 1, penalty)
    linear_scores = matrix.times(weights)
    bin_edges = np.quantile(linear_scores[is_toxic], np.arange(1, n_grades) / n_grades)
    return is_toxic * (1 + np.searchsorted(bin_edges, linear_scores))
