"""Language identification using unigram models over a shared public subword vocabulary.

Each language has its own probability for every piece. A text's likelihood under a language is the sum over all its
segmentations, computed with the forward algorithm. Pieces never cross word boundaries, so the sum factorizes over
words, and both training and inference only need to process each distinct word once.

Words are lowercased runs of letters. Digits, symbols and whitespace are not used as features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import chunk_by_size
from saleslake.llm.lattice import Lattice, piece_trie
from saleslake.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_slices,
    split_batch,
    with_computed_columns,
)
from saleslake.llm.vocabulary import PIECE_MODEL_FILE, read_tokenizer
from saleslake.llm.words import Words, valid_text
from saleslake.sources.scratch import Scratch

UNDETERMINED = "und"
# Additive smoothing for piece counts, so that no text has zero probability under any language.
SMOOTHING = 0.1
# Assumed fraction of words in no language, such as names and code. Caps the penalty from a single word.
FOREIGN_WORD_RATE = 0.01
# Larger slices benefit more from word deduplication. Lattices are chunked by cell count (characters times languages).
TEXT_SLICE_BYTES = 1 << 22
LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A set of ``languages`` with document-frequency priors and log-probabilities ``log_chances[piece, language]``.

    Model size depends on the vocabulary and the number of languages, not on the corpus.
    """

    vocabulary: bytes
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        iterations: int = 3,
        vocabulary: str = PIECE_MODEL_FILE,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of all ``documents`` by expectation maximisation, initialized uniformly.

        Rows with a null ``lang`` or no letters are ignored. Duplicate rows count once per occurrence.
        """
        tokenizer_bytes = read_tokenizer(vocabulary)
        labelled = documents.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
        num_pieces = len(piece_trie(tokenizer_bytes).pieces)
        log_priors = np.log(
            [count / sum(doc_counts.values()) for count in doc_counts.values()]
        )
        model = cls(
            tokenizer_bytes,
            list(doc_counts),
            log_priors,
            np.full((num_pieces, len(doc_counts)), -math.log(num_pieces)),
        )

        texts = labelled.select("lang", valid_text().alias("text"))
        partial_counts = map_slices(
            texts,
            model._count_words,
            "language int, word string, times long",
            TEXT_SLICE_BYTES,
        )
        with Scratch(documents.sparkSession) as scratch:
            word_counts = scratch.store(
                partial_counts.groupBy("language", "word").agg(
                    F.sum("times").alias("times")
                )
            )
            for _ in range(iterations):
                model = model._improved(word_counts)
        return model

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns of ``documents``, using only each row's full ``text``.

        ``lang_pred`` is the most probable language, with ties broken alphabetically. ``score`` is its posterior over
        all languages plus a "no language" class, so it is near 0 for a language not seen in training. Texts that are
        null or have no letters get "und" and 0, as do all texts if the model has no languages. Texts may be of any
        length, duplicate rows are each scored, and empty input returns no rows.
        """
        schema = "lang_pred string, score double"
        return with_computed_columns(
            documents,
            self._predict,
            schema,
            slice_bytes=TEXT_SLICE_BYTES,
            text=valid_text(),
        )

    def _improved(self, word_counts: DataFrame) -> "LanguageModel":
        """Run one EM iteration, returning a model re-estimated from the expected piece counts in ``word_counts``."""
        partial_counts = map_partitions(
            word_counts, self._expect, "piece int, language int, uses double"
        )
        totals = (
            partial_counts.groupBy("piece", "language").agg(F.sum("uses")).toArrow()
        )
        piece, language, expected_counts = (
            column.to_numpy() for column in totals.columns
        )
        counts = np.full(self.log_chances.shape, SMOOTHING)
        counts[piece, language] += expected_counts
        return replace(self, log_chances=np.log(counts / counts.sum(axis=0)))

    def _count_words(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of_letters(batch["text"])
        encoded = words.strings().dictionary_encode()
        languages = pc.index_in(
            batch["lang"], pa.array(self.languages, batch["lang"].type)
        ).to_numpy()
        pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(
            self.languages
        ) + np.repeat(languages, words.counts)
        pair_counts = pc.value_counts(pair_keys)
        word, language = np.divmod(
            pair_counts.field("values").to_numpy(), len(self.languages)
        )
        return {
            "language": language,
            "word": encoded.dictionary.take(word),
            "times": pair_counts.field("counts"),
        }

    def _expect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        expected_counts = np.zeros(self.log_chances.size)
        for words in (
            part for batch in batches for part in split_batch(batch, 4 * SLICE_BYTES)
        ):
            lattice = Lattice(
                words["word"].cast(pa.string()), piece_trie(self.vocabulary)
            )
            flat_idx = (
                lattice.edge_pieces * len(self.languages)
                + words["language"].to_numpy()[lattice.edge_words]
            )
            posteriors = lattice.edge_shares(self.log_chances.take(flat_idx))
            np.add.at(
                expected_counts,
                flat_idx,
                posteriors * words["times"].to_numpy()[lattice.edge_words],
            )
        nonzero_idx = np.flatnonzero(expected_counts)
        piece, language = np.divmod(nonzero_idx, len(self.languages))
        yield {
            "piece": piece,
            "language": language,
            "uses": expected_counts[nonzero_idx],
        }

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio for each word and language against a uniform distribution over pieces."""
        num_pieces, num_languages = self.log_chances.shape
        log_probs = np.column_stack(
            [self.log_chances, np.full(num_pieces, -math.log(num_pieces))]
        )
        log_ratios = np.empty((len(words), num_languages))
        for chunk in chunk_by_size(
            pc.binary_length(words).to_numpy() * (num_languages + 1), LATTICE_CELLS
        ):
            lattice = Lattice(words[chunk], piece_trie(self.vocabulary))
            log_likelihoods = lattice.log_likelihoods(
                log_probs.take(lattice.edge_pieces, axis=0)
            )
            log_ratios[chunk] = log_likelihoods[:, :-1] - log_likelihoods[:, -1:]
        return np.logaddexp(
            log_ratios + math.log(1 - FOREIGN_WORD_RATE), math.log(FOREIGN_WORD_RATE)
        )

    def _predict(self, batch: pa.RecordBatch) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(batch),
                "score": np.zeros(len(batch)),
            }
        words = Words.of_letters(batch["text"])
        encoded = words.strings().dictionary_encode()
        row_idx = words.owners()
        by_language = self.word_evidence(encoded.dictionary).T
        sums = [
            np.bincount(row_idx, log_ratios.take(encoded.indices), len(batch))
            for log_ratios in by_language
        ]
        log_odds = np.column_stack(sums) + self.log_priors
        no_language_log_odds = self.log_priors.min() + math.log(FOREIGN_WORD_RATE)
        scores = np.exp(
            log_odds.max(axis=1)
            - np.logaddexp.reduce(log_odds, axis=1, initial=no_language_log_odds)
        )
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_odds.argmax(axis=1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, scores, 0.0),
        }
