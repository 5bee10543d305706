"""Temperature-based data mixing: compute source weights, then sample and order documents for training.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of 1 keeps the natural
proportions and 0 gives uniform weights. Each source fills its share of the token budget block by block, with a new
seeded permutation of the blocks in every epoch. As a result, no document is repeated until all others from its source
have been sampled, and the same seed gives the same mix on any cluster.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.rows import select_rows_by_key, row_key
from saleslake.llm.token_counts import with_token_count
from saleslake.llm.vocabulary import BYTE_RANKS_FILE
from saleslake.operators.ordering import with_preceding_aggregates
from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch

DRAW_COLUMNS = [
    "doc_id",
    "source",
    "n_tokens",
    "epoch",
    "block",
    "source_offset",
    "progress",
    "weight",
    "exponent",
]


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a mix.

    The weights are flattened until their entropy reaches the fraction ``entropy`` of the uniform distribution's,
    provided that no source is repeated more than ``max_epochs`` times. With an entropy of 1, only that limit applies.
    ``budget`` is the number of tokens to sample, and defaults to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget is not None and self.budget < 1)
        ):
            raise ValueError(
                "The entropy must be from 0 to 1, and the epochs and the budget must be positive."
            )

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given that ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
        total = float(sizes @ source_counts)
        budget = self.budget or total
        target_entropy = self.entropy * math.log(source_counts.sum())
        if budget > self.max_epochs * total:
            raise ValueError(
                f"{total:.0f} tokens cannot fill a budget of {budget:.0f} in {self.max_epochs} epochs."
            )

        def get_weights(exponent: float) -> np.ndarray:
            unnormalised = (sizes / total) ** exponent
            return unnormalised / (unnormalised @ source_counts)

        def is_below_target_entropy(exponent: float) -> bool:
            return (
                -(get_weights(exponent) * np.log(get_weights(exponent))) @ source_counts
                < target_entropy - 1e-12
            )

        def is_within_max_epochs(exponent: float) -> bool:
            return (budget * get_weights(exponent) / sizes).max() <= self.max_epochs

        return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def build_mix_schedule(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokenizer: str = BYTE_RANKS_FILE,
) -> DataFrame:
    """Build the sampling schedule for ``documents`` (doc_id, source, text), with one row per sample.

    Each row has ``doc_id``, ``source``, ``n_tokens``, the sample's ``epoch`` (0-based) and ``block``, ``source_offset``
    (tokens previously sampled from the source), the source's ``weight`` and the ``exponent``. Sorting by ``progress``,
    which runs from 0 to 1, interleaves the sources so that every contiguous range follows the target weights.

    Documents are never truncated: a source stops at the first one that would exceed its budget. Null sources count as
    one source. Null and empty texts are never sampled. Rows are deduplicated on id, source and text, a null id is
    treated as a regular id, and other columns are ignored. An empty corpus returns no rows.
    """
    return _sample_documents(documents, target, tokenizer).select(DRAW_COLUMNS)


def mix_documents(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokenizer: str = BYTE_RANKS_FILE,
) -> DataFrame:
    """Return full rows of ``documents``, repeated and ordered according to ``build_mix_schedule``."""
    samples = _sample_documents(documents, target, tokenizer)
    return select_rows_by_key(
        documents, row_key("source", "text"), samples, order=["progress", "source"]
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent that satisfies the monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _sample_documents(
    documents: DataFrame, target: MixTarget, tokenizer: str
) -> DataFrame:
    # Hash the source to get a null-safe join key.
    source_key = F.xxhash64("source").alias("source_key")
    texts = documents.select(
        "doc_id",
        "source",
        source_key,
        row_key("source", "text").alias("row_key"),
        "text",
    )
    with Scratch(documents.sparkSession) as scratch:
        doc_sizes = scratch.store(
            with_token_count(texts, tokenizer)
            .drop("text")
            .filter("n_tokens > 0")
            .distinct()
        )
        # Use sqrt(n) blocks of sqrt(n) documents to keep both the block size and the block count per source small.
        totals = [
            F.sum("n_tokens").alias("source_tokens"),
            F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
        ]
        sources = _with_source_weights(
            scratch.store(doc_sizes.groupBy("source_key").agg(*totals)), target
        )

        row_hash = F.xxhash64("row_key", F.lit(target.seed))
        window = Window.partitionBy("source_key", "block").orderBy(row_hash, "row_key")
        docs = doc_sizes.join(sources, "source_key").withColumn(
            "block", F.pmod(row_hash, F.col("blocks"))
        )
        docs = scratch.store(
            docs.withColumn(
                "in_block", F.sum("n_tokens").over(window) - F.col("n_tokens")
            )
        )

        offset = (
            F.col("epoch") * F.col("source_tokens")
            + F.col("in_epoch")
            + F.col("in_block")
        )
        schedule = docs.join(
            _permute_blocks(docs, target.seed), ["source_key", "block"]
        ).withColumns(
            {
                "source_offset": offset,
                "progress": F.try_divide(
                    offset + F.col("n_tokens") / 2, F.col("budget")
                ),
            }
        )
        return materialize_as_parquet(
            schedule.filter("source_offset + n_tokens <= budget").select(
                *DRAW_COLUMNS, "row_key"
            )
        )


def _with_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add the ``exponent`` and each source's ``weight`` and token ``budget`` to ``sources``.

    Only distinct sizes are collected to the driver: at most sqrt(2n) for n tokens, regardless of the source count.
    """
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    exponent = target.exponent(sizes, counts) if len(sizes) else 1.0
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(sizes**exponent @ counts))
    )
    budget = F.round(weight * (target.budget or float(sizes @ counts))).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _permute_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks for every full or partial ``epoch``, returning token offsets as ``in_epoch``."""
    epochs = (
        F.max(F.ceil(F.col("budget") / F.col("source_tokens")))
        .cast("int")
        .alias("epochs")
    )
    blocks = (
        docs.groupBy("source_key", "block")
        .agg(F.sum("n_tokens").alias("tokens"), epochs)
        .filter("epochs > 0")
    )
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    block_hash = F.xxhash64("source_key", "epoch", "block", F.lit(seed))
    permuted = with_preceding_aggregates(
        block_epochs,
        keys=["source_key", "epoch"],
        order=[block_hash, "block"],
        block=F.shiftright(block_hash, 58),
        sums={"in_epoch": F.col("tokens")},
    )
    return permuted.select("source_key", "block", "epoch", "in_epoch")
