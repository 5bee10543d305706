"""Tiled pairwise comparison of rows that share a key, with bounded task size and without materializing the pairs.

A row belongs to the probe side (``guest``), the build side (``host``) or both. For each key, both sides are split into
blocks, and a tile pairs one probe block with one build block. Every probe row is therefore compared with every build
row exactly once, and a hot key is spread over as many tasks as it has tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tasks import Columns, map_groups
from saleslake.operators.joins import aggregate_for_skew_join

type Comparison = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Columns]


def with_block_counts(
    df: DataFrame, block_weight: int, weight: Column | int = 1
) -> DataFrame:
    """Add the per-key block counts ``guest_blocks`` and ``host_blocks`` to ``df`` (key, node, guest, host).

    Each block has a total ``weight`` of about ``block_weight``. Keys with no probe rows, no build rows or only one
    distinct node have nothing to compare and are dropped.
    """

    def count_blocks(side: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side), weight)) / block_weight).alias(
            f"{side}_blocks"
        )

    has_multiple_nodes = (F.min("node") < F.max("node")).alias("several")
    block_counts = aggregate_for_skew_join(
        df, "key", count_blocks("guest"), count_blocks("host"), has_multiple_nodes
    )
    return df.join(
        block_counts.filter("several AND guest_blocks > 0 AND host_blocks > 0").drop(
            "several"
        ),
        "key",
    )


def compare_in_tiles(
    df: DataFrame, compare: Comparison, schema: str, rows_per_call: int = 1
) -> DataFrame:
    """Apply ``compare(probe_rows, build_rows, pair_mask)`` to all tiles of ``df``.

    ``df`` must have the columns returned by ``with_block_counts``. Small tiles are batched together, about
    ``rows_per_call`` rows at a time. The ``pair_mask`` matrix marks the pairs that share a tile and are different nodes.
    """

    def assign_tiles(side: str, other_side: str) -> Column:
        def build_assignment(other_block: Column) -> Column:
            block_ids = {
                side: F.pmod(F.xxhash64("node"), F.col(f"{side}_blocks")),
                other_side: other_block.cast("long"),
            }
            tile_id = F.xxhash64("key", block_ids["guest"], block_ids["host"])
            return F.struct(
                tile_id.alias("tile"), F.lit(side == "guest").alias("as_guest")
            )

        other_blocks = F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        return F.when(
            F.col(side), F.transform(other_blocks, build_assignment)
        ).otherwise(F.array())

    def compare_tiles(batch: pa.RecordBatch) -> Columns:
        probe_rows = batch.filter(batch["as_guest"])
        build_rows = batch.filter(pc.invert(batch["as_guest"]))
        return compare(
            probe_rows,
            build_rows,
            _pairwise_equal(probe_rows, build_rows, "tile")
            & ~_pairwise_equal(probe_rows, build_rows, "node"),
        )

    replicated = df.select(
        "*",
        F.inline(
            F.concat(assign_tiles("guest", "host"), assign_tiles("host", "guest"))
        ),
    )
    projected = replicated.drop("key", "guest", "host", "guest_blocks", "host_blocks")
    return map_groups(projected, "tile", compare_tiles, schema, rows_per_call)


def _pairwise_equal(
    probe_rows: pa.RecordBatch, build_rows: pa.RecordBatch, column: str
) -> np.ndarray:
    return probe_rows[column].to_numpy()[:, None] == build_rows[column].to_numpy()
