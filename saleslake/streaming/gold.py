"""Incrementally updates the Gold table from Silver, reading each Silver row once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saleslake.operators.gold import merge_totals, roll_up_silver
from saleslake.schemas import GOLD_SCHEMA, GOLD_PARTITION_COLUMN
from saleslake.sources.locations import Location
from saleslake.sources.tables import Delivery, MutableTable, TableError
from saleslake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
    run,
    start_foreach_batch,
)


def start_gold(
    silver: MutableTable,
    gold: MutableTable,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    merge_every: int = 100,
) -> StreamingQuery:
    """Start a stream that aggregates new Silver windows into Gold, creating the Gold table if needed.

    Each micro-batch is a single commit, so the five reports are always consistent. Most batches only append their
    partial totals; every ``merge_every``-th batch also compacts the accumulated totals.

    The stream cannot propagate a Silver repair. After one, it fails and cannot restart until ``rebuild_gold`` has run.
    """
    gold.ensure(GOLD_SCHEMA, GOLD_PARTITION_COLUMN)
    revision_file = _get_silver_revision_location(silver, checkpoint)
    if not revision_file.exists() and gold.read().isEmpty():
        revision_file.write_text("")

    def validate_silver_revision() -> None:
        if silver.revision != revision_file.read_text():
            raise TableError(
                f"{silver.path} was repaired, or the checkpoint is not Gold's own. Recount Gold first."
            )

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        validate_silver_revision()
        if (delivery.number + 1) % merge_every:
            gold.append(roll_up_silver(batch_df), delivery)
        else:
            gold.rewrite(
                None,
                lambda existing_df: merge_totals(
                    existing_df.unionByName(roll_up_silver(batch_df))
                ),
                delivery,
            )

    validate_silver_revision()
    return start_foreach_batch(silver.read_stream(), process_batch, checkpoint, trigger)


def rebuild_gold(silver: MutableTable, gold: MutableTable, checkpoint: str) -> None:
    """Recompute Gold from Silver after a Silver rebuild, backfill or upsert.

    Advances the stream's checkpoint past all existing Silver data, so no window is double-counted when it resumes.
    """
    revision_file = _get_silver_revision_location(silver, checkpoint)
    revision = silver.revision
    silver_df = silver.read()
    revision_file.write_text("unfinished recount")
    run(
        start_foreach_batch(
            silver.read_stream(), lambda *_: None, checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    if set(silver.read().inputFiles()) != set(silver_df.inputFiles()):
        raise TableError(
            f"{silver.path} changed meanwhile. Stop the jobs that write it, and recount again."
        )
    gold.ensure(GOLD_SCHEMA, GOLD_PARTITION_COLUMN)
    gold.rewrite(None, lambda _: roll_up_silver(silver_df))
    revision_file.write_text(revision)


def _get_silver_revision_location(silver: MutableTable, checkpoint: str) -> Location:
    return Location(silver.spark, checkpoint) / "silver-revision"
