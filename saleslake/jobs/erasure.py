"""Erase client PII from stored tables while preserving all sales and revenue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.joins import lookup_join
from saleslake.operators.silver import (
    DEFAULT_WINDOW_CONFIG,
    WINDOW_KEY,
    WindowRules,
    combine_windows,
)
from saleslake.session import materialize
from saleslake.sources.conditions import build_time_range_predicate
from saleslake.sources.tables import MutableTable

PII_COLUMNS = ["client_id", "client_nom"]


@dataclass(frozen=True)
class ErasureResult:
    """The anonymized ``windows`` with their ``nb_erased`` sale counts, and the directories holding replaced files."""

    windows: DataFrame
    former_files: list[str]


def erase_clients(
    client_ids_df: DataFrame,
    bronze: MutableTable,
    silver: MutableTable,
    config: WindowRules = DEFAULT_WINDOW_CONFIG,
) -> ErasureResult:
    """Set ``client_id`` and ``client_nom`` to null for every ``client_id`` in ``client_ids_df``.

    Silver windows that end up with the same key are merged. Each table is updated in a single commit using only its own
    rows, so a failed run is safe to retry. To anonymize an archive, run again with the archive as ``bronze``.

    Files containing the PII are moved out of the tables but not deleted. Erasure is complete only after the owner
    removes ``former_files`` or, for Delta, vacuums the table. Streams should first catch up and close the affected
    windows, because open windows remain in their checkpoint state.
    """
    lookup_df = materialize(
        client_ids_df.select("client_id", F.lit(True).alias("is_erased"))
        .dropna()
        .distinct()
    )

    def anonymize(df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(df, lookup_df, "client_id")
        return flagged_df.withColumns(
            {name: F.when(F.isnull("is_erased"), F.col(name)) for name in PII_COLUMNS}
        )

    batches_df = materialize(
        anonymize(bronze.read()).filter("is_erased").select("date_ingestion").distinct()
    )
    if not batches_df.isEmpty():
        predicate = build_time_range_predicate(
            batches_df, "date_ingestion", "date_ingestion"
        )
        bronze.rewrite(predicate, lambda df: anonymize(df).select(df.columns))

    erased_df = anonymize(silver.read()).filter("is_erased")
    windows_df = materialize(
        erased_df.groupBy(WINDOW_KEY).agg(F.sum("nb_achats").alias("nb_erased"))
    )
    if not windows_df.isEmpty():
        predicate = build_time_range_predicate(
            windows_df, "window_start", "window_start"
        )
        silver.rewrite(
            predicate,
            lambda df: combine_windows(anonymize(df).select(df.columns), config),
        )
    return ErasureResult(
        windows_df,
        [path for table in (bronze, silver) if (path := table.set_aside_replaced())],
    )
