"""Helpers for applying results computed on a narrow projection back to the full document rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.tasks import unique_column_name


def row_key(*content_cols: str) -> Column:
    """Build a non-null row key from ``doc_id`` and a hash of ``content_cols``, since ids may be null or duplicated."""
    return F.concat_ws(":", "doc_id", F.xxhash64(*content_cols))


def select_rows_by_key(
    documents: DataFrame, key: Column, selection: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """For each row of ``selection``, return one row of ``documents`` whose ``key`` matches its ``row_key``.

    If ``order`` is given, the result is sorted by those columns of ``selection``.
    """
    key_col, row_num_col, sort_col = (
        unique_column_name(documents, name) for name in ("row_key", "copy", "choice")
    )
    keyed = documents.withColumn(key_col, key)
    numbered = keyed.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    selected_keys = selection.select(
        F.col("row_key").alias(key_col), F.struct(*order, "row_key").alias(sort_col)
    )
    # Use a sort-merge join: the documents are already sorted by key, so a broadcast would only add driver load.
    rows = numbered.filter(F.col(row_num_col) == 1).join(
        selected_keys.hint("merge"), key_col
    )
    if order:
        rows = rows.orderBy(*(F.col(sort_col)[name] for name in order))
    return rows.drop(key_col, row_num_col, sort_col)


def with_occurrence_index(
    documents: DataFrame, key: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of preceding rows that have the same ``key``, preserving row order."""
    key_col, position = (
        unique_column_name(documents, column) for column in ("row_key", "position")
    )
    indexed = documents.withColumns(
        {key_col: key, position: F.monotonically_increasing_id()}
    )
    numbered = indexed.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(position)) - 1,
    )
    return numbered.orderBy(position).drop(key_col, position)


def apply_preserving_columns(
    documents: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    added_cols: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` and drop its ``added_cols``, preserving any input columns with the same names."""
    temp_names = {
        name: unique_column_name(documents, f"own_{name.lower()}")
        for name in documents.columns
        if name.lower() in added_cols
    }
    original_names = {temp_name: name for name, temp_name in temp_names.items()}
    return (
        transform(documents.withColumnsRenamed(temp_names))
        .drop(*added_cols)
        .withColumnsRenamed(original_names)
    )
