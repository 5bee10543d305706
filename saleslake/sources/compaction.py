"""Select small files for compaction and repartition their rows into files of the target size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.joins import broadcast_if_small
from saleslake.session import materialize

# Without concurrent output writers, a task sorts all its rows by partition, even if they belong to a single one.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def select_files_to_compact(
    files_df: DataFrame, target_bytes: int, all_or_none: Column
) -> DataFrame:
    """Return the files to compact, with the number of output files per partition in ``nb_files_wanted``.

    Adequately sized files in a large partition are skipped, so a few late rows never trigger a rewrite of a whole day.
    If any files qualify for compaction, all files matching ``all_or_none`` are included too.
    """
    fits_one_file = (
        F.sum("size").over(Window.partitionBy("partition_value")) <= target_bytes
    )
    flagged_df = files_df.withColumn(
        "untidy", all_or_none | fits_one_file | (F.col("size") < target_bytes / 2)
    )
    partition_window = Window.partitionBy("partition_value")
    target_file_count = F.ceil(F.sum("size").over(partition_window) / target_bytes)
    compaction_columns = {
        "nb_files_wanted": target_file_count,
        "worth_it": target_file_count < F.count("*").over(partition_window),
    }
    candidates_df = materialize(
        flagged_df.filter("untidy").withColumns(compaction_columns)
    )
    compactable_df = candidates_df.filter("worth_it")
    return (
        compactable_df
        if compactable_df.isEmpty()
        else candidates_df.filter(F.col("worth_it") | all_or_none)
    )


def repartition_for_compaction(
    df: DataFrame, files_df: DataFrame, partition_by: str | None
) -> DataFrame:
    """Repartition ``df`` into one task per output file, using the per-partition file counts in ``files_df``.

    Tasks are assigned by hashing ``_file``, the row's position in its source file. This spreads duplicate rows as
    evenly as distinct ones and is deterministic across task retries.
    """
    task_counts_df = files_df.selectExpr(
        "partition_value AS _partition", "nb_files_wanted AS _tasks"
    ).distinct()
    task_ranges_df = task_counts_df.withColumn(
        "_first_task",
        F.sum("_tasks").over(Window.orderBy("_partition")) - F.col("_tasks"),
    )
    partition_value = (F.col(partition_by) if partition_by else F.lit(None)).cast(
        "string"
    )
    joined_df = df.join(
        broadcast_if_small(task_ranges_df),
        partition_value.eqNullSafe(F.col("_partition")),
        "left",
    )
    num_tasks = task_counts_df.agg(F.sum("_tasks")).first()[0]
    # Fallback for when the partition directory's value differs from the cast, e.g. a timestamp in another time zone.
    fallback_task_id = F.pmod(F.hash(partition_value), num_tasks)
    task_id = F.coalesce(
        F.col("_first_task") + F.pmod(F.xxhash64("_file"), F.col("_tasks")),
        fallback_task_id,
    )
    assigned_df = joined_df.withColumn("_task", task_id.cast("int")).drop(
        "_file", *task_ranges_df.columns
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")
