"""Tests for Parquet tables: atomic commits, partial rewrites, compaction, and concurrent batch and streaming jobs."""

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.sources import parquet
from saleslake.sources.conditions import MAX_RANGES, build_time_range_predicate
from saleslake.sources.locations import Location
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.tables import Delivery, FileTable, TableError
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run, start_append_stream
from tests.compare import to_sorted_tuples, values

EDGE_CASE_PARTITION_VALUES = [
    None,
    "007",
    "2025-03-03",
    "03/03/2025",
    "a b+c",
    "50%2F",
    "{x}*?[y]",
    "x=y",
    "_hidden",
    "..",
    "été",
]


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from IDs, with day set to "even" or "odd" by ID parity."""

    def make_rows(*row_ids: int) -> DataFrame:
        ids_df = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(row_ids)).cast("array<bigint>")).alias("id")
        )
        return ids_df.withColumn(
            "day", F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
        )

    return make_rows


@pytest.fixture
def days(table, rows) -> ParquetTable:
    """Return a table partitioned by day containing IDs 1 to 4."""
    days_table = table("days")
    days_table.create_from(rows(1, 2, 3, 4), "day")
    return days_table


@pytest.fixture
def stream_into(table, rows, tmp_path):
    """Return a helper that appends rows with the given IDs to a table through a streaming query."""
    source_table = table("source")
    source_table.create(rows().schema)

    def append_and_run(
        target_table: ParquetTable, *row_ids: int, checkpoint: str = "writer"
    ) -> None:
        source_table.append(rows(*row_ids))
        run(
            start_append_stream(
                source_table.read_stream(),
                target_table,
                str(tmp_path / checkpoint),
                AVAILABLE_NOW_TRIGGER,
            )
        )

    return append_and_run


def ids(table: ParquetTable) -> list[int]:
    return values(table.read(), "id")


def test_reading_missing_table_raises(table):
    with pytest.raises(TableError, match="no table at"):
        table("absent").read()


def test_empty_table_preserves_schema_and_partitioning(table, rows):
    empty_table = table("empty")
    template_df = rows().select("day", "id")
    empty_table.create(template_df.schema, "day")
    assert (
        empty_table.read().dtypes,
        empty_table.read().count(),
        empty_table.partition_by,
    ) == (template_df.dtypes, 0, "day")
    empty_table.compact()
    empty_table.rewrite("id = 1", lambda _: rows(1))
    assert to_sorted_tuples(empty_table.read()) == [("odd", 1)]


def test_overwriting_existing_table_requires_explicit_replace(days):
    with pytest.raises(TableError, match="already exists"):
        days.create(days.schema)
    days.ensure(days.schema)
    assert ids(days) == [1, 2, 3, 4]
    days.create(days.schema, replace=True)
    assert (ids(days), days.partition_by) == ([], None)
    (backup_dir,) = Path(f"{days.path}.replaced").iterdir()
    assert ids(ParquetTable(days.spark, str(backup_dir))) == [1, 2, 3, 4]


def test_snapshot_ignores_later_appends_and_never_reads_partial_rewrite(
    days, rows, stream_into
):
    snapshot_df = days.read()
    days.append(rows(5))
    stream_into(days, 6)
    assert values(snapshot_df, "id") == [1, 2, 3, 4]
    days.rewrite("id = 1", lambda df: df.limit(0))
    with pytest.raises((PySparkException, Py4JJavaError), match="FILE_NOT_EXIST"):
        values(snapshot_df, "id")


def test_native_parquet_reader_reads_streaming_and_batch_rows(spark, days, stream_into):
    stream_into(days, 5, 6)
    stream_into(days, 7)
    assert to_sorted_tuples(spark.read.parquet(days.path)) == [
        (5, "odd"),
        (6, "even"),
        (7, "odd"),
    ]
    assert values(spark.read.parquet(f"{days.path}/_batch/files=current"), "id") == [
        1,
        2,
        3,
        4,
    ]
    assert ids(days) == [1, 2, 3, 4, 5, 6, 7]


def test_table_rejects_stream_with_mismatched_checkpoint(days, stream_into):
    stream_into(days, 5)
    with pytest.raises(TableError, match="must use the checkpoint"):
        stream_into(days, checkpoint="another")
    days.create(days.schema, replace=True)
    with pytest.raises(TableError, match="must use a new checkpoint"):
        stream_into(days)


@pytest.mark.parametrize("renames_done", range(7))
def test_next_reader_rolls_forward_after_crash_past_commit_point(
    days, monkeypatch, renames_done
):
    allowed_moves = iter(range(renames_done))
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("made-up crash")
        original_move_to(source, target)

    def multiply_ids() -> None:
        days.rewrite(
            None, lambda df: df.withColumn("id", F.col("id") * 10), Delivery("shop", 1)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Location, "move_to", move_or_crash)
        multiply_ids()
    assert ids(days) == [10, 20, 30, 40]
    multiply_ids()
    assert ids(days) == [10, 20, 30, 40]


def test_failed_write_leaves_table_unchanged_and_no_staging_files(days, rows):
    failing_df = rows(5, 6).withColumn(
        "id", F.when(F.col("id") == 6, F.raise_error("made-up failure")).otherwise(5)
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        days.rewrite(
            None, lambda _: failing_df.withColumn("id", F.col("id").cast("bigint"))
        )
    assert ids(days) == [1, 2, 3, 4]
    assert [entry.name for entry in Path(days.path, "_batch").iterdir()] == [
        "files=current"
    ]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_during_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    source_df = spark.range(1000, numPartitions=2)
    target_table = table("numbers")
    target_table.create_from(
        source_df.mapInArrow(fail_during_first_attempt, source_df.schema)
    )
    assert ids(target_table) == list(range(1000))


def test_writes_are_idempotent_per_delivery(days, rows):
    for _ in range(2):
        days.append(rows(5), Delivery("shop", 0))
        days.append(rows(5), Delivery("web", 0))
        days.rewrite(
            None, lambda df: df.withColumn("id", F.col("id") * 10), Delivery("shop", 1)
        )
    assert ids(days) == [10, 20, 30, 40, 50, 50]


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(days, rows):
    extended_df = rows(5).withColumn("canal", F.lit("web"))
    original_files = set(days.read().inputFiles())
    with pytest.raises(TableError, match="no column canal"):
        days.append(extended_df)
    days.append(extended_df, add_columns=True)
    days.append(rows(6))
    assert to_sorted_tuples(days.read().filter("id > 3"), "id", "canal") == [
        (4, None),
        (5, "web"),
        (6, None),
    ]
    assert original_files < set(days.read().inputFiles())
    with pytest.raises(TableError, match="stores id:bigint"):
        days.append(rows(7).withColumn("id", F.lit("seven")), add_columns=True)


def test_rewrite_replaces_only_files_with_matching_rows(days, rows):
    even_files = {file for file in days.read().inputFiles() if "day=even" in file}
    days.rewrite("id = 3", lambda df: df.withColumn("id", F.col("id") + 10))
    assert ids(days) == [1, 2, 4, 13]
    assert even_files < set(days.read().inputFiles())
    assert [
        file.parent.name for file in Path(days.set_aside_replaced()).rglob("part-*")
    ] == ["day=odd"]
    assert ids(days) == [1, 2, 4, 13]


def test_rewrite_preserves_rows_where_predicate_is_null(table, rows):
    target_table = table("stored")
    target_table.create_from(rows(1, 2, None))
    target_table.rewrite("id = 1", lambda df: df.limit(0))
    assert ids(target_table) == [2, None]


def test_rows_streamed_during_and_after_rewrite_are_preserved(days, stream_into):
    def duplicate_with_concurrent_append(existing_df: DataFrame) -> DataFrame:
        stream_into(days, 7)
        return existing_df.union(existing_df)

    stream_into(days, 5, 6)
    days.rewrite("day = 'odd'", duplicate_with_concurrent_append)
    assert len(list(Path(days.set_aside_replaced()).rglob("part-*"))) == 3
    stream_into(days, 8)
    assert ids(days) == [1, 1, 2, 3, 3, 4, 5, 5, 6, 7, 8]


def test_later_commit_of_conflicting_rewrites_is_rejected(days):
    def run_conflicting_rewrite(existing_df: DataFrame) -> DataFrame:
        days.rewrite("id = 1", lambda df: df.limit(0))
        return existing_df

    with pytest.raises(TableError, match="Another job changed"):
        days.rewrite(None, run_conflicting_rewrite)
    assert ids(days) == [2, 3, 4]


def test_partition_values_and_table_paths_support_special_characters(spark, tmp_path):
    edge_case_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_PARTITION_VALUES)), "id bigint, day string"
    )
    target_table = ParquetTable(spark, str(tmp_path / "odd [name] 100%+"))
    target_table.create_from(edge_case_df, "day")
    target_table.append(edge_case_df)
    target_table.rewrite("id % 2 = 0", lambda df: df.distinct())
    target_table.compact()
    assert to_sorted_tuples(target_table.read()) == to_sorted_tuples(
        edge_case_df.union(edge_case_df.filter("id % 2 = 1"))
    )
    assert Counter(values(target_table.files(), "partition_value")) == Counter(
        EDGE_CASE_PARTITION_VALUES
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_compaction_splits_large_partition_of_identical_rows(
    spark, table, partition_by
):
    duplicates_df = spark.range(24_000, numPartitions=24).select(
        F.lit(7).alias("id"), F.lit("hot").alias("day")
    )
    target_table = table("copies")
    target_table.create(duplicates_df.schema, partition_by)
    target_table.append(duplicates_df, balance=False)
    target_file_size = sum(values(target_table.files(), "size")) // 3 + 1
    target_table.compact(target_file_size)
    rows_per_file = values(
        target_table.read().groupBy(F.input_file_name()).count(), "count"
    )
    assert (
        len(rows_per_file) == 3
        and sum(rows_per_file) == 24_000
        and max(rows_per_file) < 9000
    )


def test_compaction_uses_one_task_per_file_without_sorting(
    spark, table, monkeypatch, capsys
):
    source_df = spark.range(400, numPartitions=2).selectExpr(
        "id", "string(nullif(id % 20, 0)) AS day"
    )
    target_table = table("loads")
    target_table.create(source_df.schema, "day")
    target_table.append(source_df, balance=False)
    original_write_parquet = parquet.write_parquet

    def explain_and_write(rows, path, partition_by):
        statement = (
            f"EXPLAIN INSERT INTO planned_days SELECT id, {partition_by} FROM {{rows}}"
        )
        print(spark.sql(statement, rows=rows).first()[0])
        original_write_parquet(rows, path, partition_by)

    spark.sql(
        "CREATE TABLE planned_days (id bigint, day string) USING parquet PARTITIONED BY (day)"
    )
    monkeypatch.setattr(parquet, "write_parquet", explain_and_write)
    target_table.compact()
    task_ids = [
        path.rpartition("/part-")[2][:5] for path in target_table.read().inputFiles()
    ]
    assert len(set(task_ids)) == len(task_ids) == 20
    assert Counter(target_table.read().collect()) == Counter(source_df.collect())
    post_shuffle_plan = capsys.readouterr().out.partition("Exchange")[0]
    assert "WriteFiles" in post_shuffle_plan and "Sort" not in post_shuffle_plan


def test_compaction_is_noop_on_already_compact_table(days):
    original_files = set(days.read().inputFiles())
    days.compact()
    assert set(days.read().inputFiles()) == original_files


def test_stream_reads_appended_rows_exactly_once_despite_maintenance(
    spark, days, rows, stream_into, tmp_path, checkpoint
):
    sink = FileTable(spark, str(tmp_path / "copy"), days.schema)
    run(
        start_append_stream(days.read_stream(), sink, checkpoint, AVAILABLE_NOW_TRIGGER)
    )
    days.append(rows(5))
    stream_into(days, 6, 7)
    days.compact()
    assert (values(days.files(), "partition_value"), days.revision) == (
        ["even", "odd"],
        "",
    )
    days.rewrite("id = 1", lambda df: df)
    days.append(rows(8))
    stream_into(days, 9)
    run(
        start_append_stream(days.read_stream(), sink, checkpoint, AVAILABLE_NOW_TRIGGER)
    )
    assert (
        to_sorted_tuples(sink.read())
        == to_sorted_tuples(days.read())
        == to_sorted_tuples(rows(*range(1, 10)))
    )


def test_time_range_predicate_covers_sparse_hours_within_max_ranges(spark):
    hours_df = spark.range(5000).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("at")
    )
    sparse_hours_df = hours_df.filter("sqrt(id) = floor(sqrt(id))")
    predicate = build_time_range_predicate(sparse_hours_df, "at", "at")
    assert (
        predicate.count(" OR ") == MAX_RANGES - 1
        and build_time_range_predicate(hours_df.limit(0), "at", "at") == "false"
    )
    assert (
        sparse_hours_df.filter(predicate).count() == 71
        and hours_df.filter(predicate).count() < 1600
    )
