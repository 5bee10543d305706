"""Tests that compare named queries against independent reference SQL."""

import json
from itertools import accumulate

import pytest

from saleslake.plans.catalog import load_expected_sql, get_named_queries
from saleslake.schemas import BRONZE_SCHEMA, PAYLOAD_SCHEMA
from tests.compare import (
    to_arrow_table,
    assert_results_equal,
    run_expected_sql,
    to_sorted_tuples,
    values,
)

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_expected_sql(name)]
# The main pipeline, from messages to reports, is also tested on realistic data.
MAIN_PIPELINE_QUERIES = [
    "create_tables",
    "silver_stream",
    "silver_rebuild",
    "dashboard_refresh",
    "topic_to_dashboard",
]
# These queries join a table whose size grows with the data.
QUERIES_WITH_LOOKUPS = [
    "unpublishable_sales",
    "bronze_fill_attributes",
    "directory_mismatches",
    "price_band_violations",
    "ingestion_lag",
    "ingestion_outages",
    "silver_late_metrics",
    "client_identity_groups",
    "follow_up_purchases_stream",
    "silver_version_changes",
    "client_erasure",
]


def test_attribute_history_of_high_volume_clients_is_merged_across_days(
    spark, awkward_dir, sample_dir, many_clients_are_busy
):
    for data_dir in (awkward_dir, sample_dir):
        assert_results_equal(
            QUERIES["client_attribute_history"](spark, data_dir),
            run_expected_sql("client_attribute_history", data_dir),
        )


def test_published_messages_decode_to_source_sales(spark, awkward_dir):
    published = to_arrow_table(QUERIES["publish_sales"](spark, awkward_dir))
    fields = published.drop_columns("value")
    assert_results_equal(fields, run_expected_sql("published_fields", awkward_dir))
    assert [
        json.loads(text) for text in published["value"].to_pylist()
    ] == fields.to_pylist()
    assert not any("\n" in text for text in published["value"].to_pylist())


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("bronze_ingest_stream", "ingested_rows"),
        ("bronze_merge_new_sales", "unseen_sales"),
    ],
)
def test_inserted_bronze_rows_match_reference_sql(spark, awkward_dir, name, sql):
    inserted = to_arrow_table(QUERIES[name](spark, awkward_dir))
    assert inserted.column_names == BRONZE_SCHEMA.names
    assert_results_equal(
        inserted.drop_columns("date_ingestion"), run_expected_sql(sql, awkward_dir)
    )
    (ingested_at,) = set(values(inserted, "date_ingestion"))
    assert ingested_at is not None


def test_replay_matches_reference_sql_without_broadcast_join(
    spark, awkward_dir, nothing_fits_a_broadcast
):
    inserted = QUERIES["bronze_merge_new_sales"](spark, awkward_dir)
    assert_results_equal(
        inserted.select(PAYLOAD_SCHEMA.names),
        run_expected_sql("unseen_sales", awkward_dir).select(PAYLOAD_SCHEMA.names),
    )


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(
    spark, awkward_dir
):
    partition_stats = to_arrow_table(QUERIES["bronze_compact"](spark, awkward_dir))
    assert_results_equal(
        partition_stats.drop_columns(["files_before", "files_after"]),
        run_expected_sql("partition_totals", awkward_dir),
    )
    assert set(values(partition_stats, "files_after")) == {1}

    stored_rows = to_sorted_tuples(
        run_expected_sql("stored_rows", awkward_dir), "jour", "date_ingestion"
    )
    partition_loads = {(day, ingested_at.date()) for day, ingested_at in stored_rows}
    assert (
        sum(values(partition_stats, "files_before"))
        == len(partition_loads)
        > partition_stats.num_rows
    )


def test_stream_progress_accounts_for_every_row_and_window(spark, awkward_dir):
    batches = to_arrow_table(
        QUERIES["silver_stream_progress"](spark, awkward_dir)
    ).sort_by("batch_id")
    assert values(batches, "batch_id") == list(range(batches.num_rows))
    assert (
        sum(values(batches, "nb_rows_read"))
        == run_expected_sql("stored_rows", awkward_dir).num_rows
    )
    assert (
        sum(values(batches, "nb_closed"))
        == run_expected_sql("silver_stream_restart", awkward_dir).num_rows
    )
    assert sum(values(batches, "nb_dropped_late")) > 0
    assert [(batches["watermark"][-1].as_py(),)] == to_sorted_tuples(
        run_expected_sql("final_watermark", awkward_dir)
    )


def test_dashboard_refresh_has_snapshot_isolation_during_writes(spark, sample_dir):
    reports = QUERIES["dashboard_during_writes"](spark, sample_dir)
    global_stats = reports.filter("report = 'global_stats'")
    expected = run_expected_sql("totals_at_each_refresh", sample_dir)
    assert_results_equal(global_stats.select(expected.column_names), expected)

    _, visible_counts, committed_counts = zip(
        *to_sorted_tuples(
            global_stats, "refresh_no", "nb_fenetres", "nb_committed_meanwhile"
        )
    )
    assert min(committed_counts[:-1]) > 0 and list(accumulate(committed_counts)) == [
        *visible_counts[1:],
        visible_counts[-1],
    ]
    loyalty_totals = (
        reports.filter("report = 'loyalty_rate'")
        .groupBy("refresh_no")
        .sum("nb_fenetres")
    )
    assert to_sorted_tuples(loyalty_totals) == list(enumerate(visible_counts, 1))[1:]
    # These two reports are computed after the first batch is committed, but read a snapshot taken before that commit.
    assert reports.filter(
        "refresh_no = 1 AND report IN ('revenue_trend', 'one_time_high_value')"
    ).isEmpty()
