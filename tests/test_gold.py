"""Test that dashboard reports built from Gold's running totals match those computed directly from Silver."""

from datetime import date

import pytest

from saleslake.jobs.dashboard import refresh_dashboard, refresh_from_gold
from saleslake.jobs.setup import create_silver
from saleslake.jobs.silver import backfill_silver, rebuild_silver
from saleslake.operators.reports import union_reports
from saleslake.operators.silver import aggregate_silver
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.tables import TableError
from saleslake.streaming.gold import rebuild_gold, start_gold
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run
from tests.builders import make_bronze_df, sale
from tests.compare import assert_results_equal, to_sorted_tuples


@pytest.fixture
def silver(table) -> ParquetTable:
    silver_table = table("silver")
    create_silver(silver_table)
    return silver_table


def test_empty_gold_reports_match_empty_silver_reports(silver, table, checkpoint):
    run(start_gold(silver, table("gold"), checkpoint, AVAILABLE_NOW_TRIGGER))
    assert_results_equal(
        union_reports(refresh_from_gold(table("gold"))),
        union_reports(refresh_dashboard(silver)),
    )


def test_rebuild_reflects_silver_rewrites_and_stream_resumes(
    spark, silver, table, checkpoint
):
    gold = table("gold")
    silver.append(aggregate_silver(make_bronze_df(spark, sale())))
    run(start_gold(silver, gold, checkpoint, AVAILABLE_NOW_TRIGGER))
    rebuild_silver(make_bronze_df(spark, sale(), sale("2025-03-01 10:00")), silver)
    backfill_silver(
        make_bronze_df(spark, *[sale()] * 3), silver, date(2025, 3, 3), date(2025, 3, 3)
    )
    with pytest.raises(TableError, match="Recount Gold"):
        start_gold(silver, gold, checkpoint, AVAILABLE_NOW_TRIGGER)
    rebuild_gold(silver, gold, checkpoint)

    silver.append(aggregate_silver(make_bronze_df(spark, sale("11:00:00"))))
    run(start_gold(silver, gold, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert to_sorted_tuples(
        refresh_from_gold(gold)["global_stats"], "nb_fenetres", "total_ventes"
    ) == [(3, 5)]


def test_new_checkpoint_cannot_add_to_existing_totals(spark, silver, table, checkpoint):
    silver.append(aggregate_silver(make_bronze_df(spark, sale())))
    run(start_gold(silver, table("gold"), f"{checkpoint}/first", AVAILABLE_NOW_TRIGGER))
    with pytest.raises(TableError, match="Recount Gold"):
        start_gold(silver, table("gold"), f"{checkpoint}/second", AVAILABLE_NOW_TRIGGER)


def test_rebuild_fails_on_concurrent_silver_write(
    spark, silver, table, checkpoint, monkeypatch
):
    gold = table("gold")
    window_df = aggregate_silver(make_bronze_df(spark, sale()))
    silver.append(window_df)
    monkeypatch.setattr(
        "saleslake.streaming.gold.run",
        lambda query: run(query) and silver.append(window_df),
    )
    with pytest.raises(TableError, match="changed meanwhile"):
        rebuild_gold(silver, gold, checkpoint)
    with pytest.raises(TableError, match="Recount Gold"):
        start_gold(silver, gold, checkpoint, AVAILABLE_NOW_TRIGGER)
