"""Tests for batch jobs on stored tables: write scope, idempotency and failure recovery."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from saleslake.functions.times import HOUR, SECOND
from saleslake.jobs import setup
from saleslake.jobs.bronze import (
    append_with_schema_evolution,
    archive_expired,
    merge_new_sales,
)
from saleslake.jobs.dashboard import refresh_dashboard, register_bronze
from saleslake.jobs.erasure import erase_clients
from saleslake.jobs.sales import upsert_directory
from saleslake.jobs.setup import (
    await_bronze,
    bronze_readiness,
    create_silver,
    create_tables,
    require_bronze,
)
from saleslake.jobs.silver import backfill_silver, rebuild_silver, upsert_silver
from saleslake.operators.directory import fill_attributes
from saleslake.operators.silver import (
    WindowRules,
    reconcile_silver,
    aggregate_silver,
    with_merge_action,
)
from saleslake.schemas import BRONZE_SCHEMA, CLIENT_SCHEMA, SILVER_SCHEMA
from saleslake.sources.dataset import SalesDataset
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.tables import Delivery, FileTable, TableError
from tests.builders import (
    at,
    make_bronze_df,
    make_df,
    make_message,
    make_messages_df,
    sale,
)
from tests.compare import assert_results_equal, to_tuples, to_sorted_tuples, values


@pytest.fixture
def stored_bronze(spark, table):
    """Return a factory that creates a Bronze table from the given rows."""

    def create_bronze_table(*rows: dict) -> ParquetTable:
        bronze = table("bronze")
        bronze.create_from(make_bronze_df(spark, *rows), "jour")
        return bronze

    return create_bronze_table


def test_create_tables_overwrites_existing_tables_only_with_replace(
    stored_bronze, table
):
    bronze = stored_bronze(sale())
    silver = table("silver")
    with pytest.raises(TableError, match="already exists"):
        create_tables(bronze, silver)
    create_tables(bronze, silver, replace=True)
    assert (bronze.read().schema, bronze.partition_by, bronze.read().count()) == (
        BRONZE_SCHEMA,
        "jour",
        0,
    )
    assert (silver.read().schema, silver.partition_by, silver.read().count()) == (
        SILVER_SCHEMA,
        None,
        0,
    )
    assert to_sorted_tuples(bronze_readiness(bronze)) == [
        (0, 0, None, None, 0, None, 0)
    ]


@pytest.mark.parametrize("check", [require_bronze, bronze_readiness])
def test_bronze_check_raises_on_missing_table_corrupt_file_or_wrong_schema(
    spark, tmp_path, table, check
):
    with pytest.raises(TableError, match="no table at"):
        check(table("absent"))

    corrupt_file = tmp_path / "damaged.parquet"
    corrupt_file.write_text("made-up bytes that are not Parquet")
    with pytest.raises(TableError, match="cannot be read as Bronze"):
        check(FileTable(spark, str(corrupt_file), BRONZE_SCHEMA))

    create_silver(table("silver"))
    with pytest.raises(TableError, match="cannot be read as Bronze"):
        check(table("silver"))


def test_require_bronze_raises_if_any_file_is_corrupt(stored_bronze):
    bronze = stored_bronze(*[sale()] * 50, sale("2025-03-09 10:00"))
    last_file = max(Path(bronze.path).rglob("part-*"))
    last_file.write_text("made-up bytes that are not Parquet")
    with pytest.raises(TableError, match="cannot be read as Bronze"):
        require_bronze(bronze)


def test_await_bronze_polls_until_table_exists_or_timeout(table, monkeypatch):
    bronze, sleep_calls = table("bronze"), []
    monkeypatch.setattr(setup, "sleep", sleep_calls.append)
    with pytest.raises(TableError, match="no table at"):
        await_bronze(bronze, 12 * SECOND)
    assert sleep_calls == [5, 5, 5]

    monkeypatch.setattr(setup, "sleep", lambda _: setup.create_bronze(bronze))
    await_bronze(bronze, HOUR)


def test_topic_replay_is_idempotent(spark, stored_bronze):
    bronze = stored_bronze(sale(pays=None), sale(pays=None), sale(None, vente_id=2))
    already_ingested = [
        make_message(pays=None),
        make_message(vente_id=2, timestamp=None),
    ]
    messages = make_messages_df(
        spark,
        *already_ingested,
        make_message(pays="nord"),
        make_message(pays="nord"),
        b"{}",
        None
    )
    assert values(merge_new_sales(messages, bronze), "pays") == ["nord"]
    assert values(merge_new_sales(messages, bronze), "pays") == []
    assert values(bronze.read(), "pays") == ["Nord", "nord", None, None]


def test_schema_evolution_does_not_rewrite_existing_files(spark, stored_bronze):
    bronze = stored_bronze(sale())
    old_files = set(bronze.read().inputFiles())
    messages = make_messages_df(spark, make_message(canal="web", frais_port=3))
    for _ in range(2):
        append_with_schema_evolution(messages, bronze, delivery=Delivery("topic", 1))
    assert bronze.read().columns == [*BRONZE_SCHEMA.names, "canal", "frais_port"]
    assert to_sorted_tuples(bronze.read(), "canal", "frais_port") == [
        ("web", 3.0),
        (None, None),
    ]
    assert old_files < set(bronze.read().inputFiles())


def test_archive_recovers_from_crash_between_copy_and_delete(
    spark, stored_bronze, table, monkeypatch
):
    expired = [sale("2025-03-02 23:59:59", pays=None)] * 2 + [
        sale(None, date_ingestion=at("2025-03-01 00:00"))
    ]
    retained = [sale("2025-03-03 00:00:00", jour="2025-03-02"), sale(None)]
    bronze = stored_bronze(*expired, *retained)
    archive = table("archive")

    def append_then_crash(*args, **kwargs) -> None:
        ParquetTable.append(archive, *args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(archive, "append", append_then_crash)
        archive_expired(bronze, archive, date(2025, 3, 3))
    assert bronze.read().count() == 5

    for _ in range(2):
        archive_expired(bronze, archive, date(2025, 3, 3))
        assert_results_equal(archive.read(), make_bronze_df(spark, *expired))
        assert_results_equal(bronze.read(), make_bronze_df(spark, *retained))


def test_rebuild_overwrites_entire_silver_table(spark, table):
    silver = table("silver")
    sales = make_bronze_df(
        spark, sale("10:00:05"), sale("10:59:59", montant=None), sale(None)
    )
    rebuild_silver(make_bronze_df(spark, sale("2020-01-01 00:00")), silver)
    for _ in range(2):
        rebuild_silver(sales, silver, WindowRules(length=HOUR))
        assert to_sorted_tuples(silver.read()) == [
            (
                at("10:00"),
                at("11:00"),
                1,
                "Ana Roux",
                "Nord",
                "Pro",
                2,
                100.0,
                2,
                100.0,
                True,
            )
        ]


def test_rebuild_sorts_each_file_by_window_start(spark, awkward_dir, table):
    rebuild_silver(SalesDataset(spark, awkward_dir).bronze(), table("silver"))
    for file in table("silver").read().inputFiles():
        window_starts = to_tuples(spark.read.parquet(file), "window_start")
        assert window_starts and window_starts == sorted(window_starts)


@pytest.mark.parametrize("mergeable", [False, True])
def test_backfill_recomputes_only_requested_date_range(spark, table, mergeable):
    boundary_times = [
        "2025-03-02 23:59:59",
        "2025-03-03 00:00:00",
        "2025-03-04 23:59:59",
        "2025-03-05 00:00:00",
    ]
    silver = table("silver")
    sales = make_bronze_df(spark, *map(sale, boundary_times * 2))
    create_silver(silver, mergeable=mergeable)
    rebuild_silver(
        make_bronze_df(
            spark, *map(sale, boundary_times), *[sale("2025-03-03 12:00")] * 2
        ),
        silver,
    )
    assert to_sorted_tuples(
        reconcile_silver(sales, silver.read()), "nb_missing", "status"
    )[0] == (-1, "surplus")

    for _ in range(2):
        backfill_silver(sales, silver, date(2025, 3, 3), date(2025, 3, 4))
        assert [
            count
            for _, count in to_sorted_tuples(silver.read(), "window_start", "nb_achats")
        ] == [1, 2, 2, 1]
    statuses = [
        status
        for _, status in to_sorted_tuples(
            reconcile_silver(sales, silver.read()), "sale_date", "status"
        )
    ]
    assert statuses == ["short", "complete", "complete", "short"]


def test_upsert_matches_full_rebuild_and_is_idempotent_per_delivery(spark, table):
    null_client = dict.fromkeys(["client_id", "client_nom", "pays", "segment"])
    history = [
        sale(**null_client),
        sale(montant=None, **null_client),
        sale("2025-03-01 09:00"),
    ]
    late_sales = [
        sale(montant=40.0, **null_client),
        sale("2025-03-04 09:00", montant=None),
        sale(None),
    ]
    silver = table("silver")
    delivery = Delivery("shop", 1)
    create_silver(silver, mergeable=True)
    rebuild_silver(make_bronze_df(spark, *history), silver)
    unaffected_files = {
        file for file in silver.read().inputFiles() if "2025-03-01" in file
    }

    for _ in range(2):
        upsert_silver(make_bronze_df(spark, *late_sales), silver, delivery)
    merged = with_merge_action(silver.read(), delivery.label)
    assert_results_equal(
        merged.drop("merge_action"),
        aggregate_silver(make_bronze_df(spark, *history, *late_sales)),
    )
    actions = [
        action for _, action in to_sorted_tuples(merged, "window_start", "merge_action")
    ]
    assert actions == ["unchanged", "updated", "inserted"]
    assert unaffected_files < set(silver.read().inputFiles())


def test_upsert_requires_mergeable_silver_table(spark, table):
    create_silver(table("silver"))
    with pytest.raises(TableError, match="not a mergeable Silver"):
        upsert_silver(
            make_bronze_df(spark, sale()), table("silver"), Delivery("shop", 1)
        )


def test_upsert_directory_applies_changes_and_is_idempotent(spark, table):
    directory = table("clients")
    directory.create_from(
        make_df(
            spark,
            CLIENT_SCHEMA,
            [{"id": 1, "nom": "Ana", "segment": "Pro"}, {"id": 2, "nom": "Bo"}],
        )
    )
    sales = make_bronze_df(
        spark,
        sale(client_nom=" ", segment=None),
        sale(client_id=3),
        sale(client_id=4, client_nom=None),
    )
    assert to_sorted_tuples(upsert_directory(sales, directory)) == [
        (1, "Ana", "Nord", "Pro", "updated"),
        (2, "Bo", None, None, "unchanged"),
        (3, "Ana Roux", "Nord", "Pro", "inserted"),
    ]
    assert (
        values(upsert_directory(sales, directory), "merge_action") == ["unchanged"] * 3
    )


def test_erasure_recovers_from_crash_and_removes_pii_from_all_files(
    spark, stored_bronze, table, monkeypatch
):
    target_client = {"client_id": 7, "client_nom": "Secret"}
    null_client = {"client_id": None, "client_nom": None}
    other_sales = [
        sale(montant=None, **null_client),
        sale(client_id=8),
        sale("2025-03-01 09:00"),
    ]
    bronze = stored_bronze(
        sale(**target_client), sale(None, **target_client), *other_sales
    )
    silver = table("silver")
    rebuild_silver(bronze.read(), silver)
    client_ids = spark.createDataFrame([(7,), (7,), (99,), (None,)], "client_id bigint")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(silver, "rewrite", Mock(side_effect=OSError("made-up crash")))
        erase_clients(client_ids, bronze, silver)
    for expected_counts in ([1], []):
        assert (
            values(erase_clients(client_ids, bronze, silver).windows, "nb_erased")
            == expected_counts
        )
        assert_results_equal(
            bronze.read(),
            make_bronze_df(
                spark, sale(**null_client), sale(None, **null_client), *other_sales
            ),
        )
        assert_results_equal(silver.read(), aggregate_silver(bronze.read()))
    all_files = [
        str(file)
        for layer in (bronze, silver)
        for file in Path(layer.path).rglob("part-*")
    ]
    assert "Secret" not in values(
        spark.read.schema("client_nom string").parquet(*all_files), "client_nom"
    )


def test_fill_attributes_is_idempotent(spark, awkward_dir):
    data = SalesDataset(spark, awkward_dir)
    filled = fill_attributes(data.bronze(), data.clients(), data.products())
    assert sum(values(filled, "nb_filled")) > 0
    assert (
        sum(
            values(
                fill_attributes(
                    filled.drop("nb_filled"), data.clients(), data.products()
                ),
                "nb_filled",
            )
        )
        == 0
    )


def test_reports_and_sql_view_read_snapshot_taken_at_refresh(spark, table):
    silver = table("silver")
    with pytest.raises(TableError, match="no table at"):
        refresh_dashboard(silver)
    rebuild_silver(make_bronze_df(spark, sale(montant=900.0)), silver)
    reports = refresh_dashboard(silver, at("12:00"))
    silver.append(silver.read())

    revenue_columns = {
        "top_revenue": "ca_total",
        "revenue_trend": "ca_horaire",
        "one_time_high_value": "max_vente",
    }
    assert [
        values(reports[name], column) for name, column in revenue_columns.items()
    ] == [[900.0]] * 3
    assert (
        values(reports["loyalty_rate"], "nb_fenetres")
        == values(reports["global_stats"], "nb_fenetres")
        == [1]
    )
    assert to_sorted_tuples(
        spark.sql("SELECT pays, SUM(total_depense) FROM ventes_silver GROUP BY pays")
    ) == [("Nord", 900.0)]
    assert values(refresh_dashboard(silver)["global_stats"], "ca_total") == [1800.0]


def test_bronze_as_of_view_filters_by_ingestion_time(spark, stored_bronze):
    expected_rows = [
        sale("23:00:00", date_ingestion=at("10:00")),
        sale(None, date_ingestion=at("11:00")),
    ]
    bronze = stored_bronze(
        *expected_rows, sale("09:00:00", date_ingestion=at("11:00:00.000001"))
    )
    register_bronze(bronze, as_of=at("11:00"))
    assert_results_equal(
        spark.table("ventes_bronze"), make_bronze_df(spark, *expected_rows)
    )
