"""Compare sketch estimates with exact results on edge case data and on data large enough to saturate the sketches."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from saleslake.operators import sketches
from saleslake.plans.clients.queries import approx_active_clients, approx_heavy_clients
from saleslake.plans.revenue.queries import approx_amount_quantiles
from tests.compare import assert_results_equal, run_expected_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def crowd(spark) -> DataFrame:
    """Return 300,000 sales over three days: client 0 has a third, -1 exactly 1%, -2 0.49%, and the rest one each."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 IN (1, 2, 4) THEN -1 WHEN id < 2206 THEN -2 ELSE id END client_id",
        "timestamp_seconds(1740960000 + 86400 * (id DIV 100000)) timestamp_event",
        "exp(id % 1009 / 100) - 10 montant",
        "'Pro' segment",
        "'Jardin' categorie",
    )


def test_active_clients_are_exact_at_low_cardinality(spark, awkward_dir):
    assert_results_equal(
        approx_active_clients(spark, awkward_dir),
        run_expected_sql("exact_active_clients", awkward_dir),
    )


def test_active_clients_at_high_cardinality_are_within_tolerance_and_ignore_duplicates(
    crowd,
):
    sketches_df = sketches.build_daily_client_sketches(crowd)
    assert all(
        len(sketch) <= 8 * 2**sketches.CLIENT_SKETCH_LG_NOM_ENTRIES + 64
        for (sketch,) in to_sorted_tuples(sketches_df, "clients")
    )

    clients_by_day = defaultdict(set)
    for day, client_id in to_sorted_tuples(crowd, "timestamp_event", "client_id"):
        clients_by_day[day].add(client_id)
    daily_clients = list(clients_by_day.values())
    estimates = to_sorted_tuples(
        sketches.active_clients(sketches_df), "sale_date", "clients_1d", "clients_7d"
    )
    for day_index, (_, clients_1d, clients_7d) in enumerate(estimates):
        assert clients_1d == pytest.approx(len(daily_clients[day_index]), rel=0.03)
        assert clients_7d == pytest.approx(
            len(set().union(*daily_clients[: day_index + 1])), rel=0.03
        )

    with_duplicates_df = sketches.active_clients(
        sketches.build_daily_client_sketches(crowd.union(crowd).repartition(5))
    )
    assert (
        to_sorted_tuples(with_duplicates_df, "sale_date", "clients_1d", "clients_7d")
        == estimates
    )


def assert_close_quantiles(estimates_df: DataFrame, sales: list[tuple]) -> None:
    amounts_by_group = defaultdict(list)
    for *group_key, amount in sales:
        if amount is not None:
            amounts_by_group[tuple(group_key)].append(amount)
    rows = to_sorted_tuples(estimates_df)
    assert {row[:2] for row in rows} == set(amounts_by_group)
    for category, segment, count, high_value_count, *quantiles in rows:
        amounts = np.array(amounts_by_group[category, segment])
        assert (count, high_value_count) == (len(amounts), (amounts > 500).sum())
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (amounts < quantile).sum() <= (probability + 0.001) * count + 1
            assert (amounts <= quantile).sum() >= (probability - 0.001) * count - 1


def test_quantiles_on_edge_case_data(spark, awkward_dir):
    sales = to_sorted_tuples(
        run_expected_sql("timed_sales", awkward_dir), "categorie", "segment", "montant"
    )
    assert_close_quantiles(approx_amount_quantiles(spark, awkward_dir), sales)


def test_quantiles_on_large_dataset(crowd):
    assert_close_quantiles(
        sketches.estimate_amount_quantiles(crowd),
        to_sorted_tuples(crowd, "categorie", "segment", "montant"),
    )


def test_heavy_hitters_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_rows = to_sorted_tuples(run_expected_sql("weekly_client_sales", awkward_dir))
    assert to_sorted_tuples(approx_heavy_clients(spark, awkward_dir)) == [
        row for row in exact_rows if 100 * row[3] >= row[2]
    ]


def test_heavy_hitters_at_high_cardinality_include_client_exactly_at_threshold(crowd):
    assert to_sorted_tuples(
        sketches.find_heavy_hitter_clients(crowd),
        "client_id",
        "week_sales",
        "nb_achats_estimate",
    ) == [
        (-1, 300_000, pytest.approx(3000, abs=150)),
        (0, 300_000, pytest.approx(100_000, abs=150)),
    ]
