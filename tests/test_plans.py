"""Tests for physical plans: pruning, predicate pushdown, shuffles and partial aggregation of hot keys."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from saleslake.operators import baskets, clients, quality, reports, revenue
from saleslake.operators.bronze import (
    bronze_as_of,
    build_bronze_rows,
    deduplicate_sales,
    timed_sales,
    unseen_sales,
)
from saleslake.operators.messages import denormalise_sales
from saleslake.operators.silver import aggregate_silver, compute_window_changes
from saleslake.plans.catalog import get_named_queries
from saleslake.sources.dataset import SalesDataset
from tests.builders import at, make_bronze_df, sale

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> SalesDataset:
    return SalesDataset(spark, awkward_dir)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_physical_operators(df: DataFrame) -> list[str]:
    """Return the physical operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            ",".join(re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df))),
        )
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_revenue", {"timestamp_event", "pays", "segment", "montant"}),
        ("revenue_trend", {"timestamp_event", "montant"}),
        (
            "loyalty_rate",
            {"timestamp_event", "client_id", "client_nom", "pays", "segment"},
        ),
        ("one_time_high_value", {"timestamp_event", "client_nom", "pays", "montant"}),
        ("topic_offset_gaps", {"msg_partition", "msg_offset", "msg_time"}),
    ],
)
def test_query_prunes_unused_columns(spark, awkward_dir, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, awkward_dir)) == columns


def test_time_filters_are_pushed_down_to_scan(spark, awkward_dir, table):
    assert "GreaterThanOrEqual(timestamp_event" in explain_plan(
        QUERIES["revenue_trend"](spark, awkward_dir)
    )
    bronze, silver = table("bronze"), table("silver")
    bronze.create_from(make_bronze_df(spark, sale()), "jour")
    silver.create_from(aggregate_silver(bronze.read()))
    assert "LessThanOrEqual(date_ingestion" in explain_plan(
        bronze_as_of(bronze.read(), at("10:00"))
    )
    assert "GreaterThanOrEqual(window_start" in explain_plan(
        reports.revenue_trend(silver.read())
    )
    assert re.search(
        r"PartitionFilters: .*jour",
        explain_plan(bronze.read().filter("jour = '2025-03-03'")),
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_replay_and_window_changes_scan_only_affected_days(
    spark, table, request, as_if_large
):
    if as_if_large:
        request.getfixturevalue("nothing_fits_a_broadcast")
    bronze = table("bronze")
    bronze.create_from(make_bronze_df(spark, sale(), sale("2025-01-01 10:00")), "jour")
    new_sales = unseen_sales(make_bronze_df(spark, sale()), bronze.read())
    assert re.search(
        r"PartitionFilters: .*jour\S* = 2025-03-03", explain_plan(new_sales)
    )
    assert "GreaterThanOrEqual(timestamp_event,2025-03-03" in explain_plan(
        compute_window_changes(bronze.read(), at("09:00"))
    )


def test_dashboard_refresh_scans_silver_twice_after_shared_aggregation(
    spark, awkward_dir
):
    assert (
        explain_plan(QUERIES["dashboard_refresh"](spark, awkward_dir)).count(
            "ReadSchema"
        )
        == 2
    )


def test_messages_are_parsed_once_without_python_udf_or_shuffle(data):
    sales = timed_sales(build_bronze_rows(data.topic().read()), "client_id")
    assert explain_plan(sales).count("from_json") == 1
    assert not [
        node
        for node in get_physical_operators(sales)
        if "Exchange" in node or "Python" in node
    ]


def test_silver_uses_partial_aggregation_and_single_shuffle(data):
    plan_nodes = [
        node
        for node in get_physical_operators(aggregate_silver(data.bronze()))
        if node in ("HashAggregate", "Exchange", "Sort")
    ]
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize("name", ["top_revenue", "one_time_high_value"])
def test_top_n_query_uses_single_shuffle_and_no_global_sort(spark, awkward_dir, name):
    plan_nodes = get_physical_operators(QUERIES[name](spark, awkward_dir))
    assert (
        plan_nodes.count("Exchange") == 1
        and "TakeOrderedAndProject" in plan_nodes
        and "Sort" not in plan_nodes
    )


def test_dimension_tables_are_broadcast_only_below_threshold(data, request):
    tables = data.entered_sales(), data.clients(), data.products()
    assert (
        get_physical_operators(denormalise_sales(*tables)).count("BroadcastHashJoin")
        == 2
    )
    request.getfixturevalue("nothing_fits_a_broadcast")
    assert (
        get_physical_operators(denormalise_sales(*tables)).count("SortMergeJoin") == 2
    )


@pytest.mark.parametrize(
    "operator",
    [
        deduplicate_sales,
        quality.sale_id_reuse,
        quality.column_profile,
        clients.purchase_frequency,
        clients.repeat_rate,
        clients.cohort_retention,
        revenue.revenue_cube,
        baskets.minute_baskets,
    ],
)
def test_sales_are_partially_aggregated_before_first_shuffle(data, operator):
    plan_nodes = get_physical_operators(operator(data.bronze()))
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")
