"""Edge case tests for the Silver aggregation and the five reports."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from saleslake.functions.times import DAY, HOUR, SECOND
from saleslake.operators import reports
from saleslake.operators.clients import classify_clients_abc
from saleslake.operators.silver import aggregate_silver, to_single_sale_windows
from tests.builders import at, make_bronze_df, sale
from tests.compare import assert_results_equal, to_tuples, to_sorted_tuples, values


@pytest.fixture
def silver_of(spark):
    def make_silver_df(*sales: dict) -> DataFrame:
        return aggregate_silver(make_bronze_df(spark, *sales))

    return make_silver_df


def test_sale_with_null_amount_is_counted_but_excluded_from_average(silver_of):
    silver_df = silver_of(
        sale(montant=None, quantite=None),
        sale("10:00:59.999999", montant=4.0),
        sale("10:01:00"),
    )
    columns = [
        "window_start",
        "total_quantite",
        "total_depense",
        "nb_achats",
        "panier_moyen",
        "est_client_fidele",
    ]
    assert to_sorted_tuples(silver_df, *columns) == [
        (at("10:00"), 1, 4.0, 2, 4.0, True),
        (at("10:01"), 1, 100.0, 1, 100.0, False),
    ]


def test_top_revenue_breaks_ties_by_code_point_with_nulls_last(silver_of):
    tied_sales = [
        sale(pays=country) for country in (None, "a", "\U0001f600", "～", "B")
    ]
    silver_df = silver_of(
        *tied_sales, sale(pays="Debt", montant=-1.0), sale(pays="Blank", montant=None)
    )
    assert to_tuples(reports.top_revenue(silver_df), "row_no", "pays") == list(
        enumerate(["B", "a", "～", "\U0001f600", None, "Debt", "Blank"], start=1)
    )
    assert values(reports.top_revenue(silver_df, 2), "pays") == ["B", "a"]


def test_revenue_trend_filters_on_window_start_with_no_upper_bound(silver_of):
    silver_df = silver_of(
        sale("2025-03-02 10:00:45"),
        sale("2025-03-02 10:01:00"),
        sale("2025-03-05 00:00:00"),
    )
    assert len(to_tuples(reports.revenue_trend(silver_df, at("10:00:00")))) == 3
    assert to_tuples(
        reports.revenue_trend(silver_df, at("10:00:30")), "window_start"
    ) == [
        (at("2025-03-02 10:01"),),
        (at("2025-03-05 00:00"),),
    ]


def test_revenue_trend_defaults_to_current_time(silver_of):
    now = datetime.now(UTC)
    silver_df = silver_of(sale(now - DAY - HOUR), sale(now - HOUR, montant=7.0))
    assert values(reports.revenue_trend(silver_df), "ca_horaire") == [7.0]


def test_loyalty_rate_is_percentage_of_windows_rounded_half_up(silver_of):
    sales_in_32_windows = [
        sale(at("00:00") + 60 * minute * SECOND) for minute in [0, *range(32)]
    ]
    silver_df = silver_of(
        *sales_in_32_windows, sale(segment=None), sale(segment="Loisir")
    )
    assert to_tuples(reports.loyalty_rate(silver_df)) == [
        ("Pro", 32, 1, 3.13),
        ("Loisir", 1, 0, 0.0),
        (None, 1, 0, 0.0),
    ]


def test_one_time_high_value_groups_by_name_and_country_with_exclusive_threshold(
    silver_of,
):
    silver_df = silver_of(
        sale(client_nom="Exactly", montant=500.0),
        sale(client_nom="Namesakes", client_id=1, montant=900.0),
        sale(client_nom="Namesakes", client_id=2, montant=None),
        sale(client_nom="Namesakes", pays="Sud", montant=500.01),
        sale(client_nom=None, montant=700.0),
    )
    assert to_tuples(reports.one_time_high_value(silver_df)) == [
        (1, None, "Nord", 700.0, 1),
        (2, "Namesakes", "Sud", 500.01, 1),
    ]


def test_average_basket_is_unweighted_mean_of_window_averages(silver_of):
    same_window_sales = [sale(montant=10.0)] * 3
    silver_df = silver_of(
        *same_window_sales,
        sale("11:00:00", montant=100.01),
        sale("12:00:00", montant=None)
    )
    assert to_sorted_tuples(reports.global_stats(silver_df)) == [(3, 5, 130.01, 55.01)]
    assert to_sorted_tuples(reports.global_stats(silver_of())) == [
        (0, None, None, None)
    ]


_SALE_STRATEGY = st.builds(
    sale,
    st.none()
    | st.integers(0, 2 * 3600).map(lambda seconds: at("09:00") + seconds * SECOND),
    client_nom=st.sampled_from(["Ana", "Bo", "Cy", None]),
    pays=st.sampled_from(["Nord", "Sud", None]),
    montant=st.none() | st.integers(-100, 1000).map(float),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_SALE_STRATEGY, min_size=5, max_size=40))
def test_reports_do_not_drop_or_double_count_sales(spark, sales):
    bronze_df = make_bronze_df(spark, *sales)
    silver_df = aggregate_silver(bronze_df)
    timestamped_sales = [row for row in sales if row["timestamp_event"]]
    for trend_report in (reports.revenue_trend, reports.revenue_trend_hourly):
        periods = to_sorted_tuples(
            trend_report(silver_df, at("12:00")), "ventes_horaire", "ca_horaire"
        )
        assert sum(count for count, _ in periods) == len(timestamped_sales)
        assert sum(revenue or 0 for _, revenue in periods) == sum(
            row["montant"] or 0 for row in timestamped_sales
        )
    for additive_report in (reports.top_revenue, reports.one_time_high_value):
        assert_results_equal(
            additive_report(to_single_sale_windows(bronze_df)),
            additive_report(silver_df),
        )


@pytest.mark.parametrize(
    ("last_amount", "last_class"), [(1e13, "B"), (1e13 + 0.01, "A")]
)
def test_revenue_classes_keep_cent_precision_for_large_totals(
    spark, last_amount, last_class
):
    amounts = [2e13, 2e13, last_amount]
    sales_df = make_bronze_df(
        spark,
        *(
            sale(client_id=client_id, montant=amount)
            for client_id, amount in enumerate(amounts)
        )
    )
    assert to_sorted_tuples(
        classify_clients_abc(sales_df), "client_id", "revenue_class"
    ) == [(0, "A"), (1, "A"), (2, last_class)]
