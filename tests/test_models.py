"""Tests for models: holdout accuracy, data leakage and robustness to edge-case rows."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.times import DAY, HOUR, utc_midnight
from saleslake.models import recommendations
from saleslake.models.forecast import forecast_hourly_revenue
from saleslake.models.outliers import score_sale_outliers
from saleslake.models.outlook import (
    repeat_purchase_probabilities,
    spend_forecast,
    get_latest_cutoff,
)
from saleslake.models.segments import cluster_clients, predict_segments
from saleslake.plans.catalog import get_named_queries
from saleslake.schemas import CLIENT_SCHEMA
from saleslake.sources.dataset import SalesDataset
from tests.builders import at, make_bronze_df, make_df, sale
from tests.compare import (
    to_arrow_table,
    assert_results_equal,
    to_tuples,
    run_expected_sql,
    to_sorted_tuples,
    values,
)

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> DataFrame:
    return SalesDataset(spark, awkward_dir).bronze()


def result(query_name: str, spark, data_dir: str) -> pd.DataFrame:
    return to_arrow_table(QUERIES[query_name](spark, data_dir)).to_pandas()


def before(sales: DataFrame, cutoff: date) -> DataFrame:
    return sales.where(F.col("timestamp_event") < utc_midnight(cutoff))


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_clusters_are_compact_and_assign_clients_to_nearest_centroid(spark, sample_dir):
    clients = result("client_behaviour_clusters", spark, sample_dir)
    features = np.log1p(
        clients[["recency_days", "nb_achats", "total_depense"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clients["cluster"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clients["cluster"]).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), clients["cluster"]].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_clusters_include_rfm_features_for_every_client(spark, awkward_dir):
    clients = to_arrow_table(QUERIES["client_behaviour_clusters"](spark, awkward_dir))
    assert_results_equal(
        clients.drop_columns("cluster"),
        run_expected_sql("recency_frequency_spend", awkward_dir),
    )


@pytest.mark.parametrize("amounts", [[None], [0.1] * 7, [5.0, 5.0, 900.0]])
def test_identical_clients_share_cluster_with_fewer_distinct_points_than_clusters(
    spark, amounts
):
    sales = make_bronze_df(
        spark,
        *(
            sale(client_id=client, montant=amount)
            for client, amount in enumerate(amounts)
        ),
    )
    assignments = set(
        to_sorted_tuples(
            cluster_clients(sales, date(2025, 3, 3)), "total_depense", "cluster"
        )
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(amounts))
    )


def test_segment_model_beats_majority_class_baseline_on_test_split(spark, sample_dir):
    clients = result("client_segment_model", spark, sample_dir)
    holdout = clients[clients["split"] == "test"]
    assert 0.15 <= len(holdout) / clients["segment"].count() <= 0.25
    assert clients["segment"].isna().equals(clients["split"] == "unlabelled")
    accuracy = (holdout["segment"] == holdout["segment_predicted"]).mean()
    assert accuracy >= holdout["segment"].value_counts(normalize=True).max() + 0.1


def test_segment_model_has_no_label_leakage_from_test_split_or_sales(
    spark, awkward_dir, awkward
):
    directory = SalesDataset(spark, awkward_dir).clients()
    expected = to_arrow_table(predict_segments(awkward, directory))
    holdout_ids = [
        client
        for client, split in to_sorted_tuples(expected, "client_id", "split")
        if split == "test"
    ]
    masked_segment = F.when(F.col("id").isin(holdout_ids), "Secret").otherwise(
        F.col("segment")
    )
    actual = predict_segments(
        awkward.drop("segment"), directory.withColumn("segment", masked_segment)
    )
    compared_columns = ["client_id", "nb_achats", "split", "segment_predicted"]
    assert holdout_ids and to_sorted_tuples(
        actual, *compared_columns
    ) == to_sorted_tuples(expected, *compared_columns)
    sale_counts = Counter(values(awkward, "client_id"))
    matched_ids = [
        client for client in values(directory, "id") if client in sale_counts
    ]
    assert to_sorted_tuples(expected, "client_id", "nb_achats") == [
        (client, sale_counts[client]) for client in matched_ids
    ]


@pytest.mark.parametrize("segment", [None, "Pro"])
def test_segment_model_handles_no_labels_or_single_class(spark, segment):
    directory = make_df(
        spark,
        CLIENT_SCHEMA,
        [{"id": client, "nom": "Ana", "segment": segment} for client in range(10)],
    )
    sales = make_bronze_df(
        spark, *(sale(None, client_id=client, montant=None) for client in range(10))
    )
    assert (
        values(predict_segments(sales, directory), "segment_predicted")
        == [segment] * 10
    )


def test_repeat_probabilities_meet_auc_and_brier_score_thresholds(spark, sample_dir):
    clients = result("repeat_purchase_model", spark, sample_dir)
    labels = clients["bought_again"]
    probability = clients["probability"]
    assert (
        compute_roc_auc(labels, probability)
        >= compute_roc_auc(labels, clients["last_sale"]) - 0.02
    )
    assert ((probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)


def test_spend_forecast_beats_mean_baseline_and_approximates_total(spark, sample_dir):
    clients = result("client_spend_forecast", spark, sample_dir)
    actual = clients["spend_actual"]
    predicted = clients["spend_predicted"]
    assert (predicted - actual).abs().mean() <= 0.75 * (
        actual - actual.mean()
    ).abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize(
    ("model", "prediction", "ceiling"),
    [
        (repeat_purchase_probabilities, "probability", 1),
        (spend_forecast, "spend_predicted", 1e9),
    ],
)
def test_client_predictions_use_only_sales_before_cutoff(
    awkward, awkward_dir, model, prediction, ceiling
):
    cutoff = get_latest_cutoff(awkward)
    clients = to_arrow_table(model(awkward, cutoff))
    actuals = clients.drop_columns(prediction)
    assert_results_equal(
        actuals,
        run_expected_sql("client_outcomes", awkward_dir).select(actuals.column_names),
    )
    assert all(0 <= predicted <= ceiling for predicted in values(clients, prediction))
    history_only_rows = to_sorted_tuples(
        model(before(awkward, cutoff), cutoff), "client_id", prediction
    )
    assert history_only_rows == [
        pytest.approx(row, rel=1e-6)
        for row in to_sorted_tuples(clients, "client_id", prediction)
    ]


def test_outlier_reactivation_does_not_inflate_dormant_client_forecasts(spark):
    cutoff = date(2025, 3, 3)
    days = [utc_midnight(cutoff - days_ago * DAY) for days_ago in range(1, 43)]
    active_sales = [
        sale(day, client_id=client) for client in range(100, 150) for day in days
    ]
    reactivated_sales = [
        sale("2000-01-01 00:00", client_id=9),
        sale("2025-02-20 10:00", client_id=9, montant=1e5),
    ]
    dormant_sales = [
        sale("2025-01-25 10:00", client_id=client) for client in range(10, 30)
    ]
    forecast = spend_forecast(
        make_bronze_df(spark, *active_sales, *reactivated_sales, *dormant_sales), cutoff
    )
    predicted = dict(to_sorted_tuples(forecast, "client_id", "spend_predicted"))
    assert predicted[100] == pytest.approx(1400, rel=0.01) and 0 < predicted[10] < 50


@pytest.mark.parametrize("returning", [0, 100])
def test_dormant_client_forecast_equals_historical_dormant_mean(spark, returning):
    initial_sales = [
        sale("2024-11-01 10:00", client_id=client) for client in range(200)
    ]
    reactivated_sales = [
        sale("2025-02-20 10:00", client_id=client, montant=80.0)
        for client in range(returning)
    ]
    sales = make_bronze_df(
        spark,
        *initial_sales,
        *reactivated_sales,
        sale("2024-11-15 10:00", client_id=999),
    )
    predicted = dict(
        to_sorted_tuples(
            spend_forecast(sales, date(2025, 3, 3)), "client_id", "spend_predicted"
        )
    )
    assert predicted[999] == pytest.approx(80 * returning / 200)


def test_hourly_forecast_uses_prior_year_sales(spark):
    start = at("00:00")
    hourly = forecast_hourly_revenue(
        make_bronze_df(spark, sale(start - 364 * DAY + 9 * HOUR, montant=70.0)),
        start.date(),
    )
    assert to_sorted_tuples(
        hourly.where("ca_forecast > 0"), "heure", "ca_forecast"
    ) == [(start + 9 * HOUR, 70.0)]


def test_hourly_forecast_beats_previous_week_baseline(spark, sample_dir):
    hourly = result("hourly_revenue_forecast", spark, sample_dir)
    mae = (
        hourly[["ca_forecast", "ca_week_before"]]
        .sub(hourly["ca_horaire"], axis=0)
        .abs()
        .mean()
    )
    assert mae["ca_forecast"] <= 0.9 * mae["ca_week_before"]


def test_hourly_forecast_includes_actual_revenue(spark, awkward_dir):
    hourly = to_arrow_table(QUERIES["hourly_revenue_forecast"](spark, awkward_dir))
    assert_results_equal(
        hourly.drop_columns("ca_forecast"),
        run_expected_sql("last_week_hourly_revenue", awkward_dir),
    )
    assert all(0 <= forecast < 1e9 for forecast in values(hourly, "ca_forecast"))


def test_hourly_forecast_learns_seasonality_despite_outliers_and_without_leakage(spark):
    def seasonal_revenue(hour: int) -> float:
        return (1 + hour // 24 % 7) * (10.0 + hour % 24)

    start = at("00:00")
    history = [
        sale(start + hour * HOUR, montant=seasonal_revenue(hour))
        for hour in range(-5 * 168, 0)
    ]
    edge_cases = [
        sale(start - 3 * DAY, montant=1e6),
        sale("2000-01-01 00:00"),
        sale(None),
        sale(start, montant=1e6),
    ]
    hourly = to_sorted_tuples(
        forecast_hourly_revenue(
            make_bronze_df(spark, *history, *edge_cases), start.date()
        ),
        "heure",
        "ca_forecast",
    )
    assert [forecast for _, forecast in hourly] == pytest.approx(
        [seasonal_revenue(hour) for hour in range(168)], rel=0.05
    )


def get_products_by_client(sales: DataFrame) -> dict[int, set[int]]:
    products_by_client = defaultdict(set)
    for client, product in to_sorted_tuples(
        sales.dropna(subset=["client_id", "produit_id"]), "client_id", "produit_id"
    ):
        products_by_client[client].add(product)
    return products_by_client


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    sales = SalesDataset(spark, sample_dir).bronze()
    cutoff = get_latest_cutoff(sales)
    products_by_client = get_products_by_client(before(sales, cutoff))
    holdout = get_products_by_client(
        sales.where(
            F.col("timestamp_event").between(
                utc_midnight(cutoff), utc_midnight(cutoff + 14 * DAY)
            )
        )
    )
    buyer_counts = Counter(
        product for products in products_by_client.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = (
        result("product_recommendations", spark, sample_dir)
        .groupby("client_id")["produit_id"]
        .agg(set)
    )

    hits = sum(
        bool(products & holdout[client]) for client, products in recommended.items()
    )
    baseline_hits = sum(
        bool({*[p for p in best_sellers if p not in purchased][:10]} & holdout[c])
        for c, purchased in products_by_client.items()
    )
    assert hits >= 1.1 * baseline_hits


def test_recommendations_rank_unpurchased_products_from_history_for_any_join_strategy(
    awkward, configure, request
):
    cutoff = get_latest_cutoff(awkward)
    products_by_client = get_products_by_client(before(awkward, cutoff))
    catalogue = set().union(*products_by_client.values())
    rows = to_sorted_tuples(recommendations.recommend_products(awkward, cutoff))
    for client, purchased in products_by_client.items():
        ranks, products, scores = (
            [row[column] for row in rows if row[0] == client] for column in (1, 2, 3)
        )
        assert ranks == list(range(1, min(10, len(catalogue - purchased)) + 1))
        assert (
            len(set(products)) == len(products)
            and set(products) <= catalogue - purchased
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()

    request.getfixturevalue("nothing_fits_a_broadcast")
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    history_only_rows = to_sorted_tuples(
        recommendations.recommend_products(before(awkward, cutoff), cutoff)
    )
    assert history_only_rows == [pytest.approx(row, abs=1e-6) for row in rows]


@pytest.mark.parametrize("count", [1, 10])
def test_recommendations_match_brute_force_top_k(spark, sample_dir, count):
    sales = SalesDataset(spark, sample_dir).bronze()
    cutoff = get_latest_cutoff(sales)
    products_by_client = get_products_by_client(before(sales, cutoff))
    purchases = (
        before(sales, cutoff).select("client_id", "produit_id").dropna().distinct()
    )
    model = (
        recommendations._fit_latent_factors(purchases)
        .toPandas()
        .set_index("produit_id")
        .sort_index()
    )
    factors = model[recommendations.FACTOR_COLUMNS].to_numpy()
    weights = model[["weight"]].to_numpy()
    assert len(model) > 100 * count

    expected = []
    for client, purchased in sorted(products_by_client.items()):
        is_purchased = model.index.isin(purchased)
        scores = (
            (factors / weights) @ (factors * weights)[is_purchased].mean(axis=0)
        ).round(recommendations.DECIMALS)
        top_products = model.index[~is_purchased][
            np.argsort(-scores[~is_purchased], kind="stable")[:count]
        ]
        expected += [
            (client, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    recommended = recommendations.recommend_products(sales, cutoff, count)
    assert (
        to_sorted_tuples(recommended, "client_id", "row_no", "produit_id") == expected
    )


def test_recommendations_do_not_sort_or_shuffle_scores_when_catalogue_fits_one_block(
    awkward, monkeypatch, capsys
):
    original_write = type(awkward).write.fget
    monkeypatch.setattr(
        type(awkward),
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )
    assert not recommendations.recommend_products(
        awkward, get_latest_cutoff(awkward)
    ).isEmpty()
    operator_inputs = re.findall(
        r"\) (?:Exchange|Sort|HashAggregate)\nInput \[\d+\]: (.*)",
        capsys.readouterr().out,
    )
    assert operator_inputs and not [
        columns for columns in operator_inputs if "score#" in columns
    ]


@pytest.mark.parametrize("count", [0, 3, 25])
def test_recommendations_are_independent_of_block_sizes(spark, monkeypatch, count):
    rng = np.random.default_rng(1)
    purchases = [
        (client, int(product))
        for client in range(80)
        for product in rng.zipf(1.3, 6) % 60 - 10
    ]
    # Add clients with no co-purchase signal, and one client who bought everything except their products.
    purchases += [(i, i) for i in range(100, 110)] + [
        (-1, product) for product in range(-10, 50)
    ]
    sales = make_bronze_df(
        spark,
        *(sale(client_id=client, produit_id=product) for client, product in purchases),
    )
    expected = to_sorted_tuples(
        recommendations.recommend_products(sales, date(2025, 3, 4), count)
    )
    assert len(expected) == 90 * count + min(count, 10)
    for name, size in {
        "PRODUCTS_PER_SHELF": 16,
        "CLIENTS_PER_TILE": 3,
        "SCORED_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(recommendations, name, size)
    recommended = to_sorted_tuples(
        recommendations.recommend_products(sales, date(2025, 3, 4), count)
    )
    assert recommended == [pytest.approx(row, abs=1e-9) for row in expected]


def test_clients_without_co_purchase_signal_get_lowest_product_ids_in_large_catalogue(
    spark,
):
    # Each client buys one product, so there are no co-purchases to learn from. Best sellers have the highest IDs.
    product_by_client = dict(enumerate([*range(400), *range(380, 400)]))
    sales = make_bronze_df(
        spark,
        *(
            sale(client_id=client, produit_id=product)
            for client, product in product_by_client.items()
        ),
    )
    recommended = to_sorted_tuples(
        recommendations.recommend_products(sales, date(2025, 3, 4)),
        "client_id",
        "row_no",
        "produit_id",
    )
    assert recommended == [
        (c, rank + 1, rank + (rank >= product))
        for c, product in product_by_client.items()
        for rank in range(10)
    ]


def test_recommends_remaining_products_when_client_bought_most_of_large_catalogue(
    spark,
):
    purchases = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS produit_id", "bigint(id < 4) AS client_id"
    )
    sales = purchases.withColumn(
        "timestamp_event", F.lit(utc_midnight(date(2025, 3, 3)))
    )
    recommended = recommendations.recommend_products(sales, date(2025, 3, 4))
    assert values(recommended.where("client_id = 0"), "produit_id") == [0, 1, 2, 3]


def test_recommendations_break_ties_by_lowest_product_id(spark, configure):
    # Use enough range partitions that every long ranking crosses a partition boundary.
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sales = make_bronze_df(spark, *(sale(client_id=i, produit_id=i) for i in range(40)))
    recommended = to_sorted_tuples(
        recommendations.recommend_products(sales, date(2025, 3, 4)),
        "client_id",
        "row_no",
        "produit_id",
    )
    assert recommended == [
        (client, rank + 1, rank + (rank >= client))
        for client in range(40)
        for rank in range(10)
    ]


def test_recommends_products_bought_by_similar_clients(spark):
    gardening, cooking = range(6), range(10, 16)
    sales = [
        sale(client_id=client, produit_id=product)
        for client in range(48)
        for product in (cooking if client >= 24 else gardening)
        if product % 10 != client % 6
    ]
    recommended = recommendations.recommend_products(
        make_bronze_df(spark, *sales), date(2025, 3, 4), count=1
    )
    assert to_sorted_tuples(recommended, "client_id", "produit_id") == [
        (c, c % 6 + (10 if c >= 24 else 0)) for c in range(48)
    ]


def test_outlier_scores_are_relative_to_product_or_client(spark):
    cheap_sales = [
        sale(client_id=1, produit_id=1, montant=20.0 + n % 5) for n in range(200)
    ]
    expensive_sales = [
        sale(client_id=2, produit_id=2, montant=4 * (900.0 + n), quantite=4)
        for n in range(200)
    ]
    outliers = [
        sale(vente_id=101, client_id=2, produit_id=2, montant=360.0, quantite=4),
        sale(vente_id=102, client_id=1, produit_id=1, montant=40 * 22.0, quantite=40),
    ]
    scored = score_sale_outliers(
        make_bronze_df(spark, *cheap_sales, *expensive_sales, *outliers)
    ).orderBy(F.desc("score"))
    first, second, third = to_tuples(scored.limit(3), "vente_id", "reason", "score")
    assert {first[:2], second[:2]} == {(101, "price"), (102, "quantity")}
    assert second[2] > 5 > 2 > third[2]


def test_every_sale_with_amount_or_quantity_gets_finite_outlier_score(
    spark, awkward_dir, awkward
):
    scores = values(QUERIES["unusual_sale_scores"](spark, awkward_dir), "score")
    assert (
        len(scores)
        == awkward.where("montant IS NOT NULL OR quantite IS NOT NULL").count()
    )
    assert np.isfinite(scores).all() and min(scores) >= 0
