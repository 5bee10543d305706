"""Test graph and market basket algorithms against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from saleslake.operators import baskets, components, itemsets
from saleslake.operators.components import connected_components
from saleslake.operators.graphs import journey_rank
from saleslake.sources.dataset import SalesDataset
from tests.builders import make_bronze_df, sale
from tests.compare import run_expected_sql, to_sorted_tuples


@pytest.mark.parametrize("links_for_one_task", [0, 20, 10**6])
def test_connected_components_of_long_chain_large_star_and_self_loop(
    spark, monkeypatch, links_for_one_task
):
    monkeypatch.setattr(components, "LINKS_FOR_ONE_TASK", links_for_one_task)
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 603)
    chain = nodes[:300]
    star = nodes[300:600]
    pair = nodes[600:602]
    singleton = nodes[602:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        *pairwise(pair * 2),
        *pairwise(singleton * 2),
    ]
    groups = defaultdict(set)
    for node, label in to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        groups[label].add(node)
    assert sorted(groups.values(), key=min) == sorted(
        map(set, (chain, star, pair, singleton)), key=min
    )


def solve_journey_rank(purchases: list[tuple]) -> list[tuple]:
    """Compute weights and scores from (client, time, product) triples by solving the PageRank linear system."""
    events = sorted({purchase for purchase in purchases if None not in purchase})
    products = sorted({product for _, _, product in events})
    weights = np.zeros((len(products), len(products)))
    for (client, _, source), (next_client, _, target) in pairwise(events):
        if client == next_client and source != target:
            weights[products.index(source), products.index(target)] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    uniform_prob = 1 / len(products)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), uniform_prob
    )
    scores = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_matrix.T,
        np.full(len(products), 0.15 * uniform_prob),
    )
    return [
        (*row[:3], pytest.approx(row[3], abs=1e-8))
        for row in zip(products, weights.sum(0), out_weights[:, 0], scores)
    ]


@pytest.mark.parametrize("as_if_large", [False, True])
def test_journey_rank_on_edge_case_data(spark, awkward_dir, request, as_if_large):
    if as_if_large:
        request.getfixturevalue("nothing_fits_a_broadcast")
        request.getfixturevalue("many_clients_are_busy")
    purchases = to_sorted_tuples(
        run_expected_sql("stored_rows", awkward_dir),
        "client_id",
        "timestamp_event",
        "produit_id",
    )
    assert to_sorted_tuples(
        journey_rank(SalesDataset(spark, awkward_dir).bronze())
    ) == solve_journey_rank(purchases)


def test_journey_rank_with_dangling_node_closed_cycle_and_isolated_node(spark):
    journeys = {1: [1, 2, 2, 3], 2: [1, 4, 5, 4, 5], 3: [6]}
    sales = [
        sale(f"2025-03-{day:02} 10:00", client_id=client, produit_id=product)
        for client, products in journeys.items()
        for day, product in enumerate(products, start=1)
    ]
    purchases = [
        (row["client_id"], row["timestamp_event"], row["produit_id"]) for row in sales
    ]
    assert to_sorted_tuples(
        journey_rank(make_bronze_df(spark, *sales))
    ) == solve_journey_rank(purchases)


def make_basket_sales(basket_items: list[list[int]]) -> list[dict]:
    """Build sales with one client per basket, duplicating the first product of each basket."""
    return [
        sale(client_id=client, produit_id=product)
        for client, products in enumerate(basket_items)
        for product in [products[0], *products]
    ]


def test_pair_counts_are_exact_for_large_and_small_baskets(spark, monkeypatch):
    # Use small tiles so that even this small dataset spans several tiles and bands.
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TILE", 20)
    monkeypatch.setattr(baskets, "BASKETS_PER_TILE", 4)
    rng = random.Random(4)
    catalogue = [-3, *range(68), 2**60 + 1]
    basket_items = [
        rng.sample(catalogue, size) for size in [1, 2, 5, 16, 17, 17, 30, 45, 70] * 2
    ]
    basket_items += basket_items[-3:]
    expected = Counter(
        pair for products in basket_items for pair in combinations(sorted(products), 2)
    )
    actual = to_sorted_tuples(
        baskets.pair_affinity(
            make_bronze_df(spark, *make_basket_sales(basket_items)), 6
        ),
        "produit_a",
        "produit_b",
        "nb_both",
    )
    assert actual == sorted(
        (*pair, count) for pair, count in expected.items() if count >= 6
    )


def test_frequent_itemsets_require_absolute_and_relative_min_support(spark):
    basket_items = [[9, 10, 2, 30]] * 4 + [[2, 7]] * 3 + [[5]] * 33
    sales_df = make_bronze_df(spark, *make_basket_sales(basket_items))
    subsets = [
        subset for size in (2, 3, 4) for subset in combinations([2, 9, 10, 30], size)
    ]
    expected = sorted(
        (",".join(map(str, subset)), len(subset), 4, 0.1) for subset in subsets
    )
    assert to_sorted_tuples(itemsets.frequent_itemsets(sales_df, one_in=10)) == expected
    assert to_sorted_tuples(itemsets.frequent_itemsets(sales_df)) == sorted(
        [*expected, ("2,7", 2, 3, 0.075)]
    )


def test_frequent_itemsets_are_exact_across_bands_and_tiles(spark, monkeypatch):
    # Use small bands and tiles so that even these few baskets and candidates span several tasks.
    monkeypatch.setattr(itemsets, "PRODUCTS_PER_BAND", 400)
    monkeypatch.setattr(itemsets, "SETS_PER_TILE", 100)
    rng = random.Random(8)
    catalogue = [-3, *range(10), 2**60 + 1]
    basket_items = [
        sorted(rng.sample(catalogue, rng.choice([1, 2, 3, 5, 7]))) for _ in range(300)
    ]
    basket_items.append([*catalogue[:9], *range(100, 108)])
    support_counts = Counter(
        subset
        for products in basket_items
        for size in range(2, 8)
        for subset in combinations(products, size)
    )
    expected = sorted(
        (",".join(map(str, subset)), count)
        for subset, count in support_counts.items()
        if count >= 5
    )
    result_df = itemsets.frequent_itemsets(
        make_bronze_df(spark, *make_basket_sales(basket_items)), min_baskets=5
    )
    assert to_sorted_tuples(result_df, "produit_ids", "nb_baskets") == expected
    assert max(ids.count(",") + 1 for ids, _ in expected) >= 5


def test_frequent_pairs_without_cooccurrence_produce_no_triple(spark):
    sales_df = make_bronze_df(spark, *make_basket_sales([[1, 2], [1, 3], [2, 3]] * 3))
    assert to_sorted_tuples(itemsets.frequent_itemsets(sales_df), "produit_ids") == [
        ("1,2",),
        ("1,3",),
        ("2,3",),
    ]
