"""Test top-k search and embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_match_bucket,
    l2_normalize,
)
from saleslake.llm.embedding_duplicates import find_embedding_duplicates
from saleslake.llm.queries import embedding_duplicates, nearest_embeddings
from saleslake.llm.top_k import (
    CHECKPOINT_UNREAD_FRACTIONS,
    SortedLists,
    top_inner_products,
)
from tests.compare import assert_results_equal, to_sorted_tuples
from tests.llm.corpus import (
    make_partitioned_df,
    run_expected_sql,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
VECTORS_SCHEMA = "vec_id long, vector array<long>"
INVALID_EMBEDDINGS = [
    None,
    [None] * 64,
    [math.nan] + [1.0] * 63,
    [1.0] * 63 + [-math.inf],
]


def make_vectors_with_similarity(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write random vectors, neighbours above and below cosine 0.95, a dense cluster, a chain, duplicates and invalid rows."""
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalize(rng.standard_normal((400, 64)))
    cluster = make_vectors_with_similarity(
        np.repeat(unit_vectors[:1], 300, axis=0), 0.99, rng
    )
    chain = [
        np.cos(angle) * np.eye(64)[0] + np.sin(angle) * np.eye(64)[1]
        for angle in np.arange(12) / 4
    ]
    above_threshold = make_vectors_with_similarity(unit_vectors[1:60], 0.96, rng)
    below_threshold = make_vectors_with_similarity(unit_vectors[60:120], 0.949, rng)
    vectors = np.vstack(
        [
            unit_vectors,
            1000 * above_threshold,
            below_threshold,
            cluster,
            chain,
            *[unit_vectors[:3]] * 4,
            np.zeros((3, 64)),
        ]
    )
    rows = enumerate([*rng.permutation(vectors).tolist(), *INVALID_EMBEDDINGS * 13])
    data_dir = tmp_path_factory.mktemp("planted")
    make_partitioned_df(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("query", [nearest_embeddings, embedding_duplicates])
@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
def test_queries_match_reference_sql(spark, request, query, folder):
    folder = request.getfixturevalue(folder)
    assert_results_equal(
        query(spark, folder), run_expected_sql(query.__name__, "embeddings", folder)
    )


@pytest.mark.parametrize(("largest", "block_size"), [(1, 7), (50, 40), (10**9, 1000)])
def test_top_k_is_exact_with_ties_shards_and_large_scores(spark, largest, block_size):
    rows = list(
        enumerate(
            np.random.default_rng(largest)
            .integers(-largest, largest + 1, (150, 4))
            .tolist()
        )
    )
    expected = []
    for query_id, query in rows[::5]:
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:4], 1)
        ]
    queries_df = make_partitioned_df(spark, VECTORS_SCHEMA, rows[::5])
    candidates_df = make_partitioned_df(spark, VECTORS_SCHEMA, rows)
    assert (
        to_sorted_tuples(top_inner_products(queries_df, candidates_df, 4, block_size))
        == expected
    )


def test_scan_stops_early_when_other_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-9, 10, (1000, 16)).astype(float)
    vectors[[5, 77]] += 50
    vectors[5, 0] = 1
    _, rows, scores, checkpoints_read = SortedLists(vectors).best(
        np.ones((1, 16)), np.ones((1, 1000), bool), 2
    )
    assert (rows.tolist(), scores.tolist()) == (
        [5, 77],
        vectors[[5, 77]].sum(axis=1).tolist(),
    )
    assert checkpoints_read == 1 < len(CHECKPOINT_UNREAD_FRACTIONS)


def test_top_k_handles_edge_case_rows(spark):
    edge_cases = [
        (None, [9, 9]),
        (1, None),
        (2, [9, None]),
        (3, []),
        (4, [2]),
        (4, [2]),
        (5, [2**62, 2**62]),
        (6, [1, 1]),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(spark, VECTORS_SCHEMA, edge_cases), "score", "node", "rank"
    )
    result_df = top_inner_products(
        make_partitioned_df(
            spark, VECTORS_SCHEMA, [edge_cases[-1], edge_cases[-1], *edge_cases[:3]]
        ),
        df,
        k=9,
    )
    assert to_sorted_tuples(result_df) == [
        (6, 1, 5, 2**63 - 1),
        (6, 2, 4, 2),
        (6, 3, 4, 2),
        (6, 4, 3, 0),
    ]
    assert (
        top_inner_products(df, df.limit(0)).isEmpty()
        and top_inner_products(df.limit(0), df).isEmpty()
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


@pytest.mark.parametrize(
    ("vectors", "dimensions"), [(1000, 3), (10**5, 64), (10**9, 100)]
)
def test_lsh_maintains_recall_at_threshold_with_few_false_positives_across_sizes(
    vectors, dimensions
):
    lsh = CrossPolytopeHash.sized_for(vectors, dimensions, 0.95, 0.99, 6, 0)
    rng = np.random.default_rng(5)
    unit_vectors = l2_normalize(rng.standard_normal((1000, dimensions)))
    padding = ((0, 0), (0, lsh.width - dimensions))
    buckets, neighbour_buckets = (
        lsh.buckets(np.pad(batch, padding))
        for batch in (
            unit_vectors,
            make_vectors_with_similarity(unit_vectors, 0.95, rng),
        )
    )
    assert (
        probes_match_bucket(buckets, neighbour_buckets)
        | probes_match_bucket(neighbour_buckets, buckets)
    ).any(axis=1).mean() >= 0.975
    assert dimensions == 3 or probes_match_bucket(buckets[1:], buckets[:-1]).sum() <= 2


def test_edges_are_counted_once_regardless_of_bucket_tiling(spark, planted_dir):
    groups_df = find_embedding_duplicates(
        spark.read.parquet(f"{planted_dir}/embeddings.parquet"), block_size=40, seed=9
    )
    assert_results_equal(
        groups_df, run_expected_sql("embedding_duplicates", "embeddings", planted_dir)
    )


def test_finds_all_edges_across_overlapping_clusters_and_border_points(spark, tmp_path):
    rng = np.random.default_rng(8)
    centre = l2_normalize(rng.standard_normal((1, 64)))
    centres = np.vstack(
        [
            centre,
            make_vectors_with_similarity(centre, 0.96, rng),
            make_vectors_with_similarity(centre, 0.9, rng),
        ]
    )
    vectors = np.vstack(
        [
            make_vectors_with_similarity(centres, cosine, rng)
            for cosine in 1 - rng.exponential(0.015, 250)
        ]
    )
    df = make_partitioned_df(
        spark, EMBEDDINGS_SCHEMA, enumerate([*vectors.tolist(), *vectors[:30].tolist()])
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    groups_df = find_embedding_duplicates(df, recall=1 - 1e-9, block_size=20)
    assert_results_equal(
        groups_df, run_expected_sql("embedding_duplicates", "embeddings", tmp_path)
    )


def test_counts_billion_edges_in_dense_cluster_without_enumerating_them(spark):
    noise = F.transform(
        F.sequence(F.lit(1), F.lit(32)), lambda index: F.xxhash64("id", index) / 2.0**63
    )
    vector = F.transform(
        noise, lambda component: component + 10 * (F.col("id") % 3 > 0).cast("int")
    )
    df = spark.range(69_000, numPartitions=8).withColumns(
        {"vec_id": F.col("id"), "embedding": vector}
    )
    groups_df = find_embedding_duplicates(df)
    assert to_sorted_tuples(
        groups_df.filter("n_links > 0").groupBy("n_links", "component_id").count()
    ) == [(45_999, 1, 46_000)]


def test_deduplication_handles_edge_case_rows(spark):
    edge_cases = [
        (None, [1.0]),
        (1, []),
        (2, [1e300, 0.0]),
        (3, [1e-300]),
        (3, [1e-300]),
        (3, [0.0, 1.0]),
        (4, [-0.0, 1.0]),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(spark, "vec_id long, embedding array<double>", edge_cases),
        "vector",
        "node",
        "kept",
    )
    assert to_sorted_tuples(find_embedding_duplicates(df)) == [
        (1, 0, 1, True),
        (2, 2, 2, True),
        (3, 1, 3, True),
        (3, 2, 2, False),
        (3, 2, 2, False),
        (4, 1, 3, False),
        (None, 0, None, True),
    ]
    assert find_embedding_duplicates(df.limit(0)).isEmpty()
