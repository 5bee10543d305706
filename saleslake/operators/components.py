"""Connected components for skewed graphs, where a single node may account for a third of all edges."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch

# At or below this edge count, finishing in a single task is faster than starting another contraction pass.
LINKS_FOR_ONE_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links`` (two bigint columns) to a ``label``, the representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours, and the contracted graph feeds the next pass. On average, each new hash
    removes a constant fraction of the nodes regardless of topology, and no pass collects adjacency lists. Each hash
    is used for two passes, so a hub that has merged into its lowest-hash neighbour then absorbs all the others at once.
    """
    with Scratch(links.sparkSession) as scratch:
        return materialize_as_parquet(
            component_labels(scratch.store(links.toDF("a", "b")), scratch)
        )


def component_labels(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute ``connected_components`` within a larger job. ``links`` and the result are stored in its ``scratch``."""
    label_maps = []
    links = links.toDF("a", "b")
    num_edges = 0
    while not label_maps or num_edges > LINKS_FOR_ONE_TASK:
        representatives = scratch.store(
            _select_representatives(links, seed=len(label_maps) // 2)
        )
        label_maps.append(representatives)
        labelled_edges = links.join(representatives.toDF("a", "x"), "a").join(
            representatives.toDF("b", "y"), "b"
        )
        contracted_edges = labelled_edges.filter(F.col("x") != F.col("y")).select(
            F.least("x", "y"), F.greatest("x", "y")
        )
        links = scratch.store(contracted_edges.toDF("a", "b").distinct())
        num_edges = links.count()
    if num_edges:
        label_maps.append(scratch.store(_union_find_labels(links)))

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = label_map.join(labels.toDF("label", "final"), "label", "left")
        labels = scratch.store(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _select_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Set each ``node``'s ``label`` to the node with the lowest seeded hash among itself and its neighbours.

    Seed 0 orders by id instead, which contracts a star of any size in one pass if its centre has the minimum id.
    """

    def sort_key(node: Column) -> Column:
        return F.xxhash64(node, F.lit(seed)) if seed else node

    a, b = F.col("a"), F.col("b")
    min_endpoint = F.when(sort_key(a) < sort_key(b), a).otherwise(b)
    endpoints = links.withColumn("node", F.explode(F.array(a, b)))
    return endpoints.groupBy("node").agg(
        F.min_by(min_endpoint, sort_key(min_endpoint)).alias("label")
    )


def _union_find_labels(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum id using union-find. ``links`` must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parents[parent]
            return node

        for batch in batches:
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, edge))
                parents[max_root] = min_root
        yield pa.record_batch(
            {"node": list(parents), "label": list(map(find_root, parents))}
        )

    return links.coalesce(1).mapInArrow(label_partition, "node bigint, label bigint")
