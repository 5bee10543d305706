"""Fixity audits of replicated WARC archives using Merkle trees.

Each replica of an archive is hashed into a tree: records are the leaves, increasingly large offset ranges are the
inner nodes, and the whole file is the root. Ranges are defined by byte offset rather than record number, so a record
lost to corruption does not shift later subtrees. Replicas with equal roots are identical. Where roots differ, only the
children of mismatched nodes are compared, level by level, until the corrupt records are found.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.warc import read_warc
from saleslake.session import materialize_as_parquet
from saleslake.sources.scratch import Scratch

# Bytes spanned by a node at levels 1, 2 and 3. Level 0 holds the records, and the top level holds the root.
LEVEL_SPANS = (1 << 16, 1 << 21, 1 << 26)
ROOT_LEVEL = len(LEVEL_SPANS) + 1


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Compare archives across ``replicas``, a mapping of name to folder. See ``locate_corruption`` for the output."""
    if len(replicas) < 2:
        raise ValueError("An audit needs at least two replicas.")
    replica_dfs = [
        read_warc(spark, folder, False).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    ]
    with Scratch(spark) as scratch:
        records = scratch.store(reduce(DataFrame.unionByName, replica_dfs))
        return locate_corruption(
            scratch.store(build_merkle_trees(records)), list(replicas)
        )


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Return all Merkle tree nodes for ``records``, the materialized output of ``read_warc`` plus a ``replica`` column.

    Each node has a ``replica``, ``archive``, ``level``, start ``offset`` and ``digest``. The digest covers the level
    and each child's offset and digest, in order. Trees are small and can be saved for later audits.
    """
    levels = [
        records.selectExpr(
            "replica",
            "archive",
            "0 AS level",
            "offset",
            "digest",
            "length",
            "readable",
            "url",
        )
    ]
    for level in range(1, ROOT_LEVEL + 1):
        child = F.concat(F.lpad(F.hex("offset"), 16, "0"), F.hex("digest"))
        digest = F.unhex(
            F.sha2(
                F.concat_ws(" ", F.lit(level), F.sort_array(F.collect_set(child))), 256
            )
        )
        parents = (
            levels[-1]
            .groupBy("replica", "archive", _ancestor_offset(level).alias("offset"))
            .agg(digest.alias("digest"))
        )
        levels.append(parents.withColumn("level", F.lit(level)))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def locate_corruption(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row per archive that is identical in all ``replicas``, and one per mismatched record in a replica.

    The columns are ``archive``, ``finding``, ``replica``, ``offset``, ``length``, ``url`` and ``repair_from``, a
    replica with the consensus record. The finding is "intact" for a whole archive (other columns are null), or one of:

    - "unreadable": the bytes do not form a complete record;
    - "missing": no record starts at this offset, because the file is absent, truncated or corrupt at an earlier offset;
    - "altered": a readable record differs from the consensus record;
    - "unexpected": a readable record exists at an offset where most replicas have none.

    The consensus record is the readable version held by the most replicas, with ties broken by replica order.
    Inserted or deleted bytes shift all later records, which are then reported too. Corruption shared by all replicas
    is not detected here; use ``read_warc`` to find it. Returns no rows if the replicas contain no archives.
    """
    trees = trees.filter(F.col("replica").isin(*replicas))
    all_match = (
        (F.count_distinct("replica") == len(replicas))
        & (F.min("digest") == F.max("digest"))
    ).alias("agree")
    with Scratch(trees.sparkSession) as scratch:
        nodes, comparisons = trees.filter(F.col("level") == ROOT_LEVEL), []
        for level in range(ROOT_LEVEL, 0, -1):
            comparisons.append(
                scratch.store(
                    nodes.groupBy("archive", F.col("offset").alias("parent")).agg(
                        all_match
                    )
                )
            )
            children = trees.filter(F.col("level") == level - 1).withColumn(
                "parent", _ancestor_offset(level)
            )
            nodes = children.join(
                comparisons[-1].filter("NOT agree"), ["archive", "parent"], "semi"
            )
        intact = (
            comparisons[0]
            .filter("agree")
            .select("archive", F.lit("intact").alias("finding"))
        )
        return materialize_as_parquet(
            _find_replica_mismatches(nodes, replicas).unionByName(
                intact, allowMissingColumns=True
            )
        )


def _ancestor_offset(level: int) -> Column:
    """Return the offset of the current node's ancestor at ``level``."""
    offset = F.col("offset")
    return (
        offset - offset % LEVEL_SPANS[level - 1] if level < ROOT_LEVEL else offset * 0
    )


def _find_replica_mismatches(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Select the consensus record at each offset of ``leaves`` by vote, and return the replicas that differ from it."""
    version = F.struct("replica", "digest", "length", "readable", "url")
    versions = F.col("versions")

    def score_candidate(candidate: Column) -> Column:
        votes = F.size(F.filter(versions, lambda v: v["digest"] == candidate["digest"]))
        precedence = -F.array_position(F.lit(list(replicas)), candidate["replica"])
        return F.struct(
            votes.alias("votes"),
            precedence.alias("precedence"),
            candidate.alias("version"),
        )

    best = F.array_max(
        F.transform(F.filter(versions, lambda v: v["readable"]), score_candidate)
    )
    by_offset = leaves.groupBy("archive", "offset").agg(
        F.collect_set(version).alias("versions")
    )
    by_offset = by_offset.withColumn(
        "right",
        F.when(best["votes"] >= len(replicas) - F.size(versions), best["version"]),
    )

    actual = F.get(F.filter(versions, lambda v: v["replica"] == F.col("replica")), 0)
    consensus = F.col("right")
    finding = (
        F.when(actual.isNull(), "missing")
        .when(~actual["readable"], "unreadable")
        .when(consensus.isNull(), "unexpected")
        .otherwise("altered")
    )
    by_replica = by_offset.withColumn("replica", F.explode(F.lit(list(replicas))))
    return by_replica.filter(~actual["digest"].eqNullSafe(consensus["digest"])).select(
        "archive",
        finding.alias("finding"),
        "replica",
        "offset",
        F.coalesce(actual["length"], consensus["length"]).alias("length"),
        F.coalesce(consensus["url"], actual["url"]).alias("url"),
        consensus["replica"].alias("repair_from"),
    )
