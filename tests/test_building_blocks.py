"""Test column expressions, joins, running totals and session helpers."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saleslake.functions.money import round_to_cents, sum_in_cents
from saleslake.functions.text import has_text, normalize_text
from saleslake.functions.times import (
    DAY,
    HOUR,
    period_start,
    shift_timestamp,
    utc_date,
    format_utc_timestamp,
    utc_week,
)
from saleslake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from saleslake.operators.ordering import (
    with_preceding_aggregates,
    with_previous_row,
    with_range_blocks,
)
from saleslake.session import use_default_settings, materialize, get_shared_dir
from tests.builders import at
from tests.compare import assert_results_equal, to_tuples, to_sorted_tuples


@pytest.mark.parametrize(
    ("moment", "day", "monday"),
    [
        ("2025-03-09 23:59:59.999999", date(2025, 3, 9), date(2025, 3, 3)),
        ("2025-03-10 00:00:00", date(2025, 3, 10), date(2025, 3, 10)),
        ("1969-12-31 23:59:59.5", date(1969, 12, 31), date(1969, 12, 29)),
    ],
)
def test_time_functions_use_utc_regardless_of_session_time_zone(
    spark, moment, day, monday
):
    timestamp = F.lit(at(moment))
    assert to_tuples(
        spark.range(1).select(utc_date(timestamp), utc_week(timestamp))
    ) == [(day, monday)]
    result_df = spark.range(1).select(
        format_utc_timestamp(timestamp),
        period_start(timestamp, HOUR),
        shift_timestamp(timestamp, -DAY),
    )
    assert to_tuples(result_df) == [(moment[:19], at(moment[:13]), at(moment) - DAY)]


@pytest.mark.parametrize(
    ("amounts", "cents"),
    [
        ([1.005], 101),
        ([-1.005], -101),
        ([0.1] * 1000 + [0.005], 10001),
        ([1e12, 0.01, -1e12], 1),
        ([None], None),
    ],
)
def test_sums_are_rounded_half_up_despite_floating_point_error(spark, amounts, cents):
    df = (
        spark.range(1)
        .select(F.explode(F.lit(amounts).cast("array<double>")).alias("amount"))
        .repartition(3)
    )
    assert to_tuples(df.agg(sum_in_cents("amount"))) == [(cents,)]


def test_half_cent_is_rounded_up_despite_floating_point_error(spark):
    assert to_tuples(spark.range(1).select(round_to_cents(F.lit(1.005 - 1e-13)))) == [
        (1.01,)
    ]


def test_only_spaces_count_as_blank(spark):
    texts_df = spark.range(1).select(
        F.explode(F.lit([None, "", "  ", "\t", " Zoé   ROUX "])).alias("text")
    )
    assert to_tuples(texts_df.select(has_text("text"), normalize_text("text"))) == [
        (False, None),
        (False, ""),
        (False, ""),
        (True, "\t"),
        (True, "zoé roux"),
    ]


@pytest.fixture
def skewed_facts(spark):
    """Return skewed rows: a third have key 1, a third have a null key, and the rest are spread over 1,000 keys."""
    return spark.range(9000, numPartitions=12).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 1000 END k"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_lookup_join_matches_plain_join(spark, skewed_facts, configure, how, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    lookup_df = spark.range(900).selectExpr("id k", "string(id) label")
    assert_results_equal(
        lookup_join(skewed_facts, lookup_df, "k", how),
        skewed_facts.join(lookup_df, "k", how),
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed_facts, nothing_fits_a_broadcast, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joined_df = lookup_join(
        skewed_facts, spark.range(900).selectExpr("id k", "string(id) label"), "k"
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 9000 / 4


def test_long_text_counts_against_broadcast_limit(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "100000"})
    assert fits_broadcast(spark.range(100).withColumn("name", F.lit("x")))
    assert not fits_broadcast(
        spark.range(100).withColumn("name", F.repeat(F.lit("x"), 2000))
    )


@pytest.mark.parametrize("natural_blocks", [True, False])
def test_blockwise_running_totals_match_plain_window(spark, natural_blocks):
    rng = random.Random(3)
    positions = rng.sample(range(-500, 500), 300)
    df = spark.createDataFrame(
        [
            (rng.choice("aab"), position, rng.choice([None, -4, 1, 9]))
            for position in positions
        ],
        "key string, place int, x int",
    )
    blocked_df = df.withColumn("block", F.floor(F.col("place") / 16))
    totals_df = with_preceding_aggregates(
        blocked_df if natural_blocks else with_range_blocks(df, ["key", "place"]),
        keys=["key"],
        order=["place"],
        block=F.col("block"),
        sums={"total": F.col("x")},
        maxima={"previous": F.col("place")},
    )
    window_spec = Window.partitionBy("key").orderBy("place")
    total = F.zeroifnull(
        F.sum("x").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert to_sorted_tuples(totals_df.drop("block")) == to_sorted_tuples(
        df.select("*", total, F.lag("place").over(window_spec))
    )


@pytest.mark.parametrize("block_size", [1, 16, 10_000])
def test_blockwise_previous_row_matches_window_lag(spark, block_size):
    rng = random.Random(6)
    rows = [
        (rng.choice(["a", "a", None]), position, rng.choice([None, 9]))
        for position in rng.sample(range(500), 200)
    ]
    df = spark.createDataFrame(rows, "key string, place int, x int")
    lagged_df = with_previous_row(
        df, keys=["key"], order=["place"], block=F.floor(F.col("place") / block_size)
    )
    previous = F.lag(F.struct("place", "x")).over(
        Window.partitionBy("key").orderBy("place")
    )
    flat_columns = [
        "key",
        "place",
        "x",
        F.col("previous.place").alias("place_before"),
        F.col("previous.x").alias("x_before"),
    ]
    assert to_sorted_tuples(lagged_df.select(flat_columns)) == to_sorted_tuples(
        df.withColumn("previous", previous).select(flat_columns)
    )


def test_default_settings_preserve_session_values_and_are_unset_on_exit(
    spark, configure
):
    configure({"spark.example.chosen": "own"})
    with use_default_settings(
        spark, {"spark.example.chosen": "default", "spark.example.open": "default"}
    ):
        assert [
            spark.conf.get(f"spark.example.{key}") for key in ("chosen", "open")
        ] == ["own", "default"]
    assert [
        spark.conf.get(f"spark.example.{key}", None) for key in ("chosen", "open")
    ] == ["own", None]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(shared_dir.glob("*/rdd-*/part-*"))
    materialized_df = materialize(spark.range(5, numPartitions=1))
    assert set(shared_dir.glob("*/rdd-*/part-*")) - files_before
    assert materialized_df.count() == 5


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_does_not_fall_back_to_local_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
