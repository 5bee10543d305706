"""Tests for streaming queries across micro-batches, stops, restarts and crashes."""

import os
import time
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.times import MINUTE
from saleslake.jobs.setup import create_bronze, create_silver
from saleslake.jobs.silver import backfill_silver, rebuild_silver, upsert_silver
from saleslake.operators.bronze import build_bronze_rows
from saleslake.operators.silver import WindowRules, aggregate_silver
from saleslake.schemas import (
    BRONZE_SCHEMA,
    EXTENDED_PAYLOAD_SCHEMA,
    PRICE_BAND_SCHEMA,
    layout,
)
from saleslake.sources.dataset import SalesDataset
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.tables import Delivery, FileTable, TableError
from saleslake.sources.topics import JsonLinesTopic, ParquetTopic
from saleslake.streaming import live, windows
from saleslake.streaming.follow_ups import start_follow_ups
from saleslake.streaming.ingest import start_bronze, start_quarantine
from saleslake.streaming.progress import recording_progress, read_stream_metrics
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, run, start_append_stream
from tests.builders import (
    at,
    make_bronze_df,
    make_df,
    make_message,
    make_messages_df,
    sale,
)
from tests.compare import (
    assert_results_equal,
    run_expected_sql,
    to_sorted_tuples,
    values,
)
from tests.crashes import (
    run_stream_with_crash,
    remove_last_checkpoint_commit,
    split_randomly,
)


@pytest.fixture
def bronze(table) -> ParquetTable:
    bronze_table = table("bronze")
    create_bronze(bronze_table)
    return bronze_table


@pytest.fixture
def silver(table) -> ParquetTable:
    silver_table = table("silver")
    create_silver(silver_table)
    return silver_table


@pytest.fixture
def topic(spark, tmp_path) -> ParquetTopic:
    empty_topic = ParquetTopic(spark, str(tmp_path / "topic"))
    empty_topic.location.make_folder()
    return empty_topic


@pytest.fixture
def stream_into_table(spark, bronze, table, checkpoint) -> Callable[..., DataFrame]:
    """Return a helper that appends sales to Bronze, streams it through a transform until caught up, and reads the sink."""

    def append_and_run(
        transform: Callable[[DataFrame], DataFrame], *sales: dict
    ) -> DataFrame:
        bronze.append(make_bronze_df(spark, *sales))
        stream_df = transform(bronze.read_stream())
        sink = table("output")
        sink.ensure(stream_df.schema)
        run(start_append_stream(stream_df, sink, checkpoint, AVAILABLE_NOW_TRIGGER))
        return sink.read()

    return append_and_run


def test_windows_are_emitted_once_and_late_sales_are_dropped_only_for_closed_windows(
    spark, bronze, silver, checkpoint
):
    steps = [
        # (event times of new sales, cumulative late rows dropped, sale count per closed window)
        (["10:00:05", "10:00:40", "10:10:59"], 0, {}),
        (["10:11:30", "10:00:50"], 0, {"10:00": 3}),
        (["10:00:59", "10:01:10"], 1, {"10:00": 3}),
        (["10:22:00"], 1, {"10:00": 3, "10:01": 1, "10:10": 1, "10:11": 1}),
        ([], 1, {"10:00": 3, "10:01": 1, "10:10": 1, "10:11": 1}),
    ]
    for event_times, dropped_count, closed_windows in steps:
        bronze.append(make_bronze_df(spark, *map(sale, event_times)))
        with recording_progress(spark, checkpoint):
            run(windows.start_silver(bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER))
        assert to_sorted_tuples(silver.read(), "window_start", "nb_achats") == [
            (at(start), n) for start, n in closed_windows.items()
        ]
        assert (
            sum(values(read_stream_metrics(spark, checkpoint), "nb_dropped_late"))
            == dropped_count
        )


def test_window_length_watermark_delay_and_loyalty_threshold_are_configurable(
    spark, bronze, silver, checkpoint
):
    bronze.append(
        make_bronze_df(
            spark, *map(sale, ["10:00:00", "10:04:59", "10:05:00", "10:06:00"])
        )
    )
    window_config = WindowRules(length=5 * MINUTE, lateness=MINUTE, loyal_from=3)
    run(
        windows.start_silver(
            bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER, window_config
        )
    )
    assert to_sorted_tuples(
        silver.read(), "window_end", "nb_achats", "est_client_fidele"
    ) == [(at("10:05"), 2, False)]


@pytest.mark.parametrize(
    ("max_lead", "closed"),
    [(None, {"10:00": 1}), (5 * MINUTE, {"10:00": 2, "10:06": 1})],
)
def test_future_dated_sale_closes_all_windows_unless_filtered_by_max_lead(
    spark, bronze, silver, checkpoint, max_lead, closed
):
    first_batch = [
        sale("10:00:05"),
        sale("2026-03-03 10:00", date_ingestion=at("10:00")),
    ]
    second_batch = [
        sale("10:00:50"),
        sale("10:06:00", date_ingestion=at("10:01")),
        sale("10:30:00"),
    ]
    for batch in (first_batch, second_batch):
        bronze.append(make_bronze_df(spark, *batch))
        run(
            windows.start_silver(
                bronze,
                silver,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
                WindowRules(max_lead=max_lead),
            )
        )
    assert to_sorted_tuples(silver.read(), "window_start", "nb_achats") == [
        (at(start), n) for start, n in closed.items()
    ]


@pytest.mark.parametrize(
    "rules", [WindowRules(), WindowRules(length=3 * MINUTE, slide=MINUTE)]
)
def test_cutover_from_rebuild_to_stream_has_no_gap_or_overlap(
    spark, bronze, silver, checkpoint, rules
):
    cutover = at("10:01:30")
    bronze.append(
        make_bronze_df(
            spark,
            *map(sale, ["09:00:00", "10:01:10", "10:01:50", "10:02:00", "10:04:00"]),
        )
    )
    rebuild_silver(bronze.read(), silver, rules)
    with pytest.raises(TableError, match="would write again"):
        windows.start_silver(
            bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER, rules, since=cutover
        )
    rebuild_silver(bronze.read(), silver, rules, before=cutover)
    run(
        windows.start_silver(
            bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER, rules, since=cutover
        )
    )
    bronze.append(make_bronze_df(spark, sale("10:04:30"), sale("12:00:00")))
    run(
        windows.start_silver(
            bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER, rules, since=cutover
        )
    )
    assert_results_equal(
        silver.read(),
        aggregate_silver(bronze.read(), rules).filter(
            F.col("window_end") <= at("11:50")
        ),
    )


def test_silver_does_not_start_without_bronze(table, silver, checkpoint):
    with pytest.raises(TableError, match="no table at"):
        windows.start_silver(table("absent"), silver, checkpoint)


def test_silver_writes_windows_exactly_once_after_crash(
    spark, bronze, silver, checkpoint
):
    bronze.append(
        make_bronze_df(spark, *map(sale, ["10:00:05", "10:00:06", "10:20:00"]))
    )
    for _ in range(2):
        run(windows.start_silver(bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER))
        remove_last_checkpoint_commit(checkpoint)
    bronze.append(make_bronze_df(spark, sale("10:20:30"), sale("11:00:00")))
    run(windows.start_silver(bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert to_sorted_tuples(silver.read(), "window_start", "nb_achats") == [
        (at("10:00"), 2),
        (at("10:20"), 2),
    ]


@pytest.mark.parametrize("kind", [JsonLinesTopic, ParquetTopic])
def test_from_end_skips_existing_messages_only_on_first_start(
    spark, tmp_path, bronze, checkpoint, kind
):
    topic = kind(spark, str(tmp_path / "topic"))
    for published_ids, expected_ids in [
        ([1], []),
        ([2, 2], [2, 2]),
        ([], [2, 2]),
        ([3], [2, 2, 3]),
    ]:
        if published_ids:
            topic.publish(
                make_messages_df(
                    spark,
                    *(make_message(vente_id=sale_id) for sale_id in published_ids),
                )
            )
        run(
            start_bronze(
                topic, bronze, checkpoint, AVAILABLE_NOW_TRIGGER, from_end=True
            )
        )
        assert values(bronze.read(), "vente_id") == expected_ids


def test_ingestion_does_not_duplicate_messages_after_crash(
    spark, topic, bronze, checkpoint
):
    topic.publish(make_messages_df(spark, make_message(vente_id=1), b"made-up noise"))
    run(start_bronze(topic, bronze, checkpoint, AVAILABLE_NOW_TRIGGER))
    remove_last_checkpoint_commit(checkpoint)
    topic.publish(make_messages_df(spark, make_message(vente_id=2)))
    run(start_bronze(topic, bronze, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert values(bronze.read(), "vente_id") == [1, 2, None]


def test_backlog_is_ingested_in_micro_batches_into_plain_parquet(
    spark, tmp_path, checkpoint
):
    topic = JsonLinesTopic(spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    for day in ("2025-03-03", "2025-03-04"):
        topic.publish(
            make_messages_df(
                spark, make_message(f"{day} 10:00"), make_message(f"{day} 11:00")
            ).coalesce(1)
        )
    sink = FileTable(spark, str(tmp_path / "plain"), BRONZE_SCHEMA, "jour")
    run(start_bronze(topic, sink, checkpoint, AVAILABLE_NOW_TRIGGER))
    batch_counts_df = sink.read().groupBy("date_ingestion", "jour").count()
    assert to_sorted_tuples(batch_counts_df, "jour", "count") == [
        ("2025-03-03", 2),
        ("2025-03-04", 2),
    ]
    assert len(set(values(batch_counts_df, "date_ingestion"))) == 2


def test_ingestion_parses_fields_added_to_bronze_schema(
    spark, topic, bronze, checkpoint
):
    evolved_schema = layout(
        BRONZE_SCHEMA,
        **{
            name: EXTENDED_PAYLOAD_SCHEMA[name].dataType
            for name in ("canal", "frais_port")
        },
    )
    bronze.append(make_df(spark, evolved_schema, []), add_columns=True)
    topic.publish(
        make_messages_df(
            spark, make_message(canal="web", frais_port=4.5), make_message()
        )
    )
    run(start_bronze(topic, bronze, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert to_sorted_tuples(bronze.read(), "canal", "frais_port") == [
        ("web", 4.5),
        (None, None),
    ]


def test_each_message_is_routed_to_one_sink_despite_crash_between_commits(
    spark, topic, table, checkpoint
):
    accepted_table = table("accepted")
    quarantine_table = table("quarantine")
    malformed_payload = b"\xff made-up noise"
    topic.publish(
        make_messages_df(
            spark,
            make_message(),
            make_message(),
            malformed_payload,
            None,
            make_message(quantite=9),
        )
    )
    run(
        *start_quarantine(
            topic, accepted_table, quarantine_table, checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    remove_last_checkpoint_commit(f"{checkpoint}/accepted")
    run(
        *start_quarantine(
            topic, accepted_table, quarantine_table, checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    assert values(accepted_table.read(), "timestamp_event") == [at("10:00:05")] * 2
    assert to_sorted_tuples(
        quarantine_table.read(), "msg_offset", "reason", "value"
    ) == [
        (2, "not_json_object", malformed_payload),
        (3, "not_json_object", None),
        (4, "bad_quantity", make_message(quantite=9)),
    ]


def test_sales_are_deduplicated_across_batches(stream_into_table):
    duplicate_sale = sale("10:00:05", pays=None)
    stream_into_table(windows.deduplicated_windows, duplicate_sale, duplicate_sale)
    next_batch = [
        {**duplicate_sale, "date_ingestion": at("10:05")},
        {**duplicate_sale, "vente_id": 2},
        sale("11:00:00"),
    ]
    closed_windows_df = stream_into_table(windows.deduplicated_windows, *next_batch)
    assert to_sorted_tuples(closed_windows_df, "nb_achats", "total_depense") == [
        (2, 200.0)
    ]


def test_session_window_stays_open_across_restart(stream_into_table):
    assert (
        to_sorted_tuples(
            stream_into_table(
                windows.purchase_sessions, sale("10:00:00"), sale("10:20:00")
            )
        )
        == []
    )
    next_batch = [
        sale("10:50:00", produit_id=2, montant=None),
        sale("11:20:01"),
        sale("12:00:01", client_id=2),
    ]
    assert to_sorted_tuples(
        stream_into_table(windows.purchase_sessions, *next_batch)
    ) == [
        (1, at("10:00:00"), at("11:20:00"), 3, 2, 200.0),
        (1, at("11:20:01"), at("11:50:01"), 1, 1, 100.0),
    ]


def test_hourly_trend_emits_each_hour_once_when_complete(stream_into_table):
    assert (
        to_sorted_tuples(
            stream_into_table(
                windows.hourly_trend,
                sale("10:00:05"),
                sale("10:00:06"),
                sale("10:55:00"),
            )
        )
        == []
    )
    hourly_df = stream_into_table(
        windows.hourly_trend, sale("10:55:30"), sale("10:59:59"), sale("11:10:00")
    )
    assert to_sorted_tuples(hourly_df) == [(at("10:00"), "Nord", "Pro", 3, 2, 5, 500.0)]


def test_sliding_windows_use_configured_length_and_slide(stream_into_table):
    window_config = WindowRules(length=4 * MINUTE, slide=2 * MINUTE)
    closed_windows_df = stream_into_table(
        lambda df: windows.sliding_revenue(df, window_config),
        sale("10:03:00"),
        sale("10:16:00"),
    )
    assert to_sorted_tuples(closed_windows_df, "window_start", "window_end") == [
        (at("10:00"), at("10:04")),
        (at("10:02"), at("10:06")),
    ]


def test_restart_does_not_duplicate_price_alerts(spark, stream_into_table):
    price_bands_df = make_df(
        spark,
        PRICE_BAND_SCHEMA,
        [{"categorie": "Jardin", "prix_min": 10.0, "prix_max": 50.0}],
    )

    def build_alerts(sales_df: DataFrame) -> DataFrame:
        return live.find_price_violations(sales_df, price_bands_df)

    stream_into_table(
        build_alerts, sale(montant=100.0, quantite=2), sale(montant=100.5, quantite=2)
    )
    assert to_sorted_tuples(
        stream_into_table(build_alerts, sale(None, montant=9.0)),
        "violation",
        "prix_limite",
    ) == [
        ("above", 50.0),
        ("below", 10.0),
    ]


def test_category_totals_are_unaffected_by_batching_and_crashes(
    spark, awkward_dir, topic, table, checkpoint
):
    dataset = SalesDataset(spark, awkward_dir)
    totals_table = table("totals")

    def start_query() -> StreamingQuery:
        sales_df = build_bronze_rows(topic.read_stream())
        return live.start_category_revenue(
            sales_df,
            dataset.product_table(),
            totals_table,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )

    run_stream_with_crash(
        split_randomly(dataset.topic().read(), 3),
        topic.publish,
        start_query,
        totals_table,
        "rewrite",
    )
    assert_results_equal(
        totals_table.read(),
        run_expected_sql("live_category_revenue_stream", awkward_dir),
    )


def test_one_time_buyers_are_unaffected_by_batching_and_crashes(
    spark, awkward_dir, table, checkpoint
):
    history_df = SalesDataset(spark, awkward_dir).bronze()
    sales_table = table("sales")
    buyers_table = table("buyers")
    sales_table.create(BRONZE_SCHEMA)

    def start_query() -> StreamingQuery:
        return live.start_one_time_buyers(
            sales_table.read_stream(), buyers_table, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    run_stream_with_crash(
        split_randomly(history_df, 3),
        sales_table.append,
        start_query,
        buyers_table,
        "rewrite",
    )
    assert_results_equal(
        buyers_table.read().select(live.ONE_TIME_BUYER_COLUMNS),
        run_expected_sql("one_time_high_value_stream", awkward_dir),
    )


def test_repeat_buyer_is_permanently_removed_from_one_time_buyers(
    spark, bronze, table, checkpoint
):
    buyers_table = table("buyers")
    steps = [
        (
            [
                sale(client_id=1, montant=900.0),
                sale(client_id=2, montant=900.0),
                sale(client_id=3, montant=5.0),
            ],
            [1, 2],
        ),
        (
            [
                sale("2000-01-01 00:00", client_id=1, montant=None),
                sale(client_id=3, montant=900.0),
            ],
            [2],
        ),
        ([sale(client_id=1, montant=900.0), sale(None, client_id=2)], [2]),
    ]
    for batch, expected_ids in steps:
        bronze.append(make_bronze_df(spark, *batch))
        run(
            live.start_one_time_buyers(
                bronze.read_stream(), buyers_table, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
        assert values(buyers_table.read(), "client_id") == expected_ids


@pytest.mark.parametrize("as_if_large", [False, True])
def test_follow_ups_are_unaffected_by_batching_and_crashes(
    spark, awkward_dir, table, checkpoint, request, as_if_large
):
    if as_if_large:
        request.getfixturevalue("nothing_fits_a_broadcast")
    history_df = SalesDataset(spark, awkward_dir).bronze()
    sales_table = table("sales")
    matches_table = table("matches")
    sales_table.create(BRONZE_SCHEMA)

    def start_query() -> StreamingQuery:
        return start_follow_ups(
            sales_table.read_stream(),
            table("moments"),
            matches_table,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )

    run_stream_with_crash(
        split_randomly(history_df, 3),
        sales_table.append,
        start_query,
        matches_table,
        "rewrite",
    )
    assert_results_equal(
        matches_table.read(),
        run_expected_sql("follow_up_purchases_stream", awkward_dir),
    )


def test_follow_up_batch_reads_and_rewrites_only_affected_trigger_sales(
    spark, bronze, table, checkpoint, nothing_fits_a_broadcast
):
    state_table = table("moments")
    matches_table = table("matches")

    def append_and_run(*sales: dict) -> None:
        bronze.append(make_bronze_df(spark, *sales))
        run(
            start_follow_ups(
                bronze.read_stream(),
                state_table,
                matches_table,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )

    append_and_run(sale("10:00:00", montant=900.0), sale("10:01:00"))
    (morning_file,) = values(
        matches_table.read().select(F.input_file_name().alias("file")), "file"
    )
    # Tag the morning's sales with the next batch ID so they would be treated as new if they were read again.
    state_table.rewrite(
        None, lambda df: df.union(df).withColumn("batch", F.lit(1).cast("bigint"))
    )
    append_and_run(sale("23:55:00", montant=900.0), sale("23:56:00"))
    append_and_run(sale("2025-03-04 00:05:00"), sale("10:10:01"))
    assert to_sorted_tuples(matches_table.read(), "trigger_time", "nb_follow_ups") == [
        (at("10:00"), 1),
        (at("23:55"), 2),
    ]
    assert morning_file in matches_table.read().inputFiles()


@pytest.mark.parametrize("repair", ["rebuild", "backfill", "upsert"])
def test_repair_between_stream_runs_does_not_drop_or_duplicate_windows(
    spark, bronze, table, checkpoint, repair
):
    silver = table("silver")
    late_sales_df = make_bronze_df(spark, sale("10:00:30"), sale("10:05:00"))
    create_silver(silver, mergeable=repair != "rebuild")
    bronze.append(make_bronze_df(spark, sale("10:00:05"), sale("10:20:00")))
    run(windows.start_silver(bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER))

    bronze.append(late_sales_df)
    if repair == "rebuild":
        rebuild_silver(bronze.read(), silver)
    elif repair == "backfill":
        backfill_silver(bronze.read(), silver, date(2025, 3, 3), date(2025, 3, 3))
    else:
        with pytest.raises(TableError, match="has not closed"):
            upsert_silver(
                make_bronze_df(spark, sale("10:20:30")), silver, Delivery("shop", 1)
            )
        upsert_silver(late_sales_df, silver, Delivery("shop", 1))

    bronze.append(make_bronze_df(spark, sale("11:00:00")))
    run(windows.start_silver(bronze, silver, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert to_sorted_tuples(silver.read(), "window_start", "nb_achats") == [
        (at("10:00"), 2),
        (at("10:05"), 1),
        (at("10:20"), 1),
    ]


def test_message_file_with_month_old_mtime_is_ingested_without_shuffle(
    spark, tmp_path, bronze, checkpoint, capsys
):
    (topic_dir := tmp_path / "topic").mkdir()
    for sale_id, age_days in enumerate([0, 0, 30]):
        (topic_dir / f"{sale_id}.jsonl").write_bytes(make_message(vente_id=sale_id))
        os.utime(topic_dir / f"{sale_id}.jsonl", (0, time.time() - age_days * 86400))
        query = run(
            start_bronze(
                JsonLinesTopic(spark, str(topic_dir)),
                bronze,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert values(spark.read.parquet(bronze.path), "vente_id") == [0, 1, 2]
    query.explain()
    assert "from_json" in (plan := capsys.readouterr().out) and "Exchange" not in plan


def test_metrics_record_every_batch_beyond_recent_progress_limit(
    spark, tmp_path, bronze, checkpoint, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    topic = JsonLinesTopic(spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    assert read_stream_metrics(spark, checkpoint).isEmpty()
    for _ in ("first run", "second run"):
        topic.publish(
            spark.range(4, numPartitions=4).select(F.lit(make_message()).alias("value"))
        )
        with recording_progress(spark, checkpoint):
            run(start_bronze(topic, bronze, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert to_sorted_tuples(
        read_stream_metrics(spark, checkpoint), "batch_id", "nb_rows_read"
    ) == [(batch_id, 1) for batch_id in range(8)]


def test_state_partitions_scale_with_cores_unless_shuffle_partitions_is_set(
    spark, bronze, silver, checkpoint, configure
):
    bronze.append(make_bronze_df(spark, sale()))
    configure({"spark.sql.shuffle.partitions": "2"})
    configured_query = run(
        windows.start_silver(
            bronze, silver, f"{checkpoint}/chosen", AVAILABLE_NOW_TRIGGER
        )
    )
    spark.conf.unset("spark.sql.shuffle.partitions")
    create_silver(silver, replace=True)
    default_query = run(
        windows.start_silver(
            bronze, silver, f"{checkpoint}/open", AVAILABLE_NOW_TRIGGER
        )
    )
    assert [
        query.lastProgress.stateOperators[0].numShufflePartitions
        for query in (configured_query, default_query)
    ] == [2, 8]
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
