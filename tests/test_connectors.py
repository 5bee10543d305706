"""Test topics and the calls made to the Kafka and Delta connectors, which are mocked."""

from unittest.mock import MagicMock, Mock, call

import pytest

from saleslake.jobs.setup import create_bronze
from saleslake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from saleslake.sources.delta import DeltaTable
from saleslake.sources.tables import Delivery, TableError
from saleslake.sources.topics import JsonLinesTopic, KafkaTopic, ParquetTopic
from saleslake.streaming.runner import AVAILABLE_NOW_TRIGGER, start_append_stream
from tests.builders import at, make_message, make_messages_df
from tests.compare import to_tuples, values


@pytest.mark.parametrize("kind", [JsonLinesTopic, ParquetTopic])
def test_file_based_topic_round_trips_published_bytes(spark, tmp_path, kind):
    topic = kind(spark, str(tmp_path / "topic [1]"))
    payloads = [
        make_message(pays="Île"),
        b"\xff made-up noise",
        make_message(pays="Sud"),
    ]
    topic.publish(make_messages_df(spark, *payloads[:2]))
    topic.publish(make_messages_df(spark, payloads[2]).select("value"))
    assert (
        topic.read().dtypes
        == topic.read_stream().dtypes
        == [(f.name, f.dataType.simpleString()) for f in MESSAGE_SCHEMA]
    )
    assert values(topic.read(), "value") == sorted(payloads)


@pytest.fixture
def kafka_session(spark) -> Mock:
    """Return a mock session whose readers yield one record in the schema of Spark's Kafka source."""
    record_df = spark.createDataFrame(
        [(b"key", b"{}", "ventes", 2, 40, at("12:00"))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    session = Mock(sparkContext=spark.sparkContext)
    session.read.load.return_value = session.readStream.load.return_value = record_df
    return session


def test_kafka_stream_starts_at_latest_offsets_and_tolerates_data_loss(kafka_session):
    topic = KafkaTopic(
        kafka_session, "broker:9092", "ventes", {"maxOffsetsPerTrigger": "1000"}
    )
    assert to_tuples(
        topic.read_stream_from_end("unused", Mock()), *MESSAGE_SCHEMA.names
    ) == [(2, 40, at("12:00"), b"{}")]
    assert kafka_session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ventes",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "1000",
    }
    topic.read()
    assert kafka_session.read.load.call_args.kwargs["startingOffsets"] == "earliest"


def test_kafka_publish_writes_only_value_column(kafka_session):
    messages_df = Mock()
    KafkaTopic(kafka_session, "broker:9092", "ventes").publish(messages_df)
    messages_df.select.assert_called_once_with("value")
    expected_options = {
        "format": "kafka",
        "mode": "append",
        "topic": "ventes",
        "kafka.bootstrap.servers": "broker:9092",
    }
    messages_df.select().write.save.assert_called_once_with(**expected_options)


@pytest.fixture
def delta(spark, tmp_path, request) -> DeltaTable:
    """Return a Delta table at version 4, backed by a mock session that only records calls."""
    (tmp_path / "_delta_log").mkdir()
    table = DeltaTable(spark, str(tmp_path), getattr(request, "param", None))
    table.spark = MagicMock(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        **{"sql.return_value.first.return_value": {"version": 4}}
    )
    return table


def test_delta_read_fails_without_transaction_log(spark, tmp_path):
    with pytest.raises(TableError, match="no table at"):
        DeltaTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize(("delta", "pinned"), [(None, 4), (0, 0)], indirect=["delta"])
def test_delta_reads_are_pinned_to_a_version(delta, pinned):
    delta.read()
    delta.spark.read.format("delta").option.assert_called_once_with(
        "versionAsOf", pinned
    )


def test_delta_stream_skips_change_commits(delta):
    delta.read_stream()
    expected = call.format("delta").option("skipChangeCommits", True).load(delta.path)
    assert delta.spark.readStream.mock_calls == expected.call_list()


def test_stream_appends_to_delta_with_checkpoint(spark, delta, checkpoint):
    stream_df = Mock(sparkSession=spark)
    start_append_stream(stream_df, delta, checkpoint, AVAILABLE_NOW_TRIGGER)
    writer = call.format("delta").option("path", delta.path).outputMode("append")
    expected = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    assert stream_df.writeStream.mock_calls == expected.call_list()


def test_empty_delta_bronze_has_schema_and_is_partitioned_by_day(delta):
    create_bronze(delta, replace=True)
    empty_read = call.schema(BRONZE_SCHEMA).parquet().limit(0)
    expected = empty_read.write.format("delta").save(
        delta.path, mode="overwrite", partitionBy="jour", overwriteSchema=True
    )
    assert delta.spark.read.mock_calls == expected.call_list()


@pytest.mark.parametrize(("commits", "revision"), [(3, ""), (5, "3")])
def test_delta_revision_changes_only_on_commits_that_replace_rows(
    spark, delta, commits, revision
):
    operations = ["WRITE", "STREAMING UPDATE", "OPTIMIZE", "WRITE", "WRITE"]
    modes = ["Overwrite", None, None, "Overwrite", "Append"]
    history = [
        (version, operations[version], {"mode": modes[version]})
        for version in range(commits)
    ]
    schema = "version bigint, operation string, operationParameters map<string, string>"
    delta.spark.sql.return_value = spark.createDataFrame(history[::-1], schema)
    assert delta.revision == revision


def test_delta_rewrite_sets_transaction_options_and_replace_where(delta):
    df = Mock()
    delta.rewrite("jour = 'x'", lambda _: df, Delivery("shop", 3))
    df.write.format("delta").options.assert_called_once_with(
        txnAppId="shop", txnVersion=3
    )
    df.write.format().options().save.assert_called_once_with(
        delta.path, mode="overwrite", replaceWhere="jour = 'x'"
    )
