"""Test the CLI end to end, from sales entry to printed reports."""

import shlex
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest

from saleslake import commands
from saleslake.cli import duration, instant, main
from saleslake.schemas import PAYLOAD_SCHEMA
from tests.builders import at, make_bronze_df, sale
from tests.compare import (
    assert_results_equal,
    run_expected_sql,
    to_sorted_tuples,
    values,
)


@pytest.fixture
def saleslake(spark, tmp_path, awkward_dir, capsys, configure) -> Callable[..., str]:
    """Provide a CLI runner that expands ``@name`` to a test path, checks the exit status and returns the output."""
    # Building the command's session applies its settings to the shared test session.
    configure({"spark.sql.session.timeZone": "UTC"})

    def run_command(command: str, status: int = 0) -> str:
        paths = {"@data": awkward_dir}
        argv = [
            paths.get(arg, arg.replace("@", f"{tmp_path}/"))
            for arg in shlex.split(command)
        ]
        assert main(argv) == status
        return "".join(capsys.readouterr())

    return run_command


def test_parses_durations_and_timestamps():
    assert [duration(text) for text in ("30s", "28d")] == [
        timedelta(seconds=30),
        timedelta(days=28),
    ]
    assert (
        instant("2025-03-03 10:00") == instant("2025-03-03T11:00+01:00") == at("10:00")
    )
    with pytest.raises(ValueError):
        duration("soon")


def test_pipeline_from_sales_entry_to_dashboard(saleslake, table, awkward_dir):
    saleslake("create-tables --bronze @bronze --silver @silver")
    saleslake("publish --data @data --topic @topic")
    saleslake(
        "ingest --topic @topic --bronze @bronze --checkpoint @ingest --start earliest --once"
    )
    assert_results_equal(
        table("bronze").read().select(PAYLOAD_SCHEMA.names),
        run_expected_sql("published_fields", awkward_dir),
    )
    assert "nb_partitions      | 1" in saleslake("status --bronze @bronze")

    saleslake(
        "silver --bronze @bronze --silver @silver --checkpoint @windows --window 1h --once"
    )
    assert "only showing top 1 row" in saleslake(
        "progress --checkpoint @windows --rows 1"
    )
    bounds = to_sorted_tuples(table("silver").read(), "window_start", "window_end")
    assert {end - start for start, end in bounds} == {timedelta(hours=1)}
    output = saleslake("dashboard --silver @silver --now 2025-03-09T12:00")
    for report in (
        "top_revenue",
        "revenue_trend",
        "loyalty_rate",
        "one_time_high_value",
        "global_stats",
    ):
        assert f"{report}\n+---" in output
    saleslake("gold --silver @silver --gold @gold --checkpoint @totals --once")
    saleslake("gold --silver @silver --gold @gold --checkpoint @totals --recount")
    assert (
        f"|1     |{len(bounds)} "
        in saleslake("dashboard --gold @gold").partition("global_stats")[2]
    )
    assert f"|{len(bounds)} " in saleslake(
        "sql 'SELECT count(*) FROM ventes_silver' --silver @silver"
    )


def test_table_maintenance_commands(saleslake, table, awkward_dir):
    topic_args = f"--topic {awkward_dir}/ventes_topic.parquet --topic-format parquet"
    saleslake("create-tables --bronze @bronze --silver @silver --mergeable")
    for _ in range(2):
        saleslake("load --data @data --bronze @bronze")
    saleslake("rebuild --bronze @bronze --silver @silver")
    saleslake(f"upsert {topic_args} --silver @silver --delivery 1")
    expected = run_expected_sql("silver_upsert", awkward_dir).drop_columns(
        "merge_action"
    )
    assert_results_equal(table("silver").read().select(expected.column_names), expected)
    assert "surplus" in saleslake("audit --bronze @bronze --silver @silver")
    saleslake(
        "backfill --bronze @bronze --silver @silver --first-day 2025-01-01 --last-day 2025-12-31"
    )
    assert "surplus" not in saleslake("audit --bronze @bronze --silver @silver")

    new_sales_count = run_expected_sql("unseen_sales", awkward_dir).num_rows
    assert f"{new_sales_count} sales inserted" in saleslake(
        f"replay {topic_args} --bronze @bronze"
    )
    saleslake(f"add-fields {topic_args} --bronze @bronze --delivery 1")
    row_count_before = table("bronze").read().count()
    saleslake("archive --bronze @bronze --output @archive --before 2025-02-10")
    saleslake("compact --table @bronze")
    assert (
        0
        < table("archive").read().count()
        == row_count_before - table("bronze").read().count()
    )
    assert list(
        Path(saleslake("retire --table @bronze").strip()).rglob("jour=2000-01-01")
    )
    saleslake("sql 'SELECT 1L AS client_id' --output @ids")
    assert "To finish the erasure" in saleslake(
        "erase --bronze @bronze --silver @silver --ids @ids"
    )
    assert 1 not in values(table("bronze").read(), "client_id") + values(
        table("silver").read(), "client_id"
    )
    assert "inserted" in saleslake(
        "update-directory --bronze @bronze --data @data --output @clients"
    )
    assert "|0       |" in saleslake(
        "sql 'SELECT count(*) FROM ventes_bronze' --bronze @bronze --as-of 2020-01-01"
    )


def test_chain_and_quarantine_commands(saleslake, table, awkward_dir):
    topic_args = f"--topic {awkward_dir}/ventes_topic.parquet --topic-format parquet"
    saleslake(
        f"chain {topic_args} --bronze @skipped --silver @unused --checkpoint @late --once"
    )
    assert table("skipped").read().isEmpty()
    saleslake("create-tables --bronze @bronze --silver @silver --traceable")
    saleslake(
        f"chain {topic_args} --bronze @bronze --silver @silver --checkpoint @chain --start earliest --once"
    )
    assert "counted" in saleslake("lineage --bronze @bronze --silver @silver")
    assert table("silver").read().count() == sum(
        values(run_expected_sql("topic_to_dashboard", awkward_dir), "nb_fenetres")
    )
    saleslake(
        f"quarantine {topic_args} --bronze @accepted --output @rejected --checkpoint @quarantine --once"
    )
    assert (
        table("accepted").read().count() + table("rejected").read().count()
        == table("bronze").read().count()
    )


@pytest.mark.parametrize("analysis", commands.ANALYSIS_STREAMS)
def test_each_streaming_analysis_writes_output_table(
    spark, saleslake, table, awkward_dir, analysis
):
    table("bronze").create_from(
        spark.read.parquet(f"{awkward_dir}/ventes_bronze.parquet")
    )
    saleslake(
        f"stream {analysis} --bronze @bronze --data @data --output @output --checkpoint @checkpoint --once"
    )
    assert not table("output").read().isEmpty()


def test_long_reports_are_not_truncated(spark, saleslake, table):
    table("bronze").create_from(
        make_bronze_df(
            spark, *(sale(at("10:00") + timedelta(days=day)) for day in range(2500))
        )
    )
    saleslake("rebuild --bronze @bronze --silver @silver")
    assert (
        saleslake("dashboard --silver @silver --now 2025-03-03").count(" 10:00:00|")
        == 2500
    )
    assert (
        saleslake("audit --bronze @bronze --silver @silver").count("complete") == 2500
    )


def test_user_errors_are_reported_without_traceback(saleslake):
    assert "no table at" in saleslake("dashboard --silver @absent", status=1)
    assert "Only Delta" in saleslake("dashboard --silver @absent --version 0", status=1)
    assert "needs --silver" in saleslake("dashboard", status=1)
    assert "no table at" in saleslake(
        "silver --bronze @absent --silver @s --checkpoint @c --wait 0s", status=1
    )
    assert "needs --kafka-servers" in saleslake(
        "replay --topic ventes --topic-format kafka --bronze @b", status=1
    )


def test_periodic_dashboard_keeps_running_when_table_is_missing(saleslake, monkeypatch):
    sleep_calls = []

    def interrupt_on_second_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(commands, "sleep", interrupt_on_second_sleep)
    assert (
        saleslake("dashboard --silver @absent --every 30s", status=130).count(
            "no table at"
        )
        == 2
    )
    assert sleep_calls == [30, 30]
