"""Shared pytest fixtures for the Spark session and test datasets."""

import io
import os
import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from saleslake.operators.joins import BROADCAST_LIMIT_SETTING
from saleslake.operators.ordering import HOT_KEY_ROWS_SETTING
from saleslake.session import build_session, forced_settings
from saleslake.sources.parquet import ParquetTable
from saleslake.sources.scratch import Scratch
from tests.awkward import generate_edge_case_rows, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session with task retries and a DST-observing time zone. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("saleslake-tests", "local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset with eight weeks of realistic sales."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark, tmp_path) -> Callable[[str], ParquetTable]:
    """Return a factory for named Parquet tables in the test's temporary directory."""
    return lambda name: ParquetTable(spark, str(tmp_path / name))


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(forced_settings(spark, settings))


@pytest.fixture
def nothing_fits_a_broadcast(configure) -> None:
    """Disable broadcast joins, as if every table exceeded the broadcast threshold."""
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def unmeasured_broadcasts(monkeypatch) -> list[list[str]]:
    """Spy on ``Scratch.store`` and record the columns of each broadcast planned without runtime statistics."""
    broadcast_columns = []
    original_store = Scratch.store

    def store_spy(scratch: Scratch, df: DataFrame) -> DataFrame:
        with redirect_stdout(io.StringIO()) as explain_output:
            df.explain("formatted")
        broadcast_inputs = re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
        )
        broadcast_columns.extend(
            re.findall(r"(\w+)#", columns) for columns in broadcast_inputs
        )
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_spy)
    return broadcast_columns


@pytest.fixture
def many_clients_are_busy(configure) -> None:
    """Lower the hot-key threshold so that any client with more than a few sales is treated as skewed."""
    configure({HOT_KEY_ROWS_SETTING: "12"})
