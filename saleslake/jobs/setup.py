"""Bronze and Silver table creation, and Bronze readiness checks."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions.times import SECOND
from saleslake.operators.quality import bronze_status
from saleslake.session import materialize
from saleslake.sources.tables import MutableTable, Table, TableError

logger = logging.getLogger(__name__)


def create_bronze(
    bronze: MutableTable, *, replace: bool = False, traceable: bool = False
) -> None:
    """Create an empty Bronze table partitioned by day, with topic partition and offset columns if ``traceable``."""
    bronze.create(
        schemas.TRACEABLE_BRONZE_SCHEMA if traceable else schemas.BRONZE_SCHEMA,
        schemas.BRONZE_PARTITION_COLUMN,
        replace=replace,
    )


def create_silver(
    silver: MutableTable, *, replace: bool = False, mergeable: bool = False
) -> None:
    """Create an empty Silver table: partitioned for upserts of late sales if ``mergeable``, otherwise unpartitioned."""
    if mergeable:
        silver.create(
            schemas.MERGEABLE_SILVER_SCHEMA,
            schemas.MERGEABLE_SILVER_PARTITION_COLUMN,
            replace=replace,
        )
    else:
        silver.create(schemas.SILVER_SCHEMA, replace=replace)


def create_tables(
    bronze: MutableTable,
    silver: MutableTable,
    *,
    replace: bool = False,
    mergeable: bool = False,
    traceable: bool = False,
) -> None:
    """Create the Bronze and Silver tables so that streams and dashboards can start in any order.

    An existing table raises an error unless ``replace`` is set, which empties the table without deleting its files.
    """
    create_bronze(bronze, replace=replace, traceable=traceable)
    create_silver(silver, replace=replace, mergeable=mergeable)


def require_bronze(bronze: Table) -> None:
    """Raise ``TableError`` unless ``bronze`` is a valid, possibly empty, Bronze table. Scans one column per file."""
    with _wrap_read_errors(bronze):
        row_count, non_null_count = (
            bronze.read()
            .select(schemas.BRONZE_SCHEMA.names)
            .agg(F.count("*"), F.count("date_ingestion"))
            .first()
        )
    if non_null_count < row_count:
        raise TableError(
            f"Rows at {bronze.path} have no ingestion time, so this is not a Bronze table."
        )


def await_bronze(
    bronze: Table, timeout: timedelta, poll_interval: timedelta = 5 * SECOND
) -> None:
    """Retry ``require_bronze`` every ``poll_interval`` until it succeeds or the total wait reaches ``timeout``."""
    for _ in range(math.ceil(timeout / poll_interval)):
        try:
            return require_bronze(bronze)
        except TableError as error:
            logger.warning("Waiting for Bronze. %s", error)
            sleep(poll_interval.total_seconds())
    require_bronze(bronze)


def bronze_readiness(bronze: Table) -> DataFrame:
    """Return Bronze size and freshness metrics. Reads all files eagerly so a corrupt one raises ``TableError`` here."""
    with _wrap_read_errors(bronze):
        return materialize(bronze_status(bronze.read()))


@contextmanager
def _wrap_read_errors(table: Table) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise TableError(
            f"The table at {table.path} cannot be read as Bronze."
        ) from error
