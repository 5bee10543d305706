"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_AND_TIME = r"\A\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+"
_WITHOUT_ZONE = _DATE_AND_TIME + r"\z"
_WITH_ZONE = _DATE_AND_TIME + r"(Z|[+-]\d{2}(:?\d{2})?)\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or other period."""
    return F.timestamp_micros(period_index(timestamp, period) * to_micros(period))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by ``offset`` in elapsed time, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "week")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return utc_ntz.cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with a space or ``T`` separator, assuming UTC if it has no offset.

    Any other input returns null. Spark's cast alone would also accept a bare year, or assign today's date to a bare
    time.
    """
    zoned_text = F.when(text.rlike(_WITHOUT_ZONE), F.concat(text, F.lit("Z"))).when(
        text.rlike(_WITH_ZONE), text
    )
    return zoned_text.try_cast("timestamp")


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), UTC)


def sql_timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL literal for use in predicate strings."""
    return f"TIMESTAMP '{timestamp.astimezone(UTC).isoformat()}'"


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate over ``df`` as a UTC datetime, or None if it is null."""
    epoch_micros = df.agg(F.unix_micros(agg_expr)).first()[0]
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )
