"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for every job."""
    return datetime.now(UTC)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_number(timestamp, HOUR_MICROS) * HOUR_MICROS)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_MICROS).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))
