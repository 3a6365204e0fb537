"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert `dt` to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal. Naive datetimes are treated as UTC."""
    return F.expr(f"timestamp_micros({to_epoch_micros(dt)})")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(ts: Column | str) -> Column:
    """Return the date of the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = F.floor(F.unix_seconds(ts) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * _SECONDS_PER_HOUR)


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def from_utc_ntz(ts_ntz: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a timestamp. Inverse of `to_utc_ntz`."""
    return F.to_timestamp(F.concat(ts_ntz, F.lit("Z")))
