"""Parse strings into typed values. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventquay.schema import EVENT_COLUMN_TYPES

# ISO 8601, from year-only precision to fractional seconds with a UTC offset.
_ISO_TIME_OF_DAY_PATTERN = (
    r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"^(?!0000)\d\d\d\d(?:-\d\d(?:-\d\d(?:{_ISO_TIME_OF_DAY_PATTERN})?)?)?\z"
)

# (pattern, replacement) pairs that fill in a missing month, day, time, seconds and time zone.
_TIMESTAMP_PADDING_RULES = (
    (r"^.{4}$", "$0-01"),
    (r"^.{7}$", "$0-01"),
    (r"^.{10}$", "$0T00:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}[.\d]*+$", "$0Z"),
)

# Fast path: nearly all timestamps use this format, which only needs a time zone appended.
_COMMON_TIMESTAMP_PATTERN = r"^[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?\z"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, defaulting to UTC if it has no time zone.

    A plain cast would depend on the session time zone, parse `12:30` as today and `123456` as a
    year, and reject an offset directly after the minutes. The string is therefore validated
    first, then padded to second precision and given an explicit time zone.
    """
    padded = F.regexp_substr(F.trim(text), F.lit(_ISO_TIMESTAMP_PATTERN))
    for pattern, replacement in _TIMESTAMP_PADDING_RULES:
        padded = F.regexp_replace(padded, pattern, replacement)
    fast_path = F.when(
        F.rlike(text, F.lit(_COMMON_TIMESTAMP_PATTERN)), F.concat(text, F.lit("Z"))
    )
    return fast_path.otherwise(padded).try_cast("timestamp")


def parse_epoch_time(text: Column | str) -> Column:
    """Parse 10-digit epoch seconds or 13-digit epoch milliseconds as a timestamp."""
    digits = F.regexp_substr(text, F.lit(r"^\d{10}(?:\d{3})?\z"))
    return F.timestamp_millis(F.rpad(digits, 13, "0").cast("bigint"))


def to_price(text: Column | str) -> Column:
    """Parse decimal or scientific notation, rounding HALF_UP to two places; null on overflow."""
    plain = F.regexp_substr(F.trim(text), F.lit(rf"^{_MANTISSA_PATTERN}\z"))
    scientific = F.regexp_substr(
        F.trim(text), F.lit(rf"^{_MANTISSA_PATTERN}[eE][+-]?\d++\z")
    )
    # Check the magnitude as a double first: Java would expand a huge exponent digit by digit.
    magnitude = F.abs(scientific.try_cast("double"))
    number = F.coalesce(
        plain, F.when(magnitude < 1e-3, "0").when(magnitude < 1e9, scientific)
    )
    return number.try_cast(EVENT_COLUMN_TYPES["price"].simpleString())


def to_quantity(text: Column | str) -> Column:
    """Parse a signed 32-bit integer. Decimal strings such as `3.0` return null."""
    return F.trim(text).try_cast("int")


def to_flag(text: Column | str) -> Column:
    """Parse `true`, `t`, `yes`, `y`, `1` or their false equivalents as a boolean, ignoring case."""
    return F.trim(text).try_cast("boolean")
