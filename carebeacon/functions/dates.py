"""Date parsing and conversion expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

SECONDS_PER_DAY = 86_400

# Column types convertible to a date. NullType is included as writers use it for all-null columns.
DATE_TYPES = (
    DateType,
    TimestampType,
    TimestampNTZType,
    NumericType,
    StringType,
    NullType,
)

_MIN_EPOCH_SECONDS = -62_135_596_800  # 0001-01-01
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800  # 10000-01-01


def to_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to its calendar date in `time_zone`."""
    if time_zone != "UTC":
        timestamp = from_utc_timestamp(timestamp, time_zone)
    return _epoch_seconds_to_date(unix_seconds(timestamp))


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def parse_iso_date(text: Column | str) -> Column:
    """Parse YYYY-MM-DD or YYYYMMDD text, returning null for invalid dates and year 0000.

    Surrounding whitespace is ignored, as is any suffix after the dashed form, such as a time.
    A plain cast would also accept `2026` and `2026-3-4`.
    """
    pattern = r"(?U)^\s*+((?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|[0-9]{4}(?=\s*+\z)))"
    date_text = regexp_extract(text, pattern, 1)
    return regexp_replace(date_text, "^(....)(..)(..)$", "$1-$2-$3").try_cast("date")


def parse_manual_date(text: Column | str) -> Column:
    """Parse a manually entered date in DD/MM/YYYY or a `parse_iso_date` format; null if invalid."""
    return parse_iso_date(
        regexp_replace(text, r"([0-9]{2})/([0-9]{2})/([0-9]{4})\b", "$3-$2-$1")
    )


def stored_date(value: Column, stored_type: DataType, time_zone: str = "UTC") -> Column:
    """Convert a column of any of the DATE_TYPES to a date, returning null for invalid values.

    Numbers are treated as UTC epoch seconds and time-zone-aware timestamps are converted to
    `time_zone`. Strings keep their literal date, ignoring any trailing time and offset.
    """
    if not isinstance(stored_type, DATE_TYPES):
        raise TypeError(
            f"A column of type {stored_type.simpleString()} cannot hold dates"
        )
    if isinstance(stored_type, StringType):
        return parse_iso_date(value)
    if isinstance(stored_type, TimestampType):
        return to_local_date(value, time_zone)
    if isinstance(stored_type, NumericType):
        in_range = (value >= _MIN_EPOCH_SECONDS) & (
            value < _MAX_EPOCH_SECONDS_EXCLUSIVE
        )
        return when(in_range, _epoch_seconds_to_date(floor(value)))
    return value.cast("date")


def timestamp_from_nanos(value: Column, is_instant: bool) -> Column:
    """Convert epoch nanoseconds to TIMESTAMP if `is_instant`, otherwise to TIMESTAMP_NTZ."""
    micros = call_function("div", value, lit(1000)) - (value % 1000 < 0).cast("long")
    if is_instant:
        return timestamp_micros(micros)
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
