"""Date and duration expressions. Timestamps are timezone-naive and independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date; null if invalid. A plain cast would also accept '2025' or '2025-3-1'."""
    return F.when(text.rlike(_ISO_DATE + r"\z"), text.try_cast("date"))


def leading_date(text: Column | str) -> Column:
    """Parse the YYYY-MM-DD prefix of a datetime string; null if invalid."""
    return parse_date(F.substring(text, 1, 10))


def parse_timestamp(text: Column) -> Column:
    """Parse a YYYY-MM-DDTHH:MM:SS timestamp with optional fractional seconds; null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE + _ISO_TIME + r"\z"), text.try_cast("timestamp_ntz")
    )


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal. `lit` alone would interpret it in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return (
        (F.col(timestamp_col) - timestamp_literal(EPOCH)).cast("decimal(19, 6)")
        * 1_000_000
    ).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def week_start(column: str) -> Column:
    """Truncate a date or timestamp column to the Monday of its week."""
    return F.trunc(to_calendar_date(column), "week")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(to_calendar_date(column), "month")


def time_bucket(timestamp_col: str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `seconds` that contains the timestamp."""
    return F.floor(
        (F.col(timestamp_col) - timestamp_literal(EPOCH)).cast("long") / seconds
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def in_trailing_days(day: Column, as_of: date, lookback_days: int | None) -> Column:
    """Check whether `day` is between `as_of - lookback_days` and `as_of`, inclusive. None means no lower bound."""
    if lookback_days is None:
        return day <= as_of
    return day.between(as_of - timedelta(days=lookback_days), as_of)


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive. Requires `start_date <= end_date`."""
    return F.explode(F.sequence(start_date, end_date))
