"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    collect_set,
    date_from_unix_date,
    lit,
    regexp_extract,
    to_date,
    unix_date,
    window,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# Timestamp format required of producers. Group 1 captures the wall-clock time without the zone offset.
_ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp as `timestamp_ntz`, dropping its offset. Other formats and invalid dates return null."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime | Column | None) -> Column:
    """Create a `timestamp_ntz` literal. A column is returned unchanged."""
    if isinstance(timestamp, Column):
        return timestamp
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def floor_time(timestamp: Column | str, window_duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains `timestamp`.

    Unlike `date_trunc`, `window` uses integer arithmetic, so it is ten times cheaper and unaffected by daylight saving
    time. Spark allows only one window per projection and drops rows where `timestamp` is null.
    """
    return window(timestamp, f"{window_duration // MICROSECOND} microseconds")["start"]


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour; see `floor_time`."""
    return floor_time(timestamp, HOUR)


def floor_datetime_to_hour(timestamp: datetime) -> datetime:
    """Truncate a Python datetime to the hour."""
    return timestamp.replace(minute=0, second=0, microsecond=0)


def collect_epoch_days(timestamp: Column | str) -> Column:
    """Aggregate the distinct dates as epoch days. Integers round-trip through Python; unusual dates may not."""
    return collect_set(unix_date(to_date(timestamp)))


def is_in_epoch_days(date: Column, epoch_days: Iterable[int]) -> Column:
    """Check whether `date` is in `epoch_days`, in a form that allows partition pruning and row group skipping."""
    return date.isin(
        [date_from_unix_date(lit(epoch_day)) for epoch_day in sorted(epoch_days)]
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return call_function("div", end - start, lit(MICROSECOND))


def micros_to_units(micros: Column, unit: timedelta) -> Column:
    """Convert microseconds to a fractional number of `unit`."""
    return micros / (unit // MICROSECOND)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_to_units(micros_between(start, end), HOUR)


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return micros_between(timestamp_ntz_lit(EPOCH), timestamp)


def epoch_hours(hour_start: Column) -> Column:
    """Convert an hour-aligned timestamp to hours since the Unix epoch, for window frames that span hours."""
    return call_function("div", hour_start - timestamp_ntz_lit(EPOCH), lit(HOUR))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to `timestamp_ntz`; the inverse of `epoch_micros`."""
    return timestamp_ntz_lit(EPOCH) + lit(MICROSECOND) * micros
