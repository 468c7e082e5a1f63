"""Filters, ordering and reference-time helpers for the three event types in the wide event table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from millwright.functions.time import (
    floor_to_hour,
    floor_datetime_to_hour,
    timestamp_ntz_lit,
)
from millwright.functions.values import is_finite
from millwright.schemas import EVENT_DATE_COLUMNS, METADATA, SIGNAL, WORK_ORDER

VIBRATION = "vibration"
TEMPERATURE = "temperature"

# Events are ordered by event time; ingestion time and ID only break ties.
EVENT_ORDER = ("event_ts", "ingestion_ts", "event_id")


def is_signal() -> Column:
    """Return a predicate matching sensor signals."""
    return col("source") == SIGNAL


def is_urgent_order() -> Column:
    """Return a predicate matching work-order events with status 'open' and priority 'high'."""
    return (
        (col("source") == WORK_ORDER)
        & (col("status") == "open")
        & (col("priority") == "high")
    )


def filter_signals(events: DataFrame) -> DataFrame:
    """Return all signals, regardless of metric or value."""
    return events.where(is_signal())


def filter_readings(events: DataFrame, *metrics: str) -> DataFrame:
    """Return signals with a finite value for the given metrics, or for any non-null metric if none are given."""
    has_metric = col("metric").isin(*metrics) if metrics else col("metric").isNotNull()
    return filter_signals(events).where(has_metric & is_finite("value"))


def filter_metadata(events: DataFrame) -> DataFrame:
    """Return metadata events, which describe a machine's location and type."""
    return events.where(col("source") == METADATA)


def filter_work_orders(events: DataFrame) -> DataFrame:
    """Return work-order events with a non-null `work_order_id`."""
    return events.where(
        (col("source") == WORK_ORDER) & col("work_order_id").isNotNull()
    )


def event_order_struct(*columns: str) -> Column:
    """Wrap `columns` in a struct that sorts by `EVENT_ORDER`, so `max` returns their values from the latest event."""
    return struct(*EVENT_ORDER, *columns)


def get_reference_time(events: DataFrame, now: datetime | None = None) -> Column:
    """Return a report's reference time: `now` if given, otherwise the latest signal time, for reproducibility."""
    return (
        filter_signals(events).agg(F.max("event_ts")).scalar()
        if now is None
        else timestamp_ntz_lit(now)
    )


def get_reference_hour(events: DataFrame, now: datetime | None = None) -> Column:
    """Return `get_reference_time` truncated to the hour."""
    if now is not None:
        return timestamp_ntz_lit(floor_datetime_to_hour(now))
    return (
        filter_signals(events)
        .agg(F.max("event_ts").alias("now"))
        .select(floor_to_hour("now"))
        .scalar()
    )


def get_date_column(events: DataFrame, time_column: str = "event_ts") -> Column:
    """Return the event or ingestion date, using the stored date column when present to allow data skipping."""
    date_columns = [
        name
        for name, source_column in EVENT_DATE_COLUMNS.items()
        if source_column == time_column and name in events.columns
    ]
    return col(date_columns[0]) if date_columns else to_date(time_column)


def filter_since(
    events: DataFrame, start: Column, time_column: str = "event_ts"
) -> DataFrame:
    """Return events with `time_column` at or after `start`. Scans of a stored table skip earlier dates."""
    return events.where(
        (col(time_column) >= start)
        & (get_date_column(events, time_column) >= to_date(start))
    )


def between(
    events: DataFrame, start: datetime | Column, end: datetime | Column
) -> DataFrame:
    """Return events from `start` to `end`, inclusive. Scans of a stored table skip dates outside the range."""
    end_ts = timestamp_ntz_lit(end)
    return filter_since(events, timestamp_ntz_lit(start)).where(
        (col("event_ts") <= end_ts) & (get_date_column(events) <= to_date(end_ts))
    )
