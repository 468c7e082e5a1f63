"""Repair rejected rows using existing data. Readings, event ids and timestamps are never fabricated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lower,
    rpad,
    size,
    trim,
    when,
)

from millwright import schemas
from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import HOUR, from_epoch_micros, parse_timestamp
from millwright.functions.values import empty_to_null, is_true, get_matching_names
from millwright.operators.events import filter_signals, filter_work_orders
from millwright.operators.skew import aggregate_matching_keys

# How far a repaired event time may exceed the ingestion time, to allow for clock skew.
CLOCK_TOLERANCE = HOUR


def repair_messages(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Repair raw messages where possible and list the changed fields in `repairs`.

    - `source`: trimmed and lowercased; if missing, inferred when the populated fields match exactly one source.
    - `machine_id`: filled in if the stored `events` map the row's sensor or work order to exactly one machine.
    - `metric`: filled in if the stored `events` map the row's sensor to exactly one metric, ignoring case.
    - `event_ts` and `ingestion_ts`: parsed from padded timestamps or Unix time in seconds or milliseconds, unless
      the event time would exceed the ingestion time by more than `CLOCK_TOLERANCE`.
    """
    sensor_events = filter_signals(events).withColumn("metric", lower("metric"))
    lookups = [
        (
            _get_unambiguous_values(
                sensor_events, messages, "sensor_id", "machine_id", "metric"
            ),
            "sensor_id",
        ),
        (
            _get_unambiguous_values(
                filter_work_orders(events), messages, "work_order_id", "machine_id"
            ),
            "work_order_id",
        ),
    ]
    enriched = messages
    for lookup_table, join_key in lookups:
        enriched = enriched.join(
            checkpoint_with_metrics(lookup_table).lookup(), join_key, "left"
        )

    event_ts, ingestion_ts = (
        _repair_timestamp(name) for name in schemas.EVENT_TIMESTAMP_COLUMNS
    )
    is_plausible = event_ts <= ingestion_ts + CLOCK_TOLERANCE
    source = _repair_source()
    machine_id = coalesce("machine_id_of_sensor_id", "machine_id_of_work_order_id")
    replacements = {
        "source": when(~is_true(col("source").isin(*schemas.SOURCES)), source),
        "machine_id": when(_is_null_or_empty("machine_id"), machine_id),
        "event_ts": when(
            isnull(parse_timestamp("event_ts")) & is_plausible, event_ts.cast("string")
        ),
        "ingestion_ts": when(
            isnull(parse_timestamp("ingestion_ts")) & is_plausible,
            ingestion_ts.cast("string"),
        ),
        "metric": when(
            _is_null_or_empty("metric") & (source == schemas.SIGNAL),
            col("metric_of_sensor_id"),
        ),
    }
    with_replacements = enriched.withColumns(
        {f"new_{name}": value for name, value in replacements.items()}
    )
    repaired = with_replacements.withColumns(
        {name: coalesce(f"new_{name}", name) for name in replacements}
    )
    repaired_fields = get_matching_names(
        {name: isnotnull(f"new_{name}") for name in replacements}
    )
    return repaired.select(*messages.columns, repaired_fields.alias("repairs"))


def _get_unambiguous_values(
    events: DataFrame, messages: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Return `<column>_of_<key>` per `key` in `messages`, null unless its events have one distinct non-null value."""
    message_keys = checkpoint_with_metrics(messages.select(key).dropna().distinct())
    distinct_values = aggregate_matching_keys(
        events, message_keys, [key], [count("*")], by=columns
    )
    unambiguous_values = [
        when(F.min(name) == F.max(name), F.min(name)).alias(f"{name}_of_{key}")
        for name in columns
    ]
    return distinct_values.groupBy(key).agg(*unambiguous_values)


def _is_null_or_empty(name: str) -> Column:
    return isnull(empty_to_null(name))


def _repair_source() -> Column:
    normalised = lower(trim("source"))
    candidate_sources = get_matching_names(
        {
            schemas.SIGNAL: ~_is_null_or_empty("sensor_id")
            | ~_is_null_or_empty("metric"),
            schemas.METADATA: ~_is_null_or_empty("machine_type"),
            schemas.WORK_ORDER: ~_is_null_or_empty("work_order_id"),
        }
    )
    can_infer = _is_null_or_empty("source") & (size(candidate_sources) == 1)
    return when(normalised.isin(*schemas.SOURCES), normalised).when(
        can_infer, get(candidate_sources, 0)
    )


def _repair_timestamp(name: str) -> Column:
    text = trim(name)
    unix_micros = when(
        text.rlike(r"\A\d{10}(\d{3})?\z"), rpad(text, 16, "0").try_cast("bigint")
    )
    return coalesce(parse_timestamp(text), from_epoch_micros(unix_micros))
