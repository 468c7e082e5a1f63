"""Hourly signal rollups. Each bucket is keyed by machine, metric and clock hour of event time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lower,
    to_date,
    trim,
    try_divide,
    when,
)

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.functions.time import (
    HOUR,
    collect_epoch_days,
    floor_to_hour,
    is_in_epoch_days,
    timestamp_ntz_lit,
)
from millwright.operators.events import get_date_column, filter_signals, filter_since
from millwright.operators.skew import aggregate_matching_keys
from millwright.operators.units import standardize_units
from millwright.schemas import BUCKET_KEY

ALLOWED_LATENESS = 2 * HOUR


def assign_hourly_buckets(events: DataFrame) -> DataFrame:
    """Return signals with a non-null metric, adding their bucket's `hour_start`."""
    return (
        filter_signals(events)
        .where(col("metric").isNotNull())
        .withColumn("hour_start", floor_to_hour("event_ts"))
    )


def bucket_measures() -> list[Column]:
    """Return the aggregate expressions computed over each bucket's signals."""
    return [
        count("*").alias("sample_count"),
        avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("event_ts").alias("last_event_ts"),
    ]


def merged_measures() -> list[Column]:
    """Return aggregates that combine `bucket_measures` across buckets. Averages are weighted by sample count."""
    weight = when(col("avg_value").isNotNull(), col("sample_count"))
    return [
        F.sum("sample_count").alias("sample_count"),
        try_divide(F.sum(col("avg_value") * weight), F.sum(weight)).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("last_event_ts").alias("last_event_ts"),
    ]


def build_hourly_rollup(events: DataFrame) -> DataFrame:
    """Aggregate signals into one row per non-empty hourly bucket."""
    return assign_hourly_buckets(events).groupBy(*BUCKET_KEY).agg(*bucket_measures())


def build_standardised_rollup(events: DataFrame) -> DataFrame:
    """Build an hourly rollup with comparable buckets: standard units, lowercase metric names and no fault codes."""
    standardised = standardize_units(events.withColumn("metric", lower(trim("metric"))))
    return build_hourly_rollup(
        standardised.withColumn("value", col("standard_value")).dropna(subset="value")
    )


def high_water_mark(
    events: DataFrame, watermark_hint: datetime | None = None
) -> datetime | None:
    """Return the latest signal ingestion time. It is derived from the data, so reruns get the same value.

    If `watermark_hint` is given, signals ingested before it are scanned only when there are none at or after it.
    """
    recent_signals = filter_signals(
        filter_since(events, timestamp_ntz_lit(watermark_hint), "ingestion_ts")
        if watermark_hint
        else events
    )
    return recent_signals.agg(F.max("ingestion_ts")).first()[0] or (
        watermark_hint and high_water_mark(events)
    )


def get_affected_buckets(events: DataFrame) -> CheckpointedFrame:
    """Return the distinct bucket keys for these events, with the buckets' dates in `facts["days"]`."""
    return checkpoint_with_metrics(
        assign_hourly_buckets(events).select(*BUCKET_KEY).distinct(),
        days=collect_epoch_days("hour_start"),
    )


def recompute_buckets(
    events: DataFrame,
    buckets: CheckpointedFrame,
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Re-aggregate the buckets from `get_affected_buckets` or `find_dirty_buckets`, scanning only their dates."""
    pruned_events = events.where(
        is_in_epoch_days(get_date_column(events), buckets.facts["days"])
    )
    return aggregate_matching_keys(
        assign_hourly_buckets(pruned_events),
        buckets,
        BUCKET_KEY,
        measures or bucket_measures(),
    )


def find_dirty_buckets(
    events: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    watermark_hint: datetime | None = None,
) -> CheckpointedFrame:
    """Return buckets of any age that have a signal ingested no more than `lateness` before the high-water mark.

    The result's `facts` hold the bucket dates (`days`) and the high-water mark (`mark`). `watermark_hint` never changes
    the result, but an accurate hint lets the scan skip older ingestion dates instead of reading every signal.
    """
    if watermark_hint is None:
        return _get_buckets_near_watermark(events, high_water_mark(events), lateness)
    candidates = _get_buckets_near_watermark(events, watermark_hint, lateness)
    return (
        candidates
        if candidates.facts["mark"] == watermark_hint
        else find_dirty_buckets(events, lateness, candidates.facts["mark"])
    )


def _get_buckets_near_watermark(
    events: DataFrame, watermark: datetime | None, lateness: timedelta
) -> CheckpointedFrame:
    """Return buckets with a signal ingested at or after `watermark - lateness`.

    Signals with a null metric are kept because they advance the high-water mark. Their null join keys never match.
    """
    recent_signals = filter_since(
        filter_signals(events), timestamp_ntz_lit(watermark) - lateness, "ingestion_ts"
    )
    latest_ingestion = F.max("ingestion_ts").alias("latest")
    buckets = (
        recent_signals.withColumn("hour_start", floor_to_hour("event_ts"))
        .groupBy(*BUCKET_KEY)
        .agg(latest_ingestion)
    )
    return checkpoint_with_metrics(
        buckets, days=collect_epoch_days("hour_start"), mark=F.max("latest")
    )


def build_dirty_bucket_report(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Report the dirty buckets the next incremental run would recompute, with their recent and total signal counts."""
    dirty_buckets = find_dirty_buckets(events, lateness)
    watermark = timestamp_ntz_lit(dirty_buckets.facts["mark"])
    is_recent = col("ingestion_ts") >= watermark - lateness
    counts = [
        count_if(is_recent).alias("recent_signals"),
        count("*").alias("all_signals"),
    ]
    return recompute_buckets(events, dirty_buckets, counts).withColumns(
        {"high_water_mark": watermark, "reprocess_from": watermark - lateness}
    )


def build_daily_rollup(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly buckets into one row per machine, metric and day."""
    by_day = hourly.groupBy("machine_id", "metric", to_date("hour_start").alias("day"))
    return by_day.agg(count("*").alias("hour_count"), *merged_measures())
