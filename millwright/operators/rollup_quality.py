"""Reconcile the stored hourly rollup with its source events and evaluate lookback windows for late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import HOUR, floor_to_hour
from millwright.functions.values import any_of, is_true, null_to_zero
from millwright.operators.events import filter_signals, filter_since
from millwright.operators.hourly import assign_hourly_buckets, build_hourly_rollup
from millwright.operators.timeline import (
    RunningAggregate,
    add_global_running_aggregates,
)
from millwright.schemas import BUCKET_KEY, BUCKET_MEASURES

AVERAGE_TOLERANCE = 1e-6
LOOKBACK_HOURS = (1, 2, 4, 8, 24, 48)


def reconcile_rollup(events: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return buckets that differ from a recomputed rollup, labelled 'missing', 'stale' or 'orphan' (no signals).

    Hours before the first stored signal was ingested are skipped because their signals have expired.
    """
    first_hour = (
        filter_signals(events)
        .agg(F.min("ingestion_ts").alias("first"))
        .select(floor_to_hour("first"))
        .scalar()
    )
    expected = build_hourly_rollup(filter_since(events, first_hour)).alias("truth")
    stored = hourly.where(col("hour_start") >= first_hour).alias("kept")

    def measure_differs(name: str) -> Column:
        expected_value = col(f"truth.{name}")
        stored_value = col(f"kept.{name}")
        is_mismatch = ~expected_value.eqNullSafe(stored_value)
        return (
            is_mismatch
            & ~is_true(F.abs(expected_value - stored_value) <= AVERAGE_TOLERANCE)
            if name == "avg_value"
            else is_mismatch
        )

    stored_count = col("kept.sample_count")
    expected_count = col("truth.sample_count")
    finding = (
        when(stored_count.isNull(), "missing")
        .when(expected_count.isNull(), "orphan")
        .when(any_of(measure_differs(name) for name in BUCKET_MEASURES), "stale")
    )
    return (
        expected.join(stored, list(BUCKET_KEY), "full")
        .withColumn("finding", finding)
        .select(
            *BUCKET_KEY,
            "finding",
            stored_count.alias("stored_count"),
            expected_count.alias("true_count"),
        )
        .where(col("finding").isNotNull())
    )


def count_lookback_misses(
    events: DataFrame, lookback_hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """For each lookback, count the signals and buckets that an incremental run after every load would have missed.

    A load is the set of signals sharing a `created_at`. A bucket is missed if its most recently ingested signal was
    outside the lookback window of the last load that added to it.
    """
    signals = assign_hourly_buckets(events)
    loads = signals.groupBy("created_at").agg(F.max("ingestion_ts").alias("mark"))
    watermarks = checkpoint_with_metrics(
        add_global_running_aggregates(
            loads, "created_at", {"mark": RunningAggregate(F.max)}
        )
    )
    watermark_lag = col("mark") - col("ingestion_ts")

    def count_missed(hours: int) -> Column:
        return count_if(col("behind") > hours * HOUR)

    buckets = (
        signals.join(watermarks.lookup(), "created_at")
        .withColumn("behind", watermark_lag)
        .groupBy(*BUCKET_KEY)
        .agg(
            count("*").alias("signals"),
            *(F.max(name).alias(name) for name in ("ingestion_ts", "mark")),
            *(count_missed(hours).alias(f"missed_{hours}") for hours in lookback_hours),
        )
        .withColumn("behind", watermark_lag)
    )
    candidates = [
        struct(
            lit(hours).alias("lookback_hours"),
            null_to_zero(F.sum("signals")).alias("signals"),
            null_to_zero(F.sum(f"missed_{hours}")).alias("missed_signals"),
            count("*").alias("buckets"),
            count_missed(hours).alias("missed_buckets"),
        )
        for hours in lookback_hours
    ]
    return buckets.agg(array(*candidates).alias("candidates")).select(
        inline("candidates")
    )
