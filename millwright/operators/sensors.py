"""Sensor fault detection: flatlines, reporting gaps, clock faults and mixed units."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import (
    DAY,
    SECOND,
    floor_to_hour,
    micros_to_units,
    micros_between,
)
from millwright.functions.values import is_true
from millwright.operators.events import filter_readings, filter_signals
from millwright.operators.skew import aggregate_matching_keys
from millwright.operators.timeline import RunningAggregate, Timeline


def detect_flatlines(events: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least `min_readings` consecutive identical values per sensor and metric.

    Runs are detected within each time slice. Only runs at a slice boundary can continue into the next slice, so
    only those are merged.
    """
    series_keys = ["machine_id", "sensor_id", "metric"]
    readings = (
        filter_readings(events)
        .dropna(subset="sensor_id")
        .select(*series_keys, "event_ts", "event_id", "value")
    )
    timeline = Timeline.of(readings, series_keys, "event_ts", tie="event_id")

    slice_window = Window.partitionBy(*timeline.slice_keys).orderBy(
        "event_ts", "event_id"
    )
    numbered = timeline.sliced(readings).withColumns(
        {
            "position": F.sum(lit(1)).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "before": lag("value").over(slice_window),
            "after": lead("value").over(slice_window),
        }
    )
    is_run_start, is_run_end = (
        ~col(neighbour).eqNullSafe(col("value")) for neighbour in ("before", "after")
    )
    # After filtering to the first and last reading of each run, a run starts at the current or previous row.
    current_row = struct("event_ts", "event_id", "position")
    run_bounds = numbered.where(is_run_start | is_run_end).withColumn(
        "start",
        when(is_run_start, current_row).otherwise(lag(current_row).over(slice_window)),
    )
    runs = run_bounds.where(is_run_end).select(
        *series_keys,
        "value",
        "start",
        col("event_ts").alias("end_ts"),
        (col("position") - col("start.position") + 1).alias("readings"),
        (
            col("_slice").isNotNull() & ((col("start.position") == 1) | isnull("after"))
        ).alias("at_edge"),
    )
    meets_min_length = col("readings") >= min_readings
    if timeline.busy:
        runs = _merge_runs_across_slices(
            runs.where(meets_min_length | col("at_edge")), series_keys
        )
    return runs.where(meets_min_length).select(
        col("start.event_id").alias("first_event_id"),
        *series_keys,
        "value",
        col("start.event_ts").alias("start_ts"),
        "end_ts",
        "readings",
    )


def _merge_runs_across_slices(runs: DataFrame, series_keys: list[str]) -> DataFrame:
    """Merge a slice's first run into the previous slice's last if their values match. Interior runs are unchanged."""
    partition_keys = [*series_keys, "inner"]
    runs = runs.withColumn("inner", when(~col("at_edge"), col("start.event_id")))
    run_window = Window.partitionBy(*partition_keys).orderBy("start")
    is_continuation = is_true(
        (col("start.position") == 1) & (lag("value").over(run_window) == col("value"))
    )
    numbered = runs.withColumn("is_new", ~is_continuation).withColumn(
        "run", count_if("is_new").over(run_window)
    )
    return numbered.groupBy(*partition_keys, "run", "value").agg(
        F.min("start").alias("start"),
        F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"),
    )


def detect_reporting_gaps(events: DataFrame, gap_factor: int = 3) -> DataFrame:
    """Compute each sensor's median reporting interval and count the gaps longer than `gap_factor` times the median.

    The median is exact and is computed from the count of each distinct interval. A sensor's intervals sum to its
    lifetime, so there are at most sqrt(2 * lifetime in microseconds) distinct ones, regardless of the reading count.
    """
    signals = filter_signals(events).select("sensor_id", "event_ts").dropna()
    timeline = Timeline.of(signals, ["sensor_id"], "event_ts")
    timestamps = timeline.distinct_times(signals).withColumn(
        "previous", col("event_ts")
    )
    intervals = timeline.accumulate(
        timestamps, {"previous": RunningAggregate(F.max)}, inclusive=False
    ).dropna()
    interval_counts = intervals.groupBy(
        "sensor_id", micros_between(col("previous"), col("event_ts")).alias("micros")
    ).count()

    sensor_window = Window.partitionBy("sensor_id")
    is_at_least_median = 2 * F.sum("count").over(
        sensor_window.orderBy("micros")
    ) >= F.sum("count").over(sensor_window)
    interval_counts = interval_counts.withColumn(
        "usual", when(is_at_least_median, col("micros"))
    )
    interval_counts = interval_counts.withColumn(
        "usual", F.min("usual").over(sensor_window)
    )
    is_gap = col("micros") > gap_factor * col("usual")
    return interval_counts.groupBy("sensor_id").agg(
        F.sum("count").alias("intervals"),
        micros_to_units(F.min("usual"), SECOND).alias("usual_seconds"),
        F.sum(when(is_gap, col("count")).otherwise(0)).alias("gap_count"),
        micros_to_units(F.max("micros"), SECOND).alias("longest_seconds"),
    )


def detect_clock_faults(
    events: DataFrame, reset_threshold: timedelta = 365 * DAY
) -> DataFrame:
    """Find sensors with faulty clocks, whose readings are assigned to the wrong hourly buckets.

    A clock is ahead if a signal's event time is after its ingestion time. It is considered reset if the event time
    precedes ingestion by more than `reset_threshold`, which is too long to be a delivery delay.
    """
    event_ts = col("event_ts")
    ingestion_ts = col("ingestion_ts")
    is_ahead = event_ts > ingestion_ts
    is_reset = event_ts < ingestion_ts - reset_threshold
    sensors = (
        filter_signals(events)
        .dropna(subset="sensor_id")
        .groupBy("sensor_id")
        .agg(
            count("*").alias("signals"),
            count_if(is_ahead).alias("ahead_signals"),
            micros_to_units(
                F.max(when(is_ahead, micros_between(ingestion_ts, event_ts))), SECOND
            ).alias("most_seconds_ahead"),
            count_if(is_reset).alias("reset_signals"),
            F.max(when(is_ahead | is_reset, ingestion_ts)).alias("last_fault_ts"),
        )
    )
    return sensors.dropna(subset="last_fault_ts")


def detect_mixed_units(events: DataFrame) -> DataFrame:
    """Find machines that report a metric in multiple units, and count the hourly buckets that mix units."""
    series_keys = ["machine_id", "metric"]
    signals = filter_signals(events).dropna(subset=["metric", "unit"])
    unit_counts = (
        signals.groupBy(*series_keys, "unit")
        .count()
        .withColumn("kinds", count("*").over(Window.partitionBy(*series_keys)))
    )
    mixed_series = checkpoint_with_metrics(unit_counts.where(col("kinds") > 1))

    unit_summary = mixed_series.frame.groupBy(*series_keys).agg(
        sort_array(collect_list("unit")).alias("units"),
        F.min(struct(-col("count"), "unit"))["unit"].alias("main_unit"),
        (F.sum("count") - F.max("count")).alias("other_signals"),
    )
    with_hour = signals.withColumn("hour", floor_to_hour("event_ts"))
    hourly_units = aggregate_matching_keys(
        with_hour, mixed_series, series_keys, [count("*")], by=["hour", "unit"]
    )
    hourly_unit_counts = hourly_units.groupBy(*series_keys, "hour").count()
    return unit_summary.join(
        hourly_unit_counts.groupBy(*series_keys).agg(
            count_if(col("count") > 1).alias("mixed_hours")
        ),
        series_keys,
    )
