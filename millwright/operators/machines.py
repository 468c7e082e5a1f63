"""Machine-level operational queries: vibration rankings, inactivity detection and health snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    expr,
    grouping,
    row_number,
    when,
)

from millwright.functions.time import HOUR, timestamp_ntz_lit
from millwright.functions.values import is_finite, is_true, null_to_label, null_to_zero
from millwright.operators.events import (
    VIBRATION,
    between,
    is_signal,
    get_reference_time,
    filter_readings,
    filter_signals,
    filter_since,
)
from millwright.operators.metadata import ATTRIBUTES, get_latest_metadata
from millwright.operators.work_orders import count_urgent_orders

INACTIVITY_THRESHOLD = HOUR
ALL_LABEL = "(all)"


def get_top_machines(
    events: DataFrame,
    *,
    now: datetime | None = None,
    metric: str = VIBRATION,
    hours: float = 24,
    count: int = 5,
) -> DataFrame:
    """Return the top `count` machines by average `metric` over the last `hours`, in descending order.

    A machine whose readings are all null has a null average and sorts first so that it is not overlooked.
    """
    recent = filter_since(
        filter_signals(events).where(col("metric") == metric),
        get_reference_time(events, now) - hours * HOUR,
    )
    averages = recent.groupBy("machine_id").agg(
        avg("value").alias("average"), F.count("*").alias("sample_count")
    )
    ranked = averages.orderBy(desc_nulls_first("average"), "machine_id").limit(count)
    return ranked.withColumnRenamed("average", f"avg_{metric}")


def get_top_vibration_by_factory(
    events: DataFrame, *, now: datetime | None = None, hours: float = 24, count: int = 5
) -> DataFrame:
    """Return the top `count` machines per factory by average vibration over the last `hours`."""
    recent = filter_since(
        filter_readings(events, VIBRATION),
        get_reference_time(events, now) - hours * HOUR,
    )
    averages = recent.groupBy("machine_id").agg(
        avg("value").alias("avg_vibration"), F.count("*").alias("sample_count")
    )
    factories = get_latest_metadata(
        events.where(col("factory_id").isNotNull()), "factory_id"
    )
    with_factory = averages.join(factories, "machine_id", "left").withColumn(
        "factory_id", null_to_label("factory_id")
    )
    return rank_by_vibration(with_factory, "factory_id", count)


def rank_by_vibration(averages: DataFrame, group_key: str, count: int) -> DataFrame:
    """Return the top `count` machines per group by vibration. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_key).orderBy(desc("avg_vibration"), "machine_id")
    )
    ranked = averages.select(
        group_key, rank.alias("rank"), "machine_id", "avg_vibration", "sample_count"
    )
    return ranked.where(col("rank") <= count)


def find_inactive_machines(
    events: DataFrame,
    *,
    now: datetime | None = None,
    threshold: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Return machines whose last signal is older than `threshold`, most recently active first."""
    last_signals = (
        filter_signals(events)
        .groupBy("machine_id")
        .agg(F.max("event_ts").alias("last_signal_ts"))
    )
    reference_ts = (
        last_signals.agg(F.max("last_signal_ts")).scalar()
        if now is None
        else timestamp_ntz_lit(now)
    )
    inactive = last_signals.where(col("last_signal_ts") < reference_ts - threshold)
    return inactive.orderBy(desc("last_signal_ts"), "machine_id")


def get_signal_history(
    events: DataFrame,
    machine_id: str,
    metric: str,
    start: datetime | Column,
    end: datetime | Column,
) -> DataFrame:
    """Return a machine's readings of `metric` between `start` and `end`, inclusive.

    The arguments are bound as values and pushed down to the scan; they are never interpolated into SQL text.
    """
    series = filter_signals(events).where(
        (col("machine_id") == machine_id) & (col("metric") == metric)
    )
    return between(series, start, end).select(
        "event_id", "sensor_id", "event_ts", "ingestion_ts", "value", "unit"
    )


def build_health_snapshot(
    events: DataFrame, dead_letters: DataFrame, *, now: datetime | None = None
) -> DataFrame:
    """Build one dashboard row per machine. Each input is aggregated by machine before the join."""
    reference_ts = get_reference_time(events, now)
    is_recent_vibration = (
        is_signal()
        & (col("metric") == VIBRATION)
        & is_finite("value")
        & (col("event_ts") >= reference_ts - 24 * HOUR)
    )
    machines = events.groupBy("machine_id").agg(
        F.max(when(is_signal(), col("event_ts"))).alias("last_signal_ts"),
        avg(when(is_recent_vibration, col("value"))).alias("avg_vibration"),
    )
    dead_letter_counts = dead_letters.groupBy("machine_id").agg(
        F.count("*").alias("dead_letters")
    )
    return (
        machines.join(get_latest_metadata(events, *ATTRIBUTES), "machine_id", "left")
        .join(count_urgent_orders(events), "machine_id", "left")
        .join(dead_letter_counts, "machine_id", "left")
        .select(
            "machine_id",
            *ATTRIBUTES,
            "last_signal_ts",
            is_true(col("last_signal_ts") < reference_ts - INACTIVITY_THRESHOLD).alias(
                "is_quiet"
            ),
            "avg_vibration",
            null_to_zero("open_high_priority_count").alias("open_high_orders"),
            null_to_zero("dead_letters").alias("dead_letters"),
        )
    )


def compute_metric_subtotals(events: DataFrame) -> DataFrame:
    """Compute per-metric statistics at line, factory and company level, using the tags on the signals.

    Readings are pre-aggregated by machine, so the grouping sets and distinct counts process only those aggregates.
    """
    location_columns = [
        null_to_label("factory_id").alias("factory_id"),
        null_to_label("line_id").alias("line_id"),
    ]
    partial_aggs = [
        expr(f"{name}(value) AS {name}") for name in ("count", "sum", "min", "max")
    ]
    machine_stats = (
        filter_readings(events)
        .groupBy("metric", *location_columns, "machine_id")
        .agg(*partial_aggs)
    )
    grouping_sets = [
        ["metric", "factory_id", "line_id"],
        ["metric", "factory_id"],
        ["metric"],
    ]
    level = (
        when(grouping("factory_id") == 1, "total")
        .when(grouping("line_id") == 1, "factory")
        .otherwise("line")
    )
    measures = {
        "sample_count": F.sum("count"),
        "machines": count_distinct("machine_id"),
        "avg_value": F.sum("sum") / F.sum("count"),
        "min_value": F.min("min"),
        "max_value": F.max("max"),
    }
    subtotals = machine_stats.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return subtotals.select(
        "metric", "level", "factory_id", "line_id", *measures
    ).fillna(ALL_LABEL)
