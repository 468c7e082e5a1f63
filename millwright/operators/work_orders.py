"""Maintenance work order analytics. The feed has one row each time an order is updated or its state is resent."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_sub,
    desc,
    explode,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    to_date,
    try_divide,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import DAY, MICROSECOND, hours_between
from millwright.functions.values import is_true, null_to_label, null_to_zero
from millwright.operators.events import (
    EVENT_ORDER,
    VIBRATION,
    event_order_struct,
    is_urgent_order,
    filter_readings,
    filter_work_orders,
)
from millwright.operators.quantiles import exact_median
from millwright.operators.time_joins import as_of_join, aggregate_over_ranges

STATE_COLUMNS = ("machine_id", "status", "priority")
UNFINISHED_STATUSES = ("open", "in_progress")
FINISHED_STATUSES = ("closed", "cancelled")


def count_urgent_orders(events: DataFrame) -> DataFrame:
    """Count the distinct orders per machine that were ever reported as open with high priority."""
    order_count = count_distinct("work_order_id").alias("open_high_priority_count")
    return events.where(is_urgent_order()).groupBy("machine_id").agg(order_count)


def find_machines_with_urgent_orders(events: DataFrame) -> DataFrame:
    """Return machines with more than one order ever open at high priority, sorted by descending count."""
    counts = count_urgent_orders(events).where(col("open_high_priority_count") > 1)
    return counts.orderBy(desc("open_high_priority_count"), "machine_id")


def get_latest_order_states(events: DataFrame) -> DataFrame:
    """Return the latest state of each order, with the timestamps and id of its source event."""
    latest = (
        filter_work_orders(events)
        .groupBy("work_order_id")
        .agg(F.max(event_order_struct(*STATE_COLUMNS)).alias("latest"))
    )
    return latest.select("work_order_id", "latest.*")


def find_machines_with_current_urgent_orders(states: DataFrame) -> DataFrame:
    """Return machines with more than one currently open high-priority order, along with those order ids.

    `states` comes from `get_latest_order_states` and has one row per order, so only matching order ids are collected.
    """
    urgent_orders = states.where(
        (col("status") == "open") & (col("priority") == "high")
    )
    machines = urgent_orders.groupBy("machine_id").agg(
        F.count("*").alias("open_high_priority_count"),
        sort_array(collect_list("work_order_id")).alias("work_order_ids"),
    )
    return machines.where(col("open_high_priority_count") > 1)


def get_latest_status(events: DataFrame) -> DataFrame:
    """Return each order's current state, first opened timestamp and row count."""
    orders = (
        filter_work_orders(events)
        .groupBy("work_order_id")
        .agg(
            F.max(event_order_struct(*STATE_COLUMNS)).alias("latest"),
            F.min(when(col("status") == "open", col("event_ts"))).alias("opened_ts"),
            F.count("*").alias("row_count"),
        )
    )
    return orders.select(
        "work_order_id",
        *(f"latest.{name}" for name in STATE_COLUMNS),
        col("latest.event_ts").alias("status_ts"),
        is_true(col("latest.status") == "open").alias("is_open"),
        "opened_ts",
        "row_count",
    )


def compute_lifecycles(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first 'open' event's `opened_ts` and `priority` per key, and the first `closed_ts` at or after it."""
    status_events = filter_work_orders(events).where(
        col("status").isin("open", "closed")
    )
    history = checkpoint_with_metrics(
        status_events.select(*keys, *EVENT_ORDER, "status", "priority")
    ).frame
    first_event = F.min(event_order_struct("priority")).alias("first")
    open_events = history.where(col("status") == "open").groupBy(*keys).agg(first_event)
    close_events = history.where(col("status") == "closed").withColumn(
        "fact", col("event_ts")
    )
    matched = as_of_join(
        open_events.select(*keys, "first.event_ts", "first.priority"),
        close_events,
        keys,
        "event_ts",
        forward=True,
    )
    return matched.withColumnsRenamed({"event_ts": "opened_ts", "fact": "closed_ts"})


def compute_time_to_close(events: DataFrame) -> DataFrame:
    """Return opened and closed order counts and hours-to-close statistics, grouped by priority at opening."""
    hours = hours_between(col("opened_ts"), col("closed_ts")).alias("hours")
    durations = compute_lifecycles(events, ["work_order_id"]).select(
        null_to_label("priority").alias("priority"), hours
    )
    orders = checkpoint_with_metrics(durations).frame
    stats = orders.groupBy("priority").agg(
        F.count("*").alias("opened_orders"),
        F.count("hours").alias("closed_orders"),
        avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )
    medians = exact_median(orders.dropna(), ["priority"], "hours").withColumnRenamed(
        "median", "median_hours"
    )
    return stats.join(medians, "priority", "left").select(
        "priority",
        "opened_orders",
        "closed_orders",
        "avg_hours",
        "median_hours",
        "max_hours",
    )


def compute_daily_backlog(events: DataFrame) -> DataFrame:
    """Count unfinished orders per priority at the end of each day that has work order events.

    Each order emits +1 on the day it enters a state and -1 on the day it leaves. The backlog is the running sum of
    these deltas, which avoids exploding each order over its lifetime. Both window specs see one row per key and day.
    """
    order_events = filter_work_orders(events).withColumn("day", to_date("event_ts"))
    last_state = F.max(event_order_struct("status", "priority")).alias("state")
    daily_states = checkpoint_with_metrics(
        order_events.groupBy("work_order_id", "day").agg(last_state)
    ).frame
    state_intervals = daily_states.withColumn(
        "until", lead("day").over(Window.partitionBy("work_order_id").orderBy("day"))
    )
    deltas = state_intervals.where(
        col("state.status").isin(*UNFINISHED_STATUSES)
    ).select(
        null_to_label("state.priority").alias("priority"),
        (col("state.status") == "in_progress").cast("int").alias("started"),
        stack(lit(2), "day", lit(1), "until", lit(-1)).alias("day", "step"),
    )
    daily_deltas = (
        deltas.dropna(subset="day")
        .groupBy("priority", "day")
        .agg(
            F.sum("step").alias("backlog"),
            F.sum(col("step") * col("started")).alias("in_progress"),
        )
    )

    days = daily_states.select("day").distinct()
    priority_window = Window.partitionBy("priority").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "backlog": F.sum("backlog").over(priority_window),
            "in_progress": F.sum("in_progress").over(priority_window),
            "last_day": date_sub(lead("day").over(priority_window), 1),
        }
    )
    exploded_day = explode(
        sequence("day", coalesce("last_day", days.agg(F.max("day")).scalar()))
    )
    daily_backlog = running_totals.where(col("backlog") > 0).select(
        exploded_day.alias("day"), "priority", "backlog", "in_progress"
    )
    return daily_backlog.join(days, "day", "left_semi")


def compare_vibration_before_and_after(
    events: DataFrame, span: timedelta = DAY
) -> DataFrame:
    """Summarize vibration per order and machine over the `span` before opening and the `span` after closing."""
    group_cols = ["work_order_id", "machine_id", "opened_ts", "closed_ts"]
    opened_ts = col("opened_ts")
    closed_ts = col("closed_ts")
    bounds = {
        "before": (opened_ts - span, opened_ts - MICROSECOND),
        "after": (closed_ts + MICROSECOND, closed_ts + span),
    }
    range_structs = [
        struct(
            lit(side).alias("side"),
            first_ts.alias("first_ts"),
            last_ts.alias("last_ts"),
        )
        for side, (first_ts, last_ts) in bounds.items()
    ]
    ranges = (
        compute_lifecycles(events, group_cols[:2])
        .select(*group_cols, inline(array(*range_structs)))
        .dropna(subset="first_ts")
    )
    totals = aggregate_over_ranges(
        checkpoint_with_metrics(ranges).frame,
        filter_readings(events, VIBRATION),
        "machine_id",
        span,
    )

    def build_agg_exprs(side: str) -> list[Column]:
        count, total = (
            F.sum(when(col("side") == side, col(name)))
            for name in ("readings", "total")
        )
        return [
            null_to_zero(count).alias(f"{side}_count"),
            try_divide(total, count).alias(f"{side}_avg"),
        ]

    return totals.groupBy(*group_cols).agg(
        *build_agg_exprs("before"), *build_agg_exprs("after")
    )
