"""Machine reliability metrics and work order status transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    struct,
    try_divide,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import hours_between
from millwright.functions.values import null_to_label
from millwright.operators.events import is_urgent_order, filter_work_orders
from millwright.operators.history import build_scd2_history
from millwright.operators.time_joins import as_of_join
from millwright.operators.timeline import RunningAggregate, Timeline
from millwright.operators.work_orders import FINISHED_STATUSES


def extract_breakdowns(events: DataFrame) -> DataFrame:
    """Return each breakdown's work order, machine, `opened_ts`, `ended_ts` (null while ongoing) and `repaired_ts`.

    A breakdown starts when an order is reported as open with high priority, whether new, escalated or reopened. It
    ends when the order is next closed (counted as a repair) or cancelled. Repeated reports do not start a new one.
    """
    is_finished = col("status").isin(*FINISHED_STATUSES)
    relevant_events = filter_work_orders(events).where(is_urgent_order() | is_finished)
    status_events = checkpoint_with_metrics(
        relevant_events.select(
            "work_order_id", "machine_id", "event_ts", "status"
        ).distinct()
    ).frame
    end_events = status_events.where(is_finished).withColumn(
        "fact", struct("event_ts", "status")
    )
    joined = as_of_join(
        status_events.where(~is_finished),
        end_events,
        ["work_order_id"],
        "event_ts",
        forward=True,
    )
    breakdowns = joined.groupBy("work_order_id", "machine_id", "fact").agg(
        F.min("event_ts").alias("opened_ts")
    )
    ended_ts = col("fact.event_ts")
    is_repair = col("fact.status") == "closed"
    return breakdowns.withColumns(
        {"ended_ts": ended_ts, "repaired_ts": when(is_repair, ended_ts)}
    ).drop("fact")


def compute_reliability_metrics(events: DataFrame) -> DataFrame:
    """Compute mean time between failures (MTBF), mean time to repair (MTTR) and downtime per machine, in hours.

    Only machines with breakdowns are included (see `extract_breakdowns`). An ongoing breakdown is counted up to the
    latest work order event across all machines. Overlapping downtime is counted once.
    """
    breakdowns = checkpoint_with_metrics(extract_breakdowns(events)).frame
    opened_ts = col("opened_ts")
    reference_ts = filter_work_orders(events).agg(F.max("event_ts")).scalar()
    outages = (
        breakdowns.withColumn("until", coalesce("ended_ts", reference_ts))
        .groupBy("machine_id", "opened_ts")
        .agg(
            count("*").alias("orders"),
            count("repaired_ts").alias("repairs"),
            F.sum(hours_between(opened_ts, col("repaired_ts"))).alias("repair_hours"),
            F.max("until").alias("until"),
            F.max("until").alias("covered_until"),
        )
    )
    timeline = Timeline.of(breakdowns, ["machine_id"], "opened_ts")
    with_prior_end = timeline.accumulate(
        outages, {"covered_until": RunningAggregate(F.max)}, inclusive=False
    )
    non_overlapping_hours = hours_between(
        greatest(opened_ts, "covered_until"), greatest("until", "covered_until")
    )
    return with_prior_end.groupBy("machine_id").agg(
        F.sum("orders").alias("breakdowns"),
        F.sum("repairs").alias("repaired"),
        try_divide(
            hours_between(F.min(opened_ts), F.max(opened_ts)), F.sum("orders") - 1
        ).alias("mean_hours_between"),
        try_divide(F.sum("repair_hours"), F.sum("repairs")).alias(
            "mean_hours_to_repair"
        ),
        F.sum(non_overlapping_hours).alias("downtime_hours"),
    )


def summarise_status_transitions(events: DataFrame) -> DataFrame:
    """Count work order transitions per status pair, with the average and maximum hours spent in `from_status`."""
    status_periods = build_scd2_history(
        filter_work_orders(events), "work_order_id", ["status"]
    ).dropna(subset="valid_to")
    hours = hours_between(col("valid_from"), col("valid_to"))
    transition_keys = [
        null_to_label("state.status").alias("from_status"),
        null_to_label("next_state.status").alias("to_status"),
    ]
    return status_periods.groupBy(*transition_keys).agg(
        count("*").alias("transitions"),
        count_distinct("work_order_id").alias("orders"),
        avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )
