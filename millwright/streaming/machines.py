"""Streaming jobs that maintain machine views from validated events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.functions.time import (
    DAY,
    EPOCH,
    HOUR,
    collect_epoch_days,
    epoch_hours,
    floor_time,
    floor_to_hour,
    is_in_epoch_days,
    timestamp_ntz_lit,
)
from millwright.functions.values import is_true
from millwright.operators.events import VIBRATION, filter_readings, filter_signals
from millwright.operators.machines import INACTIVITY_THRESHOLD, rank_by_vibration
from millwright.sources.keyed import stored
from millwright.sources.layouts import TableSpec, day_of
from millwright.sources.store import Store
from millwright.streaming.runner import StreamJob

_TOTAL_COLUMNS = {"readings": "bigint", "total": "double"}
VIBRATION_HOURS = TableSpec(
    "vibration_hours",
    {"machine_id": "string", "hour_start": "timestamp_ntz", **_TOTAL_COLUMNS},
    key=("machine_id", "hour_start"),
    partition="day",
    derived={"day": day_of("hour_start")},
    origin={"epoch": "bigint"},
)
TOP_VIBRATION_MACHINES = TableSpec(
    "vibration_leaders",
    {
        "window_end": "timestamp_ntz",
        "rank": "int",
        "machine_id": "string",
        "avg_vibration": "double",
        "sample_count": "bigint",
    },
    key=("window_end", "rank"),
    partition="day",
    derived={"day": day_of("window_end")},
)
# A session has no signal gap over the inactivity threshold; `resumed_ts` is the start of the machine's next session.
ACTIVITY_SESSIONS = TableSpec(
    "active_spells",
    {
        "machine_id": "string",
        "first_signal_ts": "timestamp_ntz",
        "last_signal_ts": "timestamp_ntz",
        "resumed_ts": "timestamp_ntz",
        "is_alert": "boolean",
    },
    key=("machine_id", "first_signal_ts"),
    partition="day",
    derived={"day": day_of("first_signal_ts")},
)


def vibration_leaders_job(store: Store, events: DataFrame, count: int = 5) -> StreamJob:
    """Build a job that maintains `TOP_VIBRATION_MACHINES`, ranked by average vibration over 24 hours, sliding hourly.

    Each reading updates one hourly total instead of 24 windows. Each total records the last epoch that updated it,
    which makes replays idempotent. Only windows near the changed hours are re-ranked.
    """
    hourly_table = store.table(VIBRATION_HOURS)
    rankings_table = store.table(TOP_VIBRATION_MACHINES)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        aggregations = [F.count("*").alias("readings"), F.sum("value").alias("total")]
        batch_totals = checkpoint_with_metrics(
            batch_df.groupBy("machine_id", "hour_start").agg(*aggregations),
            days=collect_epoch_days("hour_start"),
            first=F.min("hour_start"),
            last=F.max("hour_start"),
        )
        if not batch_totals.rows:
            return
        days = set(batch_totals.facts["days"])
        updated_totals = {name: stored(name) + col(name) for name in _TOTAL_COLUMNS}
        hourly_table.upsert(
            batch_totals.frame.withColumn("epoch", lit(epoch_id)),
            when=col("epoch") > stored("epoch"),
            update={**updated_totals, "epoch": col("epoch")},
        )

        window_end = col("window_end")
        end_days = days | {day + 1 for day in days}
        first_end = timestamp_ntz_lit(batch_totals.facts["first"]) + HOUR
        last_end = timestamp_ntz_lit(batch_totals.facts["last"]) + DAY
        hourly_df = hourly_table.read().where(
            is_in_epoch_days(col("day"), end_days | {day - 1 for day in days})
        )
        is_affected = window_end.between(first_end, last_end) & is_in_epoch_days(
            to_date(window_end), end_days
        )
        rankings_table.put(
            rank_by_vibration(
                _compute_sliding_averages(hourly_df).where(is_affected),
                "window_end",
                count,
            )
        )

    vibration_df = filter_readings(events, VIBRATION).select(
        "machine_id", floor_to_hour("event_ts").alias("hour_start"), "value"
    )
    return StreamJob("vibration-leaders", store, vibration_df, process_batch)


def _compute_sliding_averages(hourly_df: DataFrame) -> DataFrame:
    """Compute 24-hour sliding averages from hourly totals, filling in missing hours while the window has readings."""
    machine_window = Window.partitionBy("machine_id")
    hour = col("hour")
    filled_df = (
        hourly_df.withColumn("hour", epoch_hours(col("hour_start")))
        .withColumn(
            "until", least(lead(hour).over(machine_window.orderBy(hour)) - 1, hour + 23)
        )
        .withColumn("last_hour", explode(sequence(hour, "until")))
    )
    sliding_window = machine_window.orderBy("last_hour").rangeBetween(-23, 0)
    count, total = (
        F.sum(when(col("last_hour") == hour, col(name))).over(sliding_window)
        for name in _TOTAL_COLUMNS
    )
    return filled_df.select(
        "machine_id",
        (timestamp_ntz_lit(EPOCH) + lit(HOUR) * (col("last_hour") + 1)).alias(
            "window_end"
        ),
        (total / count).alias("avg_vibration"),
        count.alias("sample_count"),
    )


def quiet_alerts_job(
    store: Store, events: DataFrame, silence: timedelta = INACTIVITY_THRESHOLD
) -> StreamJob:
    """Build a job that maintains `ACTIVITY_SESSIONS` and alerts on gaps between sessions and ongoing inactivity.

    New signals are merged into the stored sessions, so a late signal can shorten, split or remove a gap. Sessions
    whose following gap ended before the micro-batch's earliest signal cannot change and are skipped.
    """
    sessions_table = store.table(ACTIVITY_SESSIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bounds = [
            F.min("event_ts").alias("first_signal_ts"),
            F.max("event_ts").alias("last_signal_ts"),
        ]
        intervals_df = (
            batch_df.groupBy("machine_id", "period").agg(*bounds).drop("period")
        )
        new_intervals = checkpoint_with_metrics(
            intervals_df,
            earliest=F.min("first_signal_ts"),
            latest=F.max("last_signal_ts"),
        )
        if not new_intervals.rows:
            return
        may_change = isnull("resumed_ts") | (
            col("resumed_ts") >= timestamp_ntz_lit(new_intervals.facts["earliest"])
        )
        changes_df = _compute_session_changes(
            sessions_table.read().where(may_change), new_intervals, silence
        )
        sessions_table.put(changes_df, delete=~col("begins"))

    # A bucket of length `silence` cannot contain a longer gap, so only its first and last signals are needed.
    signals_df = filter_signals(events).select(
        "machine_id", floor_time("event_ts", silence).alias("period"), "event_ts"
    )
    return StreamJob("quiet-alerts", store, signals_df, process_batch)


def _compute_session_changes(
    existing_df: DataFrame, new_intervals: CheckpointedFrame, silence: timedelta
) -> DataFrame:
    """Return new and changed sessions, plus existing ones that were merged into an earlier session (`begins` is false).

    Each machine has at most one row per time bucket regardless of signal volume, so window partitions stay small.
    """
    state = struct("last_signal_ts", "resumed_ts", "is_alert")
    intervals_df = (
        existing_df.select(*new_intervals.frame.columns, state.alias("known_state"))
        .unionByName(new_intervals.frame, allowMissingColumns=True)
        .repartition("machine_id")
        .groupBy("machine_id", "first_signal_ts")
        .agg(
            F.max("last_signal_ts").alias("last_signal_ts"),
            F.max("known_state").alias("known_state"),
        )
    )
    machine_window = Window.partitionBy("machine_id")
    preceding_window = machine_window.orderBy("first_signal_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged_df = intervals_df.withColumns(
        {
            "heard_before": F.max("last_signal_ts").over(preceding_window),
            "heard_last": F.max("last_signal_ts").over(machine_window),
        }
    ).withColumn(
        "begins", ~is_true(col("first_signal_ts") <= col("heard_before") + silence)
    )

    session_start_window = Window.partitionBy("machine_id", "begins").orderBy(
        "first_signal_ts"
    )
    max_event_ts = greatest(
        existing_df.agg(F.max("last_signal_ts")).scalar(),
        timestamp_ntz_lit(new_intervals.facts["latest"]),
    )
    sessions_df = flagged_df.withColumns(
        {
            "last_signal_ts": coalesce(
                lead("heard_before").over(session_start_window), "heard_last"
            ),
            "resumed_ts": lead("first_signal_ts").over(session_start_window),
        }
    ).withColumn(
        "is_alert",
        coalesce("resumed_ts", max_event_ts) > col("last_signal_ts") + silence,
    )
    is_changed = ~state.eqNullSafe(col("known_state"))
    return sessions_df.where(
        when(col("begins"), is_changed).otherwise(isnotnull("known_state"))
    )


def quiet_alerts(store: Store) -> DataFrame:
    """Return the alerts raised by `quiet_alerts_job`. `resumed_ts` is null while the machine is still inactive."""
    return (
        store.table(ACTIVITY_SESSIONS)
        .read()
        .where("is_alert")
        .select("machine_id", "last_signal_ts", "resumed_ts")
    )
