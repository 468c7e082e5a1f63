"""Streaming jobs that maintain work order views from validated events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, try_divide

from millwright import schemas
from millwright.checkpoint import CheckpointedFrame, cached, checkpoint_with_metrics
from millwright.functions.time import (
    HOUR,
    collect_epoch_days,
    floor_to_hour,
    is_in_epoch_days,
)
from millwright.operators.events import (
    EVENT_ORDER,
    VIBRATION,
    is_signal,
    is_urgent_order,
    filter_readings,
)
from millwright.operators.time_joins import aggregate_over_ranges
from millwright.operators.work_orders import STATE_COLUMNS, get_latest_order_states
from millwright.session import run_concurrently
from millwright.sources.layouts import TableSpec, day_of
from millwright.sources.store import Store
from millwright.streaming.runner import StreamJob

_ORDER_FIELDS = ("event_id", "work_order_id", "machine_id", "event_ts")
_MACHINE_HOUR_KEY = ["machine_id", "hour"]


def _day_partitioned_spec(
    name: str,
    fields: tuple[str, ...],
    key: tuple[str, ...] = (),
    **computed_columns: str
) -> TableSpec:
    columns = {**{field: schemas.EVENT[field] for field in fields}, **computed_columns}
    return TableSpec(
        name, columns, key=key, partition="day", derived={"day": day_of("event_ts")}
    )


ORDER_STATES = _day_partitioned_spec(
    "order_states", ("work_order_id", *EVENT_ORDER, *STATE_COLUMNS), ("work_order_id",)
)
URGENT_ORDERS = _day_partitioned_spec(
    "urgent_orders",
    _ORDER_FIELDS,
    ("event_id",),
    readings="bigint",
    avg_vibration="double",
    max_vibration="double",
)
# This table is append-only, so a replayed micro-batch writes duplicates. The few rows used are deduplicated on read.
VIBRATION_READINGS = _day_partitioned_spec(
    "vibration_readings", ("event_id", "machine_id", "event_ts", "value")
)


def order_states_job(store: Store, events: DataFrame) -> StreamJob:
    """Build a job that maintains each order's latest row in `ORDER_STATES`. Late rows never overwrite newer ones.

    Spark's state store holds one row per order, so a micro-batch's cost depends only on the orders it contains.
    """
    states_table = store.table(ORDER_STATES)
    return StreamJob(
        "order-states",
        store,
        get_latest_order_states(events),
        lambda updates_df, _: states_table.put(updates_df),
        "update",
    )


def urgent_orders_job(store: Store, events: DataFrame) -> StreamJob:
    """Build a job that maintains `URGENT_ORDERS`: open high-priority rows with machine vibration for the preceding hour.

    Either side can be arbitrarily late, so a stream-stream join would need unbounded state and emit every pair.
    Instead, both sides are stored in tables, and only orders that are new or near a new reading are aggregated.
    """
    vibration_table = store.table(VIBRATION_READINGS)
    orders_table = store.table(URGENT_ORDERS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            _, affected_orders = run_concurrently(
                store.spark,
                lambda: vibration_table.append(filter_readings(batch_df, VIBRATION)),
                lambda: _find_affected_orders(batch_df, orders_table.read()),
            )
        if affected_orders.rows:
            orders_table.put(
                _with_recent_vibration(affected_orders, vibration_table.read())
            )

    relevant_df = events.where(
        (is_signal() & (col("metric") == VIBRATION)) | is_urgent_order()
    )
    fields = [*_ORDER_FIELDS, "source", "metric", "value", "status", "priority"]
    return StreamJob("urgent-orders", store, relevant_df.select(*fields), process_batch)


def _find_affected_orders(
    batch_df: DataFrame, orders_df: DataFrame
) -> CheckpointedFrame:
    """Return the batch's urgent orders, plus stored ones whose machine has a new reading in the same or prior clock hour."""
    reading_hours_df = filter_readings(batch_df, VIBRATION).select(
        "machine_id", floor_to_hour("event_ts").alias("hour")
    )
    new_hours = checkpoint_with_metrics(
        reading_hours_df.distinct(), days=collect_epoch_days("hour")
    )
    days = {day + offset for day in new_hours.facts["days"] for offset in (0, 1)}
    candidates_df = _explode_join_hours(
        orders_df.where(is_in_epoch_days(col("day"), days))
    )
    stale_orders_df = candidates_df.join(
        new_hours.lookup(), _MACHINE_HOUR_KEY, "left_semi"
    ).select(*_ORDER_FIELDS)
    new_orders_df = batch_df.where(is_urgent_order()).select(*_ORDER_FIELDS)
    return checkpoint_with_metrics(
        new_orders_df.union(stale_orders_df).distinct(),
        days=collect_epoch_days("event_ts"),
    )


def _with_recent_vibration(
    orders: CheckpointedFrame, vibration_df: DataFrame
) -> DataFrame:
    days = {day - offset for day in orders.facts["days"] for offset in (0, 1)}
    join_keys_df = _explode_join_hours(orders.lookup()).select(_MACHINE_HOUR_KEY)
    candidates_df = vibration_df.where(is_in_epoch_days(col("day"), days)).withColumn(
        "hour", floor_to_hour("event_ts")
    )
    readings = checkpoint_with_metrics(
        candidates_df.join(join_keys_df, _MACHINE_HOUR_KEY, "left_semi")
        .select(*VIBRATION_READINGS.columns)
        .distinct()
    )

    ranges_df = orders.frame.withColumns(
        {"first_ts": col("event_ts") - HOUR, "last_ts": col("event_ts")}
    )
    totals_df = aggregate_over_ranges(ranges_df, readings.frame, "machine_id", HOUR)
    return totals_df.withColumns(
        {
            "avg_vibration": try_divide("total", "readings"),
            "max_vibration": col("highest"),
        }
    )


def _explode_join_hours(orders_df: DataFrame) -> DataFrame:
    """Explode each order into two rows, with the `hour` join key set to its clock hour and the previous one."""
    with_hour_df = orders_df.withColumn("hour", floor_to_hour("event_ts"))
    return with_hour_df.withColumn("hour", explode(array("hour", col("hour") - HOUR)))
