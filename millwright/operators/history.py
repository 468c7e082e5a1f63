"""Build slowly changing dimension (SCD Type 2) history from repeated state events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import null_to_zero
from millwright.operators.events import event_order_struct
from millwright.operators.timeline import RunningAggregate, Timeline


def build_scd2_history(
    events: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per change in `attributes` for each `key`, using null-safe comparison.

    The output columns are `key`, `version` (from 1), `valid_from`, `valid_to`, and the structs `state` and `next_state`.
    If several events for a key share a timestamp, only the last in event order is used.
    """
    timeline = Timeline.of(events, [key], "valid_from")
    latest_state = F.max(event_order_struct(*attributes))
    by_timestamp = events.groupBy(key, col("event_ts").alias("valid_from"))
    snapshots = by_timestamp.agg(
        latest_state.alias("own"), latest_state.alias("before")
    )
    with_previous = timeline.accumulate(
        snapshots, {"before": RunningAggregate(F.max)}, inclusive=False
    )

    state, previous_state = (
        struct(*(f"{struct_name}.{name}" for name in attributes))
        for struct_name in ("own", "before")
    )
    is_change = isnull("before") | (state != previous_state)
    changes = with_previous.where(is_change).select(
        key, "valid_from", state.alias("state")
    )
    if timeline.busy:
        # Accumulating over slices scans its input twice, so checkpoint to keep the second pass from doubling that again.
        changes = checkpoint_with_metrics(changes).frame
    changes = changes.withColumns(
        {"earlier": lit(1), "next": struct("valid_from", "state")}
    )
    aggregates = {
        "earlier": RunningAggregate(F.sum),
        "next": RunningAggregate(F.min, later=True),
    }
    return timeline.accumulate(changes, aggregates, inclusive=False).select(
        key,
        (null_to_zero("earlier") + 1).cast("int").alias("version"),
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "state",
        col("next.state").alias("next_state"),
    )
