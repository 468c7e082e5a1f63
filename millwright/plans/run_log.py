"""Run log of completed loads and their monitoring metrics. Each load writes its entry as its final step."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from millwright.functions.time import (
    SECOND,
    micros_to_units,
    micros_between,
    timestamp_ntz_lit,
)
from millwright.operators.events import is_signal
from millwright.operators.quantiles import nearest_rank, compute_order_statistics
from millwright.sources.layouts import TableSpec
from millwright.sources.store import Store

# Lag is ingestion time minus event time, in seconds. The lag metrics and last two counts cover only the events written.
RUN_LOG = TableSpec(
    "run_log",
    {
        "load_id": "string",
        "rows_read": "bigint",
        "dead_rows": "bigint",
        "events_written": "bigint",
        "high_water_mark": "timestamp_ntz",
        "buckets_written": "bigint",
        "edges_written": "bigint",
        "avg_lag": "double",
        "max_lag": "double",
        "p99_lag": "double",
        "late_events": "bigint",
        "signals_behind": "bigint",
    },
)


def compute_lag_metrics(
    events: DataFrame, high_water_mark: datetime | None, allowed_lateness: timedelta
) -> dict[str, object]:
    """Compute a load's ingestion lag metrics and count signals ingested before the incremental rollup's lookback window."""
    lag = micros_to_units(micros_between(col("event_ts"), col("ingestion_ts")), SECOND)
    lags = events.select(lit(0).alias("load"), lag.alias("lag"))
    metrics = events.agg(
        avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
        count_if(lag > allowed_lateness.total_seconds()).alias("late_events"),
        count_if(
            is_signal()
            & (
                col("ingestion_ts")
                < timestamp_ntz_lit(high_water_mark) - allowed_lateness
            )
        ).alias("signals_behind"),
    )
    percentile = compute_order_statistics(
        lags, ["load"], "lag", {"p99_lag": nearest_rank(99)}
    ).select("p99_lag")
    return {
        "high_water_mark": high_water_mark,
        **metrics.withColumn("p99_lag", percentile.scalar()).first().asDict(),
    }


def record_load(store: Store, load_id: str, metrics: Mapping[str, object]) -> None:
    """Append a run log entry unless the load is already logged. Existing entries are never updated."""
    if not get_finished_load_ids(store, [load_id]):
        values = {
            "load_id": load_id,
            **metrics,
            "high_water_mark": timestamp_ntz_lit(metrics["high_water_mark"]),
        }
        row = store.spark.range(0, 1, 1, 1).withColumns(
            {name: lit(values[name]) for name in RUN_LOG.columns}
        )
        store.table(RUN_LOG).append(row)


def get_finished_load_ids(store: Store, load_ids: Iterable[str]) -> set[str]:
    """Return the subset of `load_ids` recorded in the run log."""
    logged = store.table(RUN_LOG).read().where(col("load_id").isin(list(load_ids)))
    return {row.load_id for row in logged.select("load_id").collect()}
