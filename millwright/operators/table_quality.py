"""Data quality audits and profiles of stored tables. Parquet does not enforce constraints, so they are checked here."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from millwright import schemas
from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import (
    MICROSECOND,
    SECOND,
    hours_between,
    micros_to_units,
    micros_between,
    utc_now,
    timestamp_ntz_lit,
)
from millwright.functions.values import any_of, null_to_zero
from millwright.operators.hourly import ALLOWED_LATENESS
from millwright.operators.quantiles import nearest_rank, compute_order_statistics
from millwright.operators.timeline import RunningAggregate, Timeline


@dataclass(frozen=True)
class TableConstraints:
    """A table's unique key, non-nullable columns and, if it has a `source` column, the allowed values."""

    key: tuple[str, ...]
    required: tuple[str, ...]
    sources: tuple[str, ...] = ()


_EVENT_CONSTRAINTS = TableConstraints(
    ("event_id",),
    ("event_id", "source", "machine_id", *schemas.EVENT_TIMESTAMP_COLUMNS),
    schemas.SOURCES,
)
CONSTRAINTS = {
    "raw_events": _EVENT_CONSTRAINTS,
    "feed_events": _EVENT_CONSTRAINTS,
    "machine_signal_hourly": TableConstraints(
        schemas.BUCKET_KEY, (*schemas.BUCKET_KEY, "sample_count")
    ),
    "context_edges": TableConstraints(
        ("edge_id",), (*schemas.EDGE, *schemas.AUDIT_COLUMNS)
    ),
}


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each table against its `CONSTRAINTS` and return the violation count per table and check."""
    return reduce(
        DataFrame.unionByName,
        (_audit_table(name, df, CONSTRAINTS[name]) for name, df in tables.items()),
    )


def _audit_table(
    table_name: str, df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Run all constraint checks for a table in a single scan."""
    row_checks = {"not_null": any_of(isnull(name) for name in constraints.required)}
    if constraints.sources:
        row_checks["source_domain"] = ~col("source").isin(*constraints.sources)
    counts_per_key = df.groupBy(*constraints.key).agg(
        F.count("*").alias("rows"),
        *(
            count_if(is_violation).alias(check)
            for check, is_violation in row_checks.items()
        )
    )
    has_key = ~any_of(isnull(name) for name in constraints.key)
    violations = {
        "primary_key": when(has_key, col("rows") - 1),
        **{check: col(check) for check in row_checks},
    }
    findings = [
        struct(
            lit(table_name).alias("table_name"),
            lit(check).alias("check_name"),
            null_to_zero(F.sum("rows")).alias("rows_checked"),
            null_to_zero(F.sum(count)).alias("violations"),
        )
        for check, count in violations.items()
    ]
    return counts_per_key.agg(array(*findings).alias("findings")).select(
        inline("findings")
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count and maximum string length per source and column.

    Columns of the same type are unpivoted together, so each column is read once and compared in its native type.
    """
    column_types = {
        name: data_type
        for name, data_type in schemas.EVENT.items()
        if name not in ("event_id", "source")
    }

    def count_values(data_type: str) -> DataFrame:
        unpivoted = events.unpivot(
            "source",
            [name for name in column_types if column_types[name] == data_type],
            "column_name",
            "cell",
        )
        length = F.length("cell") if data_type == "string" else lit(None).cast("int")
        counts = unpivoted.groupBy("source", "column_name", "cell").count()
        return counts.withColumns({"is_null": isnull("cell"), "length": length}).drop(
            "cell"
        )

    value_counts = reduce(
        DataFrame.unionByName, map(count_values, sorted(set(column_types.values())))
    )
    return value_counts.groupBy("source", "column_name").agg(
        F.sum("count").alias("row_count"),
        null_to_zero(F.sum(when(col("is_null"), col("count")))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def compute_ingest_lag(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute ingestion lag statistics in seconds, including exact percentiles, per source and ingestion date."""
    group_keys = ["source", "ingestion_date"]
    lags = events.select(
        "source",
        to_date("ingestion_ts").alias("ingestion_date"),
        micros_between(col("event_ts"), col("ingestion_ts")).alias("lag"),
    )
    lag_stats = lags.groupBy(*group_keys).agg(
        F.count("*").alias("events"),
        F.min("lag").alias("min_lag"),
        avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        count_if(col("lag") > lateness // MICROSECOND).alias("late_events"),
        count_if(col("lag") < 0).alias("early_events"),
    )
    percentiles = compute_order_statistics(
        lags,
        group_keys,
        "lag",
        {"p50_lag": nearest_rank(50), "p99_lag": nearest_rank(99)},
    )
    lag_columns = ("min_lag", "avg_lag", "max_lag", "p50_lag", "p99_lag")
    lag_seconds = [
        micros_to_units(col(name), SECOND).alias(name) for name in lag_columns
    ]
    return lag_stats.join(percentiles, group_keys).select(
        *group_keys, "events", *lag_seconds, "late_events", "early_events"
    )


def find_load_stalls(
    events: DataFrame,
    *,
    now: datetime | None = None,
    silence: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find load gaps longer than `silence` per source, with the load before each gap and the one after it, if any.

    Only load timestamps and `now` (wall-clock time by default) are used, so a fully stopped feed is also detected.
    """
    reference_ts = timestamp_ntz_lit(now or utc_now())
    loads = events.where(col("created_at") <= reference_ts).groupBy(
        "source", "created_at"
    )
    loads = checkpoint_with_metrics(
        loads.agg(struct("created_at", F.count("*").alias("rows")).alias("next"))
    ).frame
    timeline = Timeline.of(loads, ["source"], "created_at")
    with_next_load = timeline.accumulate(
        loads, {"next": RunningAggregate(F.min, later=True)}, inclusive=False
    )
    last_load_at = col("created_at")
    resumed_at = col("next.created_at")
    return with_next_load.where(
        coalesce(resumed_at, reference_ts) > last_load_at + silence
    ).select(
        "source",
        last_load_at.alias("last_load_at"),
        resumed_at.alias("resumed_at"),
        hours_between(last_load_at, resumed_at).alias("stalled_hours"),
        null_to_zero("next.rows").alias("catch_up_rows"),
    )


def count_row_changes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Count the rows in `after`, the rows added and removed by `key`, and the keys whose `compare_columns` changed.

    A 64-bit hash is shuffled instead of those columns, so a collision hides a change with probability 1 in 2**64.
    """
    content = struct(lit(0), *compare_columns).alias("content")
    old, new = (df.select(*key, content) for df in (before, after))
    combined = old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = (
        expr
        for name in compare_columns
        for expr in (col("content")[name].isNull(), col("content")[name])
    )
    hashed = combined.withColumn("content", xxhash64(lit(0), *hash_inputs))
    # Keys rarely repeat within a task, so partial aggregation before the shuffle would only widen the rows.
    counts = (
        hashed.repartition(*key)
        .groupBy(*key)
        .agg(
            count_if("is_new").alias("new"),
            count_if(~col("is_new")).alias("old"),
            (F.min("content") != F.max("content")).alias("differs"),
        )
    )
    return counts.agg(
        null_to_zero(F.sum("new")).alias("rows_after"),
        null_to_zero(F.expr("sum(greatest(new - old, 0))")).alias("rows_added"),
        null_to_zero(F.expr("sum(greatest(old - new, 0))")).alias("rows_removed"),
        count_if("differs").alias("rows_changed"),
    )
