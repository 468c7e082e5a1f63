"""Machine type and location metadata: latest values, SCD Type 2 history and as-of joins to signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millwright.operators.events import (
    event_order_struct,
    filter_metadata,
    filter_signals,
)
from millwright.operators.history import build_scd2_history
from millwright.operators.time_joins import as_of_lookup

ATTRIBUTES = ("machine_type", "line_id", "factory_id")


def get_latest_metadata(events: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each machine's latest metadata row."""
    latest = (
        filter_metadata(events)
        .groupBy("machine_id")
        .agg(F.max(event_order_struct(*columns)).alias("latest"))
    )
    return latest.select("machine_id", *(f"latest.{name}" for name in columns))


def build_metadata_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of machine attributes with contiguous ranges. Unchanged rows add no version."""
    return build_scd2_history(filter_metadata(events), "machine_id", ATTRIBUTES).select(
        "machine_id",
        "version",
        "state.line_id",
        "state.factory_id",
        "state.machine_type",
        "valid_from",
        "valid_to",
    )


def join_metadata_as_of(df: DataFrame, events: DataFrame, *columns: str) -> DataFrame:
    """Add `columns` and `metadata_ts` from the machine's latest metadata at or before each row's `event_ts`."""
    metadata = filter_metadata(events).select(
        "machine_id", "event_ts", event_order_struct(*columns).alias("fact")
    )
    joined = as_of_lookup(df, metadata, "machine_id", "event_ts")
    metadata_columns = [f"fact.{name}" for name in columns]
    return joined.select(
        *df.columns, *metadata_columns, col("fact.event_ts").alias("metadata_ts")
    )


def signals_in_context(events: DataFrame) -> DataFrame:
    """Enrich each signal with its machine's type, line and factory as of the event time."""
    signals = filter_signals(events).select(
        "event_id", "machine_id", "event_ts", "metric", "value"
    )
    return join_metadata_as_of(signals, events, *ATTRIBUTES)


def line_tag_mismatches(events: DataFrame) -> DataFrame:
    """Count signals whose line tag differs from the metadata as of the event time, per machine and pair of lines."""
    signals = filter_signals(events).selectExpr(
        "machine_id", "event_ts", "line_id AS signal_line_id"
    )
    return (
        join_metadata_as_of(signals.dropna(subset="signal_line_id"), events, "line_id")
        .where(col("signal_line_id") != col("line_id"))
        .groupBy(
            "machine_id", "signal_line_id", col("line_id").alias("metadata_line_id")
        )
        .agg(
            count("*").alias("signals"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
