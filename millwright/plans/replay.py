"""Repair and replay of rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import null_to_zero
from millwright.operators.repair import repair_messages
from millwright.operators.validation import (
    get_valid_rows,
    is_valid,
    get_rejected_rows,
    validate,
)
from millwright.plans.ingest import quarantine, upsert_events
from millwright.session import run_concurrently
from millwright.sources.store import Store


def ingest_with_repairs(store: Store, feed: DataFrame, load_id: str) -> DataFrame:
    """Load a broker feed, repairing and revalidating rejected rows before quarantining those that still fail.

    Repaired rows are deduplicated like any other version of an event: the latest is kept, so a repair never overwrites
    a later correction. Returns one row per rejected feed row:

    - `reason`, `repairs` and `remaining_reason`: the original failures, the repaired fields and any remaining failures.
    - `outcome`: 'loaded' if the row is now stored, 'superseded' if another version was kept, or 'unrepairable'.
    - `earlier_rejections`: the dead-letter count for this event id from other loads, which can indicate a retry loop.
    """
    validated = validate(feed.withColumn("as_sent", struct(*feed.columns)))
    rejected_rows = checkpoint_with_metrics(
        get_rejected_rows(validated).select(
            "as_sent.*", col("reason").alias("first_reason")
        )
    ).frame
    revalidated = checkpoint_with_metrics(
        validate(repair_messages(rejected_rows, store.raw_events.read()))
    )

    valid_rows = (
        get_valid_rows(validated)
        .select(*feed.columns)
        .unionByName(get_valid_rows(revalidated.frame).select(*feed.columns))
    )
    run_concurrently(
        store.spark,
        lambda: upsert_events(store, valid_rows, newest_wins=True),
        lambda: quarantine(store, get_rejected_rows(revalidated.frame), load_id),
    )

    join_keys = ["event_id", "seq_no"]
    loaded_rows = store.raw_events.read().join(
        revalidated.lookup(*join_keys), join_keys, "left_semi"
    )
    earlier_rejections = (
        store.dead_letters.read()
        .where(col("load_id") != load_id)
        .groupBy("event_id")
        .count()
    )
    outcome = (
        when(~is_valid(), "unrepairable")
        .when(col("is_stored"), "loaded")
        .otherwise("superseded")
    )
    return (
        revalidated.frame.join(
            loaded_rows.select(*join_keys, lit(True).alias("is_stored")),
            join_keys,
            "left",
        )
        .join(checkpoint_with_metrics(earlier_rejections).lookup(), "event_id", "left")
        .select(
            "seq_no",
            "batch_id",
            "event_id",
            "machine_id",
            col("first_reason").alias("reason"),
            "repairs",
            col("reason").alias("remaining_reason"),
            outcome.alias("outcome"),
            null_to_zero("count").alias("earlier_rejections"),
        )
    )
