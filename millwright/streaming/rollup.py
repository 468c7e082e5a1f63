"""Streaming hourly rollups: exact for arbitrarily late data, or watermarked to bound lateness and state size."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, window

from millwright.functions.time import epoch_micros, from_epoch_micros
from millwright.operators.dedup import deduplicate_by_ingestion_time
from millwright.operators.events import filter_signals
from millwright.operators.hourly import ALLOWED_LATENESS, bucket_measures
from millwright.operators.validation import get_valid_rows, validate
from millwright.plans.ingest import is_newer
from millwright.plans.rollup import load_with_rollup
from millwright.sources.store import Store
from millwright.streaming.runner import StreamJob


def exact_rollup_job(store: Store, feed: DataFrame) -> StreamJob:
    """Build a job that updates the event store and rollup from an unvalidated feed, handling duplicates and corrections.

    A minimum cannot be retracted incrementally, so buckets affected by a correction are recomputed from stored events.
    """

    def process_batch(valid_df: DataFrame, _: int) -> None:
        load_with_rollup(
            store, deduplicate_by_ingestion_time(valid_df), when=is_newer()
        )

    return StreamJob(
        "exact-rollup", store, get_valid_rows(validate(feed)), process_batch
    )


def watermarked_rollup_job(
    store: Store, events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that updates the rollup from validated events without storing the events.

    An hourly window closes once signals more than `lateness` past its end have been seen. Its state is then evicted
    and any further signals for it are dropped. Open windows are written as they change.
    """
    # Watermarks don't support TIMESTAMP_NTZ, so interpret the event time as UTC and convert it back afterwards.
    buckets_df = (
        filter_signals(events)
        .dropna(subset="metric")
        .withColumn("instant", timestamp_micros(epoch_micros(col("event_ts"))))
        .withWatermark("instant", f"{lateness.total_seconds()} seconds")
        .groupBy("machine_id", "metric", window("instant", "1 hour"))
        .agg(*bucket_measures())
        .withColumn("hour_start", from_epoch_micros(unix_micros("window.start")))
    )
    return StreamJob(
        "watermarked-rollup",
        store,
        buckets_df,
        lambda updates_df, _: store.hourly.put(updates_df),
        "update",
    )
