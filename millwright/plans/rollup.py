"""Hourly rollup maintenance: incremental refreshes, backfills and signal retention."""

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    greatest,
    isnull,
    lit,
    to_date,
    xxhash64,
)

from millwright import schemas
from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.functions.time import (
    MICROSECOND,
    collect_epoch_days,
    is_in_epoch_days,
    floor_datetime_to_hour,
    timestamp_ntz_lit,
)
from millwright.functions.values import is_true, null_to_zero
from millwright.operators import hourly
from millwright.operators.events import between, get_date_column
from millwright.operators.skew import skew_aware_semi_join
from millwright.schemas import BUCKET_KEY
from millwright.session import run_concurrently
from millwright.sieve import split_anti_join
from millwright.sources.keyed import stored
from millwright.sources.layouts import TableSpec
from millwright.sources.store import Store

log = logging.getLogger(__name__)

DAILY = TableSpec(
    "machine_signal_daily",
    {
        "machine_id": "string",
        "metric": "string",
        "day": "date",
        "hour_count": "bigint",
        **schemas.BUCKET_MEASURES,
    },
    partition="day",
)
RETENTION_DAYS = 3
# Signals before the latest cutoff date have expired and remain only as aggregates in the rollup.
RETENTION_CUTOFFS = TableSpec("retention_cutoffs", {"first_kept": "date"})
# An 8-byte ID hash per expired signal, used to distinguish redelivered duplicates from late-arriving signals.
EXPIRED_IDS = TableSpec(
    "expired_ids", {"id_hash": "bigint", "event_date": "date"}, partition="event_date"
)

_BUCKET_FIELDS = ("source", "machine_id", "metric", "event_ts")


def refresh_recent(
    store: Store,
    events: DataFrame,
    allowed_lateness: timedelta = hourly.ALLOWED_LATENESS,
    likely_mark: datetime | None = None,
) -> int:
    """Recompute the buckets containing recently ingested signals and return the number upserted.

    The lookback window uses ingestion time, so a late signal refreshes its hourly bucket regardless of age. Signals
    ingested before the window but only loaded now are missed; use `refresh_all` or `backfill` to include them.
    """
    return refresh_buckets(
        store, events, hourly.find_dirty_buckets(events, allowed_lateness, likely_mark)
    )


def refresh_buckets(
    store: Store, events: DataFrame, dirty_buckets: CheckpointedFrame
) -> int:
    """Recompute the unexpired buckets from `hourly.find_dirty_buckets` and return the number upserted."""
    upserted_count = (
        store.hourly.put(
            hourly.recompute_buckets(_filter_unexpired(store, events), dirty_buckets)
        )
        if dirty_buckets.rows
        else 0
    )
    log.info("Upserted %d hourly buckets.", upserted_count)
    return upserted_count


def refresh_all(store: Store, events: DataFrame) -> int:
    """Upsert all unexpired buckets of `events` and return the number upserted. Expired buckets are left unchanged."""
    return store.hourly.put(
        hourly.build_hourly_rollup(_filter_unexpired(store, events))
    )


def backfill(store: Store, events: DataFrame, start: datetime, end: datetime) -> int:
    """Rebuild the hours in [`start`, `end`) from `events` and return the number of buckets written.

    Stored buckets with no signals are deleted. Hours already expired by `expire_signals` are left unchanged.

    Raises:
        ValueError: If the range is not aligned to hour boundaries, which would produce partial buckets.
    """
    if any(bound != floor_datetime_to_hour(bound) for bound in (start, end)):
        raise ValueError("A backfill must begin and end on the hour.")
    if cutoff := get_retention_cutoff(store):
        start = max(start, datetime.combine(cutoff, time()))

    in_hour_range = (col("hour_start") >= timestamp_ntz_lit(start)) & (
        col("hour_start") < timestamp_ntz_lit(end)
    )
    partition_filter = col("day").between(start.date(), end.date())
    buckets = hourly.build_hourly_rollup(between(events, start, end - MICROSECOND))
    return store.hourly.replace_where(partition_filter & in_hour_range, buckets)


def load_with_rollup(
    store: Store,
    deduplicated_events: DataFrame,
    when: Column | None = None,
    sightings: DataFrame | None = None,
) -> DataFrame:
    """Upsert events deduplicated by ID and refresh only the buckets they move into or out of, regardless of lateness.

    Returns the affected buckets with the `action` applied, 'upsert' or 'delete'. The rollup is written first, from
    the projected post-upsert events. Only the old rows identify a corrected event's previous bucket, so they must
    still be available to a retry if the run is interrupted between the two writes.

    Args:
        when: Condition under which an incoming event replaces the `stored` one. Defaults to always replacing it.
        sightings: All incoming rows before deduplication. Pass this to also refresh the buckets of discarded rows.
    """
    events = store.raw_events.read()
    stored_columns = [stored(name) for name in _BUCKET_FIELDS]
    changes = checkpoint_with_metrics(
        store.raw_events.match(deduplicated_events, when).select(
            *events.columns, stored("event_date"), *stored_columns
        )
    )
    incoming = (changes.frame if sightings is None else sightings).select(
        *_BUCKET_FIELDS
    )
    affected_buckets = hourly.get_affected_buckets(
        _filter_unexpired(store, incoming.union(changes.frame.select(*stored_columns)))
    )

    corrected_ids = changes.frame.where(stored("event_date").isNotNull()).select(
        "event_id"
    )
    unshuffled, shuffled = split_anti_join(
        events,
        (
            changes
            if changes.is_small("event_id")
            else checkpoint_with_metrics(corrected_ids)
        ),
        ["event_id"],
    )
    updated_events = unshuffled.union(shuffled).unionByName(
        changes.frame.select(*events.columns)
    )
    action = F.when(isnull("sample_count"), "delete").otherwise("upsert")
    recomputed = affected_buckets.frame.join(
        hourly.recompute_buckets(updated_events, affected_buckets),
        list(BUCKET_KEY),
        "left",
    )
    refreshed = checkpoint_with_metrics(
        recomputed.withColumns(
            {"sample_count": null_to_zero("sample_count"), "action": action}
        )
    ).frame

    store.hourly.put(refreshed, delete=col("action") == "delete")
    store.raw_events.put(changes.frame, stored_in=stored("event_date"))
    return refreshed


def refresh_daily(store: Store, hourly_buckets: DataFrame) -> int:
    """Overwrite daily partitions from each day's full set of hourly buckets and return the number of rows written."""
    return store.table(DAILY).overwrite(hourly.build_daily_rollup(hourly_buckets))


def expire_signals(store: Store, days: int = RETENTION_DAYS) -> DataFrame:
    """Aggregate signals older than `days` full days into the rollup, then delete them from the event store.

    Age is measured from the latest ingestion date. Metadata and work orders never expire. Returns `rows_expired`
    and `buckets_written` for each `event_date` in the store before expiry.

    The cutoff is persisted, and later refreshes skip the hours before it. A late signal for one of those hours stays
    in the event store until the next expiry merges it into its bucket. It is counted exactly once, even if it is
    redelivered or an expiry is interrupted. A signal's contribution to an expired hour can no longer be corrected.
    """
    events = store.raw_events.read()
    previous_cutoff = get_retention_cutoff(store)
    candidate_cutoff = date_sub(to_date(F.max("ingestion_ts")), days)
    cutoff: date | None = events.agg(
        greatest(candidate_cutoff, lit(previous_cutoff))
    ).first()[0]
    is_expired = (col("source") == schemas.SIGNAL) & (col("event_date") < lit(cutoff))

    newly_expired = events.where(is_expired).withColumn("id_hash", xxhash64("event_id"))
    if previous_cutoff:
        newly_expired = _exclude_expired_ids(store, newly_expired)
    buckets, expired_counts = run_concurrently(
        store.spark,
        lambda: checkpoint_with_metrics(
            _aggregate_expiring_signals(store, newly_expired, previous_cutoff)
        ).frame,
        lambda: checkpoint_with_metrics(
            events.groupBy("event_date").agg(count_if(is_expired).alias("rows_expired"))
        ).frame,
    )

    # Order matters: each step makes the previous one safe to retry.
    store.hourly.put(buckets)
    if cutoff != previous_cutoff:
        store.table(RETENTION_CUTOFFS).append(
            store.spark.range(0, 1, 1, 1).select(lit(cutoff).alias("first_kept"))
        )
    store.table(EXPIRED_IDS).append(newly_expired.select(*EXPIRED_IDS.columns))
    store.raw_events.delete_where(is_expired)

    written_counts = buckets.groupBy(to_date("hour_start").alias("event_date")).agg(
        count("*").alias("buckets_written")
    )
    return expired_counts.join(written_counts, "event_date", "left").fillna(0)


def get_retention_cutoff(store: Store) -> date | None:
    """Return the date before which signals have expired, or None if no cutoff is recorded."""
    return (
        store.table(RETENTION_CUTOFFS).read().agg(F.max("first_kept")).first()[0]
        if store.has(RETENTION_CUTOFFS)
        else None
    )


def _filter_unexpired(store: Store, events: DataFrame) -> DataFrame:
    cutoff = get_retention_cutoff(store)
    return events.where(get_date_column(events) >= cutoff) if cutoff else events


def _exclude_expired_ids(store: Store, signals: DataFrame) -> DataFrame:
    epoch_days = signals.agg(collect_epoch_days("event_date")).first()[0]
    expired_ids = (
        store.table(EXPIRED_IDS)
        .read()
        .where(is_in_epoch_days(col("event_date"), epoch_days))
    )
    return signals.join(expired_ids, list(EXPIRED_IDS.columns), "left_anti")


def _aggregate_expiring_signals(
    store: Store, signals: DataFrame, previous_cutoff: date | None
) -> DataFrame:
    """Aggregate expiring signals by hour, merging those before `previous_cutoff` into their stored buckets."""
    key_columns = list(BUCKET_KEY)
    bucketed = hourly.assign_hourly_buckets(signals)
    measures = [*hourly.bucket_measures(), F.max("created_at").alias("saved_until")]
    if not previous_cutoff:
        return bucketed.groupBy(*key_columns).agg(*measures)

    is_late = col("event_date") < previous_cutoff
    late_buckets = hourly.get_affected_buckets(signals.where(is_late))
    stored_buckets = store.hourly.read().where(
        is_in_epoch_days(col("day"), late_buckets.facts["days"])
    )
    stored_buckets = checkpoint_with_metrics(
        skew_aware_semi_join(stored_buckets, late_buckets, key_columns).select(
            *schemas.BUCKET, "saved_until"
        )
    )
    late_signals = bucketed.where(is_late).join(
        stored_buckets.lookup(*key_columns, "saved_until"), key_columns, "left"
    )
    increments = (
        late_signals.where(~is_true(col("created_at") <= col("saved_until")))
        .groupBy(*key_columns)
        .agg(*measures)
    )
    merged = stored_buckets.frame.unionByName(increments).groupBy(*key_columns)
    merged = merged.agg(
        *hourly.merged_measures(), F.max("saved_until").alias("saved_until")
    )
    return (
        bucketed.where(~is_late)
        .groupBy(*key_columns)
        .agg(*measures)
        .unionByName(merged)
    )
