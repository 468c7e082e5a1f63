"""Queries that build, backfill and reconcile the hourly and daily rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from millwright.functions.time import HOUR, floor_datetime_to_hour
from millwright.operators import hourly, rollup_quality
from millwright.operators.dedup import deduplicate_by_batch_order
from millwright.operators.validation import get_valid_rows, validate
from millwright.plans import rollup
from millwright.queries import sql
from millwright.sources.layouts import HOURLY, RAW_EVENTS
from millwright.sources.snapshot import read_table, create_working_copy

BACKFILL_SPAN = 48 * HOUR


def hourly_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and upsert the buckets affected by new or late signals, and return the updated rollup."""
    store = create_working_copy(spark, folder, HOURLY)
    rollup.refresh_recent(store, read_table(spark, folder, "raw_events"))
    return store.hourly.rows()


HOURLY_INCREMENTAL_UPSERT_SQL = f"""
    WITH dirty AS {sql.dirty_buckets("raw_events")}
    SELECT * FROM {sql.upsert("machine_signal_hourly", "dirty", sql.BUCKET_KEY, sql.BUCKET_FIELDS)}"""


def hourly_dirty_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the high-water mark and the buckets that the next incremental run would recompute."""
    return hourly.build_dirty_bucket_report(read_table(spark, folder, "raw_events"))


HOURLY_DIRTY_BUCKETS_SQL = f"""
    SELECT machine_id, metric, date_trunc('hour', event_ts) AS hour_start,
        count(*) FILTER (ingestion_ts >= mark - INTERVAL 2 HOUR) AS recent_signals, count(*) AS all_signals,
        mark AS high_water_mark, mark - INTERVAL 2 HOUR AS reprocess_from
    FROM (SELECT *, max(ingestion_ts) OVER () AS mark FROM {sql.SIGNALS})
    WHERE metric IS NOT NULL GROUP BY ALL HAVING recent_signals > 0"""


def hourly_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new rollup table, partitioned by day, from all stored signals for a cold start or after downtime."""
    store = create_working_copy(spark, folder)
    rollup.refresh_all(store, read_table(spark, folder, "raw_events"))
    return store.hourly.rows()


HOURLY_FULL_REFRESH_SQL = (
    f"SELECT {sql.BUCKET_FIELDS} FROM {sql.hourly_buckets('raw_events')}"
)


def hourly_standard_units(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly rollup with all readings converted to standard units and fault codes excluded."""
    return hourly.build_standardised_rollup(read_table(spark, folder, "raw_events"))


HOURLY_STANDARD_UNITS_SQL = f"""
    WITH named AS (SELECT * REPLACE (lower(trim(metric)) AS metric) FROM {sql.SIGNALS}),
    stated AS {sql.first_per_key("(FROM named WHERE unit IS NOT NULL)", "sensor_id, metric, event_ts", sql.LATEST_FIRST)},
    standardised AS (
        SELECT s.* REPLACE (
            CASE coalesce(s.unit, stated.unit) WHEN 'in/s' THEN s.value * 25.4 WHEN '°F' THEN (s.value - 32) / 1.8
                WHEN 'psi' THEN s.value * 0.0689475729 ELSE s.value END AS value)
        FROM named AS s ASOF LEFT JOIN stated USING (sensor_id, metric, event_ts)
        WHERE isfinite(s.value) AND s.value <> -999)
    SELECT {sql.BUCKET_FIELDS} FROM {sql.hourly_buckets("standardised")}"""


def hourly_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the 48 complete hours before the high-water mark and return the updated rollup."""
    store = create_working_copy(spark, folder, HOURLY)
    events_df = read_table(spark, folder, "raw_events")
    if high_water_mark := hourly.high_water_mark(events_df):
        rollup.backfill(
            store,
            events_df,
            floor_datetime_to_hour(high_water_mark) - BACKFILL_SPAN,
            floor_datetime_to_hour(high_water_mark),
        )
    return store.hourly.rows()


_BACKFILL_END = f"(SELECT date_trunc('hour', max(ingestion_ts)) FROM {sql.SIGNALS})"
_IN_BACKFILL = f"(hour_start >= {_BACKFILL_END} - INTERVAL 48 HOUR AND hour_start < {_BACKFILL_END})"
HOURLY_RANGE_BACKFILL_SQL = f"""
    SELECT {sql.BUCKET_FIELDS} FROM {sql.hourly_buckets("raw_events")} WHERE {_IN_BACKFILL}
    UNION ALL SELECT {sql.BUCKET_FIELDS} FROM machine_signal_hourly WHERE {_IN_BACKFILL} IS NOT TRUE"""


def hourly_change_driven_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the broker feed as a single batch and return the buckets that were recomputed or deleted."""
    store = create_working_copy(spark, folder, RAW_EVENTS, HOURLY)
    valid_df = get_valid_rows(validate(read_table(spark, folder, "feed_events")))
    return rollup.load_with_rollup(store, deduplicate_by_batch_order(valid_df))


HOURLY_CHANGE_DRIVEN_REFRESH_SQL = f"""
    WITH winners AS (SELECT {sql.EVENT_FIELDS} FROM {sql.LAST_LOADED_EVENTS}),
    changed AS (
        SELECT * FROM winners UNION ALL SELECT {sql.EVENT_FIELDS} FROM raw_events SEMI JOIN winners USING (event_id))
    SELECT {sql.BUCKET_KEY}, coalesce(sample_count, 0) AS sample_count, avg_value, min_value, max_value, last_event_ts,
        if(last_event_ts IS NULL, 'delete', 'upsert') AS action
    FROM (SELECT {sql.BUCKET_KEY} FROM {sql.hourly_buckets("changed")})
    LEFT JOIN {sql.hourly_buckets(sql.EVENTS_AFTER_FEED)} USING ({sql.BUCKET_KEY})"""


def hourly_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the hourly rollup against the stored signals and report missing, stale or orphaned buckets."""
    hourly_df = read_table(spark, folder, "machine_signal_hourly")
    return rollup_quality.reconcile_rollup(
        read_table(spark, folder, "raw_events"), hourly_df
    )


HOURLY_RECONCILE_SQL = f"""
    SELECT {sql.BUCKET_KEY},
        CASE WHEN s.sample_count IS NULL THEN 'missing' WHEN t.sample_count IS NULL THEN 'orphan'
            WHEN (s.sample_count, s.min_value, s.max_value, s.last_event_ts)
                IS DISTINCT FROM (t.sample_count, t.min_value, t.max_value, t.last_event_ts) THEN 'stale'
            WHEN s.avg_value IS NOT DISTINCT FROM t.avg_value OR abs(s.avg_value - t.avg_value) <= 0.000001 THEN NULL
            ELSE 'stale' END AS finding,
        s.sample_count::BIGINT AS stored_count, t.sample_count AS true_count
    FROM machine_signal_hourly AS s FULL JOIN {sql.hourly_buckets("raw_events")} AS t USING ({sql.BUCKET_KEY})
    WHERE finding IS NOT NULL AND hour_start >= (SELECT date_trunc('hour', min(ingestion_ts)) FROM {sql.SIGNALS})"""


def lookback_miss_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the signals and buckets that each candidate lookback window would have missed in past loads."""
    return rollup_quality.count_lookback_misses(read_table(spark, folder, "raw_events"))


LOOKBACK_MISS_RATES_SQL = f"""
    WITH marked AS (
        SELECT *, max(ingestion_ts) OVER (ORDER BY created_at) AS mark FROM {sql.SIGNALS} WHERE metric IS NOT NULL),
    bucket_marks AS (
        SELECT max(ingestion_ts) AS ingestion_ts, max(mark) AS mark
        FROM marked GROUP BY machine_id, metric, date_trunc('hour', event_ts))
    SELECT lookback_hours,
        (SELECT count(*) FROM marked) AS signals,
        (SELECT count(*) FROM marked WHERE ingestion_ts < mark - to_hours(lookback_hours)) AS missed_signals,
        (SELECT count(*) FROM bucket_marks) AS buckets,
        (SELECT count(*) FROM bucket_marks WHERE ingestion_ts < mark - to_hours(lookback_hours)) AS missed_buckets
    FROM (VALUES (1), (2), (4), (8), (24), (48)) AS candidates(lookback_hours)"""


def hourly_to_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored hourly buckets into a new daily table, partitioned by day."""
    store = create_working_copy(spark, folder)
    rollup.refresh_daily(store, read_table(spark, folder, "machine_signal_hourly"))
    return store.table(rollup.DAILY).rows()


HOURLY_TO_DAILY_ROLLUP_SQL = """
    SELECT machine_id, metric, hour_start::DATE AS day, count(*) AS hour_count, sum(n)::BIGINT AS sample_count,
        sum(mean * n) / nullif(sum(n) FILTER (mean IS NOT NULL), 0) AS avg_value,
        min(min_value) AS min_value, max(max_value) AS max_value, max(last_event_ts) AS last_event_ts
    FROM (SELECT * RENAME (sample_count AS n, avg_value AS mean) FROM machine_signal_hourly) GROUP BY ALL"""


def signal_retention_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up and then expire signals past retention, and report expired and retained row counts per day."""
    store = create_working_copy(spark, folder, RAW_EVENTS, HOURLY)
    expired_counts_df = rollup.expire_signals(store)
    retained_counts_df = (
        store.raw_events.read().groupBy("event_date").agg(count("*").alias("rows_kept"))
    )
    report_df = expired_counts_df.join(retained_counts_df, "event_date", "left").fillna(
        0
    )
    return report_df.select(
        "event_date", "rows_expired", "rows_kept", "buckets_written"
    )


SIGNAL_RETENTION_ROLLOVER_SQL = """
    SELECT event_ts::DATE AS event_date, count(*) FILTER (expires) AS rows_expired,
        count(*) FILTER (NOT expires) AS rows_kept,
        count(DISTINCT (machine_id, metric, hour(event_ts))) FILTER (expires AND metric IS NOT NULL) AS buckets_written
    FROM (
        SELECT *, source = 'machine_signal' AND event_ts < (max(ingestion_ts) OVER ())::DATE - 3 AS expires
        FROM raw_events)
    GROUP BY ALL"""
