"""Data-quality reports on the stored tables, dead-letter events and sensors."""

from pyspark.sql import DataFrame, SparkSession

from millwright import schemas
from millwright.operators import dead_letters, sensors, table_quality
from millwright.queries import sql
from millwright.sources.snapshot import read_table


def table_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count primary key, not-null and source domain violations in the stored tables and the broker feed."""
    return table_quality.audit_tables(
        {name: read_table(spark, folder, name) for name in table_quality.CONSTRAINTS}
    )


_EVENT_CHECKS = f"""
    count(event_id) - count(DISTINCT event_id) AS primary_key,
    count(*) - count(event_id || source || machine_id || event_ts || ingestion_ts) AS not_null,
    count(*) FILTER (source NOT IN {sql.SOURCES}) AS source_domain"""
TABLE_CONSTRAINT_AUDIT_SQL = f"""
    WITH checks AS (
        SELECT 'raw_events' AS table_name, count(*) AS rows_checked, {_EVENT_CHECKS} FROM raw_events
        UNION ALL SELECT 'feed_events', count(*), {_EVENT_CHECKS} FROM feed_events
        UNION ALL SELECT 'machine_signal_hourly', count(*),
            count(whole_key) - count(DISTINCT ({sql.BUCKET_KEY})) FILTER (whole_key IS NOT NULL),
            count(*) - count(whole_key || sample_count), NULL
            FROM (SELECT *, machine_id || metric || hour_start AS whole_key FROM machine_signal_hourly)
        UNION ALL SELECT 'context_edges', count(*), count(edge_id) - count(DISTINCT edge_id),
            count(*) - count({" || ".join(schemas.EDGE)} || created_at), NULL FROM context_edges)
    SELECT table_name, check_name, rows_checked, violations
    FROM checks UNPIVOT (violations FOR check_name IN (primary_key, not_null, source_domain))"""


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the event store's column completeness by source to detect fields that producers stop populating."""
    return table_quality.profile_columns(read_table(spark, folder, "raw_events"))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT source, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, max(length({name if dtype == "string" else "NULL"}))::INT AS max_length
    FROM raw_events GROUP BY source"""
    for name, dtype in schemas.EVENT.items()
    if name not in ("event_id", "source")
)


def ingest_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ingestion lag per source and day, and count the events that exceed the allowed lateness."""
    return table_quality.compute_ingest_lag(read_table(spark, folder, "raw_events"))


INGEST_LAG_BY_SOURCE_SQL = """
    SELECT source, ingestion_ts::DATE AS ingestion_date, count(*) AS events,
        min(lag) AS min_lag, avg(lag) AS avg_lag, max(lag) AS max_lag,
        list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_lag,
        list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
        count(*) FILTER (lag > 7200) AS late_events, count(*) FILTER (lag < 0) AS early_events
    FROM (SELECT *, (epoch_us(ingestion_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM raw_events) GROUP BY ALL"""


def feed_stall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find load gaps of over two hours per source, including ongoing stalls measured against wall-clock time."""
    return table_quality.find_load_stalls(read_table(spark, folder, "raw_events"))


FEED_STALL_ALERTS_SQL = """
    WITH clock AS (SELECT make_timestamp(epoch_us(now())))
    SELECT source, created_at AS last_load_at, lead(created_at) OVER loads AS resumed_at,
        (epoch_us(resumed_at) - epoch_us(created_at)) / 3.6e9 AS stalled_hours,
        lead(loaded, 1, 0) OVER loads AS catch_up_rows
    FROM (SELECT source, created_at, count(*) AS loaded FROM raw_events WHERE created_at <= (FROM clock) GROUP BY ALL)
    WINDOW loads AS (PARTITION BY source ORDER BY created_at)
    QUALIFY coalesce(resumed_at, (FROM clock)) > created_at + INTERVAL 2 HOUR"""


def dead_letter_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Count dead-letter events per day and failed rule to identify producer errors and when they began."""
    return dead_letters.count_rejects_by_rule(
        read_table(spark, folder, "dead_letter_events")
    )


DEAD_LETTER_BY_RULE_SQL = """
    WITH letters AS (
        SELECT created_at::DATE AS load_date, machine_id, count(*) OVER (PARTITION BY created_at::DATE) AS day_rows,
            list_distinct([piece FOR piece IN string_split(reason, '; ') IF piece <> '']) AS rules
        FROM dead_letter_events)
    SELECT load_date, rule, count(*) AS rejected_rows, count(DISTINCT machine_id) AS machines,
        count(*) / max(day_rows) AS share
    FROM (SELECT *, unnest(if(len(rules) > 0, rules, ['(none)'])) AS rule FROM letters) GROUP BY ALL"""


def dead_letter_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rejected events have a valid record in the event store and which must be resent."""
    dead_letters_df = read_table(spark, folder, "dead_letter_events")
    return dead_letters.get_recovery_status(
        dead_letters_df, read_table(spark, folder, "raw_events")
    )


DEAD_LETTER_RECOVERY_SQL = """
    SELECT rejects.*,
        CASE WHEN created_at IS NULL THEN 'lost' WHEN created_at > last_rejected_at THEN 'recovered'
            ELSE 'already_stored' END AS outcome
    FROM (
        SELECT event_id, count(*) AS reject_count, min(created_at) AS first_rejected_at,
            max(created_at) AS last_rejected_at,
            first(reason ORDER BY created_at DESC, reason DESC NULLS LAST) AS last_reason
        FROM dead_letter_events WHERE event_id IS NOT NULL GROUP BY ALL) AS rejects
    LEFT JOIN raw_events USING (event_id)"""


def reject_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reject rate per load hour and flag rates above 5%."""
    dead_letters_df = read_table(spark, folder, "dead_letter_events")
    return dead_letters.compute_reject_rates(
        read_table(spark, folder, "raw_events"), dead_letters_df
    )


REJECT_RATE_BY_HOUR_SQL = """
    SELECT date_trunc('hour', created_at) AS load_hour, count(*) FILTER (NOT dead) AS loaded_rows,
        count(*) FILTER (dead) AS rejected_rows, rejected_rows / count(*) AS reject_rate, reject_rate > 0.05 AS alert
    FROM (SELECT created_at, false AS dead FROM raw_events UNION ALL SELECT created_at, true FROM dead_letter_events)
    GROUP BY load_hour"""


def mixed_unit_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find machines that report a metric in multiple units, which the rollup and rankings would aggregate together."""
    return sensors.detect_mixed_units(read_table(spark, folder, "raw_events"))


MIXED_UNIT_SERIES_SQL = f"""
    WITH counted AS (
        SELECT machine_id, metric, unit, date_trunc('hour', event_ts) AS hour,
            count(*) OVER (PARTITION BY machine_id, metric, unit) AS unit_signals,
            count(DISTINCT unit) OVER (PARTITION BY machine_id, metric, hour) AS hour_units
        FROM {sql.SIGNALS} WHERE metric IS NOT NULL AND unit IS NOT NULL)
    SELECT machine_id, metric, list_sort(list(DISTINCT unit)) AS units,
        first(unit ORDER BY unit_signals DESC, unit) AS main_unit, count(*) - max(unit_signals) AS other_signals,
        count(DISTINCT hour) FILTER (hour_units > 1) AS mixed_hours
    FROM counted GROUP BY machine_id, metric HAVING count(DISTINCT unit) > 1"""


def sensor_flatlines(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of ten or more consecutive identical readings from a sensor."""
    return sensors.detect_flatlines(read_table(spark, folder, "raw_events"))


SENSOR_FLATLINES_SQL = f"""
    SELECT first(event_id ORDER BY event_ts, event_id) AS first_event_id, machine_id, sensor_id, metric, value,
        min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY machine_id, sensor_id, metric ORDER BY event_ts, event_id)
            - row_number() OVER (PARTITION BY machine_id, sensor_id, metric, value ORDER BY event_ts, event_id) AS run
        FROM {sql.READINGS} WHERE sensor_id IS NOT NULL)
    GROUP BY machine_id, sensor_id, metric, value, run HAVING count(*) >= 10"""


def sensor_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's median reporting interval and count the gaps that exceed three times that interval."""
    return sensors.detect_reporting_gaps(read_table(spark, folder, "raw_events"))


SENSOR_REPORTING_GAPS_SQL = f"""
    WITH steps AS (
        SELECT sensor_id, (micros - lag(micros) OVER (PARTITION BY sensor_id ORDER BY micros)) AS step
        FROM (SELECT DISTINCT sensor_id, epoch_us(event_ts) AS micros FROM {sql.SIGNALS} WHERE sensor_id IS NOT NULL)
        QUALIFY step IS NOT NULL),
    medians AS (SELECT sensor_id, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual FROM steps GROUP BY sensor_id)
    SELECT sensor_id, count(*) AS intervals, usual / 1e6 AS usual_seconds,
        count(*) FILTER (step > 3 * usual) AS gap_count, max(step) / 1e6 AS longest_seconds
    FROM steps JOIN medians USING (sensor_id) GROUP BY sensor_id, usual"""


def sensor_clock_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors whose clock runs ahead of the collector's or was reset to over a year in the past."""
    return sensors.detect_clock_faults(read_table(spark, folder, "raw_events"))


SENSOR_CLOCK_FAULTS_SQL = f"""
    SELECT sensor_id, count(*) AS signals, count(*) FILTER (ahead > 0) AS ahead_signals,
        max(ahead) FILTER (ahead > 0) AS most_seconds_ahead, count(*) FILTER (ahead < -365 * 86400) AS reset_signals,
        max(ingestion_ts) FILTER (ahead NOT BETWEEN -365 * 86400 AND 0) AS last_fault_ts
    FROM (SELECT *, (epoch_us(event_ts) - epoch_us(ingestion_ts)) / 1e6 AS ahead FROM {sql.SIGNALS})
    WHERE sensor_id IS NOT NULL GROUP BY ALL HAVING ahead_signals + reset_signals > 0"""
