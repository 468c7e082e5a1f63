"""Reports on machines, their signals and their metadata."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.time import DAY
from millwright.operators import machines, metadata, sketches
from millwright.operators.events import VIBRATION, get_reference_time
from millwright.plans.graph import rebuild_machine_history
from millwright.queries import sql
from millwright.sources.snapshot import read_table, create_working_copy


def top_vibration_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five machines by average vibration in the 24 hours up to the latest signal."""
    return machines.get_top_machines(read_table(spark, folder, "raw_events"))


TOP_VIBRATION_MACHINES_SQL = f"""
    SELECT machine_id, avg(value) AS avg_vibration, count(*) AS sample_count
    FROM {sql.SIGNALS} WHERE metric = 'vibration' AND event_ts >= {sql.LATEST_SIGNAL_TS} - INTERVAL 24 HOUR
    GROUP BY ALL ORDER BY avg_vibration DESC NULLS FIRST, machine_id LIMIT 5"""


def top_vibration_per_factory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five machines per factory by average vibration in the 24 hours up to the latest signal."""
    return machines.get_top_vibration_by_factory(
        read_table(spark, folder, "raw_events")
    )


TOP_VIBRATION_PER_FACTORY_SQL = f"""
    WITH averages AS (
        SELECT machine_id, avg(value) AS avg_vibration, count(*) AS sample_count
        FROM {sql.VIBRATION} WHERE event_ts >= {sql.LATEST_SIGNAL_TS} - INTERVAL 24 HOUR GROUP BY ALL),
    places AS (
        SELECT machine_id, first(factory_id ORDER BY {sql.LATEST_FIRST}) AS place
        FROM {sql.METADATA} WHERE factory_id IS NOT NULL GROUP BY ALL)
    SELECT coalesce(place, '(none)') AS factory_id,
        (row_number() OVER (PARTITION BY factory_id ORDER BY avg_vibration DESC, machine_id))::INT AS rank,
        machine_id, avg_vibration, sample_count
    FROM averages LEFT JOIN places USING (machine_id) QUALIFY rank <= 5"""


def machines_gone_quiet(spark: SparkSession, folder: str) -> DataFrame:
    """Find possibly down or disconnected machines, whose last signal is over an hour older than the latest overall."""
    return machines.find_inactive_machines(read_table(spark, folder, "raw_events"))


MACHINES_GONE_QUIET_SQL = f"""
    SELECT machine_id, max(event_ts) AS last_signal_ts FROM {sql.SIGNALS}
    GROUP BY ALL HAVING last_signal_ts < {sql.LATEST_SIGNAL_TS} - INTERVAL 1 HOUR ORDER BY last_signal_ts DESC, machine_id"""


def signal_history_lookup(
    spark: SparkSession,
    folder: str,
    machine_id: str = "M-70",
    metric: str = VIBRATION,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return readings for one machine and metric in a time range, by default the 24 hours up to the latest signal."""
    events_df = read_table(spark, folder, "raw_events")
    end_ts = get_reference_time(events_df, end)
    return machines.get_signal_history(
        events_df, machine_id, metric, start or end_ts - DAY, end_ts
    )


SIGNAL_HISTORY_LOOKUP_SQL = f"""
    SELECT event_id, sensor_id, event_ts, ingestion_ts, value, unit FROM {sql.SIGNALS}
    WHERE machine_id = 'M-70' AND metric = 'vibration' AND event_ts >= {sql.LATEST_SIGNAL_TS} - INTERVAL 24 HOUR"""


def machine_health_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build one dashboard row per machine with location, inactivity, vibration, urgent orders and rejected events."""
    dead_letters_df = read_table(spark, folder, "dead_letter_events")
    return machines.build_health_snapshot(
        read_table(spark, folder, "raw_events"), dead_letters_df
    )


MACHINE_HEALTH_SNAPSHOT_SQL = f"""
    WITH heard AS (SELECT machine_id, max(event_ts) AS last_signal_ts FROM {sql.SIGNALS} GROUP BY ALL)
    SELECT machine_id, machine_type, line_id, factory_id, last_signal_ts,
        coalesce(last_signal_ts < {sql.LATEST_SIGNAL_TS} - INTERVAL 1 HOUR, false) AS is_quiet,
        (SELECT avg(value) FROM {sql.VIBRATION} AS v
            WHERE v.machine_id = m.machine_id AND v.event_ts >= {sql.LATEST_SIGNAL_TS} - INTERVAL 24 HOUR) AS avg_vibration,
        (SELECT count(DISTINCT work_order_id) FROM {sql.URGENT_ORDERS} AS u WHERE u.machine_id = m.machine_id)
            AS open_high_orders,
        (SELECT count(*) FROM dead_letter_events AS d WHERE d.machine_id = m.machine_id) AS dead_letters
    FROM (SELECT DISTINCT machine_id FROM raw_events) AS m
    LEFT JOIN {sql.first_per_key(sql.METADATA, "machine_id", sql.LATEST_FIRST)} USING (machine_id)
    LEFT JOIN heard USING (machine_id)"""


def plant_metric_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate signal statistics per metric at the line, factory and company levels."""
    return machines.compute_metric_subtotals(read_table(spark, folder, "raw_events"))


PLANT_METRIC_SUBTOTALS_SQL = f"""
    SELECT metric, level, factory_id, line_id, count(*) AS sample_count, count(DISTINCT machine_id) AS machines,
        avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
    FROM (
        SELECT metric, machine_id, value, unnest(['line', 'factory', 'total']) AS level,
            unnest([factory, factory, '(all)']) AS factory_id, unnest([line, '(all)', '(all)']) AS line_id
        FROM (
            SELECT *, coalesce(factory_id, '(none)') AS factory, coalesce(line_id, '(none)') AS line
            FROM {sql.READINGS}))
    GROUP BY ALL"""


def machine_metadata_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new SCD Type 2 table of each machine's line, factory and type, with validity ranges."""
    return rebuild_machine_history(
        create_working_copy(spark, folder), read_table(spark, folder, "raw_events")
    ).rows()


MACHINE_METADATA_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT * FROM {sql.first_per_key(sql.METADATA, "machine_id, event_ts", sql.LATEST_FIRST)}
        QUALIFY [line_id, factory_id, machine_type]
            IS DISTINCT FROM lag([line_id, factory_id, machine_type]) OVER (PARTITION BY machine_id ORDER BY event_ts))
    SELECT machine_id, (row_number() OVER history)::INT AS version, line_id, factory_id, machine_type,
        event_ts AS valid_from, lead(event_ts) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY machine_id ORDER BY event_ts)"""


def signals_with_metadata_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each signal with its machine's type, line and factory as of the event time."""
    return metadata.signals_in_context(read_table(spark, folder, "raw_events"))


_SIGNALS_AND_METADATA = f"""
    {sql.SIGNALS} AS s ASOF LEFT JOIN {sql.first_per_key(sql.METADATA, "machine_id, event_ts", sql.LATEST_FIRST)} AS m
    ON s.machine_id = m.machine_id AND s.event_ts >= m.event_ts"""
SIGNALS_WITH_METADATA_AS_OF_SQL = f"""
    SELECT s.event_id, s.machine_id, s.event_ts, s.metric, s.value,
        m.machine_type, m.line_id, m.factory_id, m.event_ts AS metadata_ts
    FROM {_SIGNALS_AND_METADATA}"""


def signal_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Report signals whose line tag differs from the machine's metadata at event time, suggesting an outdated gateway."""
    return metadata.line_tag_mismatches(read_table(spark, folder, "raw_events"))


SIGNAL_LOCATION_MISMATCH_SQL = f"""
    SELECT s.machine_id, s.line_id AS signal_line_id, m.line_id AS metadata_line_id,
        count(*) AS signals, min(s.event_ts) AS first_ts, max(s.event_ts) AS last_ts
    FROM {_SIGNALS_AND_METADATA} WHERE s.line_id <> m.line_id GROUP BY ALL"""


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles per machine and metric, as baselines for alarm thresholds."""
    return sketches.estimate_value_percentiles(read_table(spark, folder, "raw_events"))


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting sensors and machines per factory, by day and overall."""
    return sketches.estimate_distinct_assets(read_table(spark, folder, "raw_events"))
