"""End-to-end ETL queries: full run, initial load, scheduled loads and restart after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from millwright.plans import etl
from millwright.plans.ingest import BATCH_LOAD_PREFIX, split_batches, ingest
from millwright.plans.run_log import RUN_LOG
from millwright.queries import sql
from millwright.sources.layouts import CORE_TABLES
from millwright.sources.playback import write_feed_files
from millwright.sources.snapshot import read_table, create_working_copy
from millwright.sources.store import Store


def etl_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL job on the JSON-lines files and report rows written and before/after row counts per table."""
    store = create_working_copy(spark, folder, *CORE_TABLES)
    rows_before = etl.get_row_counts(store)
    rows_written = etl.run_files(store, write_feed_files(spark, folder))
    return etl.build_table_report(
        store, rows_before=rows_before, rows_written=rows_written
    )


ETL_FULL_RUN_SQL = f"""
    WITH events AS {sql.EVENTS_AFTER_LINES},
    dead AS (SELECT * FROM {sql.VALIDATED_LINES} WHERE reason <> ''),
    dirty AS {sql.dirty_buckets("events")},
    derived AS {sql.edges("events")},
    counts(table_name, rows_before, rows_written, rows_added) AS (VALUES
        ('raw_events', (SELECT count(*) FROM raw_events), (SELECT count(*) FROM {sql.LATEST_LINE_EVENTS}),
            (SELECT count(*) FROM events ANTI JOIN raw_events USING (event_id))),
        ('dead_letter_events', (SELECT count(*) FROM dead_letter_events), (SELECT count(*) FROM dead),
            (SELECT count(*) FROM dead)),
        ('machine_signal_hourly', (SELECT count(*) FROM machine_signal_hourly), (SELECT count(*) FROM dirty),
            (SELECT count(*) FROM dirty ANTI JOIN machine_signal_hourly USING ({sql.BUCKET_KEY}))),
        ('context_edges', (SELECT count(*) FROM context_edges), (SELECT count(*) FROM derived),
            (SELECT count(*) FROM derived ANTI JOIN context_edges USING (edge_id))))
    SELECT table_name, rows_before, rows_written, rows_before + rows_added AS rows_after FROM counts"""


def etl_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly rollup after an initial load into an empty store. It covers only recently ingested signals."""
    store = create_working_copy(spark, folder)
    etl.run_files(store, write_feed_files(spark, folder))
    return store.hourly.rows()


ETL_FIRST_RUN_SQL = f"WITH events AS {sql.LATEST_LINE_EVENTS} SELECT {sql.BUCKET_FIELDS} FROM {sql.dirty_buckets('events')}"


def etl_scheduled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run one incremental load per broker feed batch and return the resulting hourly rollup."""
    store = create_working_copy(spark, folder, *CORE_TABLES)
    etl.run_pending(store, split_batches(read_table(spark, folder, "feed_events")))
    return store.hourly.rows()


# `states` is the event store after each run; `recomputed` holds each bucket from the last run that refreshed it.
_RUNS = f"""
    WITH versions AS (
        SELECT {sql.EVENT_FIELDS}, NULL AS batch_id, NULL AS seq_no FROM raw_events
        UNION ALL SELECT {sql.EVENT_FIELDS}, batch_id, seq_no FROM {sql.VALID_FEED}),
    states AS (
        SELECT * FROM (SELECT DISTINCT batch_id AS run FROM feed_events)
        JOIN versions ON batch_id IS NULL OR batch_id <= run
        QUALIFY row_number() OVER (
            PARTITION BY run, event_id ORDER BY batch_id DESC NULLS LAST, ingestion_ts DESC, seq_no) = 1),
    marked AS (SELECT *, max(ingestion_ts) OVER (PARTITION BY run) AS mark FROM states WHERE source = 'machine_signal'),
    dirty AS (
        SELECT run, machine_id, metric, date_trunc('hour', event_ts) AS hour_start, count(*) AS sample_count,
            avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, max(event_ts) AS last_event_ts
        FROM marked WHERE metric IS NOT NULL GROUP BY ALL HAVING max(ingestion_ts) >= max(mark) - INTERVAL 2 HOUR),
    recomputed AS {sql.first_per_key("dirty", sql.BUCKET_KEY, "run DESC")},
    hourly AS {sql.upsert("machine_signal_hourly", "recomputed", sql.BUCKET_KEY, sql.BUCKET_FIELDS)}"""
ETL_SCHEDULED_LOADS_SQL = f"{_RUNS} SELECT * FROM hourly"


def etl_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run one load per broker feed batch and return the logged row counts, high-water mark and lag for alerting."""
    store = create_working_copy(spark, folder, *CORE_TABLES)
    etl.run_pending(store, split_batches(read_table(spark, folder, "feed_events")))
    batch_id = (
        substr("load_id", lit(len(BATCH_LOAD_PREFIX) + 1))
        .cast("bigint")
        .alias("batch_id")
    )
    return (
        store.table(RUN_LOG)
        .rows()
        .select(batch_id, "*")
        .drop("load_id", "edges_written")
    )


ETL_RUN_METRICS_SQL = f"""
    {_RUNS},
    lags AS (SELECT *, (epoch_us(ingestion_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM states WHERE batch_id = run),
    ranked AS (
        SELECT *,
            100 * row_number() OVER (PARTITION BY run ORDER BY lag) >= 99 * count(*) OVER (PARTITION BY run) AS top
        FROM lags LEFT JOIN (SELECT DISTINCT run, mark FROM marked) USING (run)),
    figures AS (
        SELECT batch_id, count(*) AS events, avg(lag) AS avg_lag, max(lag) AS max_lag, min(lag) FILTER (top) AS p99_lag,
            count(*) FILTER (lag > 7200) AS late,
            count(*) FILTER (source = 'machine_signal' AND ingestion_ts < mark - INTERVAL 2 HOUR) AS behind
        FROM ranked GROUP BY ALL)
    SELECT batch_id, rows_read, dead_rows, coalesce(events, 0) AS events_written,
        (SELECT max(mark) FROM marked WHERE run = loads.batch_id) AS high_water_mark,
        (SELECT count(*) FROM dirty WHERE run = loads.batch_id) AS buckets_written,
        avg_lag, max_lag, p99_lag, coalesce(late, 0) AS late_events, coalesce(behind, 0) AS signals_behind
    FROM (
        SELECT batch_id, count(*) AS rows_read, count(*) FILTER (reason <> '') AS dead_rows
        FROM {sql.VALIDATED_FEED} GROUP BY ALL) AS loads
    LEFT JOIN figures USING (batch_id)"""


def etl_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure right after the last load's ingest step, then restart the job to complete the load.

    Returns each table's row count before the first load and after the restart.
    """
    store = create_working_copy(spark, folder, *CORE_TABLES)
    rows_before = etl.get_row_counts(store)
    loads = split_batches(read_table(spark, folder, "feed_events"))
    if loads:
        *earlier_load_ids, last_load_id = loads
        etl.run_pending(
            store, {load_id: loads[load_id] for load_id in earlier_load_ids}
        )
        ingest(store, loads[last_load_id], last_load_id)

    reopened_store = Store(spark, store.root)
    etl.run_pending(reopened_store, loads)
    return etl.build_table_report(reopened_store, rows_before=rows_before)


ETL_RESTART_AFTER_STOP_SQL = f"""
    {_RUNS}
    SELECT * FROM (VALUES
        ('raw_events', (SELECT count(*) FROM raw_events), (SELECT count(DISTINCT event_id) FROM versions)),
        ('dead_letter_events', (SELECT count(*) FROM dead_letter_events),
            (SELECT count(*) FROM dead_letter_events) + (SELECT count(*) FROM {sql.VALIDATED_FEED} WHERE reason <> '')),
        ('machine_signal_hourly', (SELECT count(*) FROM machine_signal_hourly), (SELECT count(*) FROM hourly)),
        ('context_edges', (SELECT count(*) FROM context_edges),
            (SELECT count(*) FROM (SELECT edge_id FROM context_edges UNION SELECT edge_id FROM {sql.edges("states")})))
    ) AS counts(table_name, rows_before, rows_after)"""
