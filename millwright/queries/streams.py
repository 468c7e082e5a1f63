"""Streaming jobs that replay a snapshot in micro-batches. Each query returns its job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.checkpoint import make_scratch_path
from millwright.operators.work_orders import find_machines_with_current_urgent_orders
from millwright.plans.etl import build_change_report
from millwright.plans.ingest import list_batch_ids
from millwright.queries import sql
from millwright.queries.loading import RAW_UPSERT_NEWEST_WINS_SQL
from millwright.sources.jsonl import STRETCH_BYTES, stream_feed, write_batch_files
from millwright.sources.layouts import CORE_TABLES, DEAD_LETTERS, EDGES, RAW_EVENTS
from millwright.sources.playback import (
    write_feed_files,
    split_by_ingestion_time,
    stream_table,
    stretch_bytes,
)
from millwright.sources.snapshot import read_table, create_working_copy
from millwright.streaming import feed, machines, orders, rollup

_SIGNAL_FIELDS = ("source", "machine_id", "event_ts", "metric", "value")


def stream_etl_all_tables(
    spark: SparkSession, folder: str, most_bytes: int = STRETCH_BYTES
) -> DataFrame:
    """Run the full ETL job as a stream over the JSON Lines files and report the changes to the four core tables."""
    store = create_working_copy(spark, folder, *CORE_TABLES)
    input_dir = write_feed_files(spark, folder)
    feed.build_load_job(
        store,
        stream_feed(spark, input_dir, stretch_bytes(spark, input_dir, most_bytes)),
    ).catch_up()
    return build_change_report(
        store,
        {layout.name: read_table(spark, folder, layout.name) for layout in CORE_TABLES},
    )


STREAM_ETL_ALL_TABLES_SQL = f"""
    WITH valid AS (SELECT {sql.EVENT_FIELDS} FROM {sql.VALIDATED_LINES} WHERE reason = ''),
    dead AS (SELECT count(*) AS added FROM {sql.VALIDATED_LINES} WHERE reason <> ''),
    held AS (SELECT {sql.EVENT_FIELDS} FROM raw_events),
    events AS {sql.first_per_key("(FROM held UNION ALL FROM valid)", "event_id", f"ingestion_ts DESC, {sql.EVENT_FIELDS}")},
    replaced AS (FROM held EXCEPT FROM events),
    touched AS (
        SELECT old.sample_count AS was, new.sample_count AS becomes
        FROM (SELECT {sql.BUCKET_KEY} FROM {sql.hourly_buckets("(FROM valid UNION ALL FROM replaced)")})
        LEFT JOIN machine_signal_hourly AS old USING ({sql.BUCKET_KEY})
        LEFT JOIN {sql.hourly_buckets("events")} AS new USING ({sql.BUCKET_KEY})),
    changes(table_name, rows_before, rows_added, rows_removed, rows_changed) AS (
        SELECT 'raw_events', count(*), (SELECT count(*) FROM events) - count(*), 0, (SELECT count(*) FROM replaced)
        FROM held
        UNION ALL SELECT 'dead_letter_events', count(*), (FROM dead), 0, 0 FROM dead_letter_events
        UNION ALL SELECT 'machine_signal_hourly', (SELECT count(*) FROM machine_signal_hourly),
            count(becomes) FILTER (was IS NULL), count(was) FILTER (becomes IS NULL), count(*) FILTER (was <> becomes)
        FROM touched
        UNION ALL SELECT 'context_edges', (SELECT count(*) FROM context_edges),
            count(*) FILTER (change_type = 'added'), 0, count(*) FILTER (change_type = 'backdated')
        FROM {sql.merged_edges("valid")})
    SELECT table_name, rows_before + rows_added - rows_removed AS rows_after, rows_added, rows_removed, rows_changed
    FROM changes"""


def stream_ingest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the broker feed, quarantine invalid rows, upsert valid rows and return the updated event store."""
    store = create_working_copy(spark, folder, RAW_EVENTS, DEAD_LETTERS)
    feed.ingest_job(store, stream_table(spark, folder, "feed_events")).catch_up()
    return store.raw_events.rows()


STREAM_INGEST_UPSERT_SQL = RAW_UPSERT_NEWEST_WINS_SQL


def stream_files_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a file stream after half the batches, resume it and report the lines written per batch."""
    store = create_working_copy(spark, folder)
    input_dir = make_scratch_path(spark, "inbox")
    lines_df = read_table(spark, folder, "feed_lines")
    batch_ids = list_batch_ids(lines_df)
    midpoint = (len(batch_ids) + 1) // 2
    for run_batch_ids in (batch_ids[:midpoint], batch_ids[midpoint:]):
        write_batch_files(
            lines_df.where(col("batch_id").isin(run_batch_ids)), input_dir
        )
        feed.build_landing_job(store, input_dir).catch_up()
    return feed.build_landing_report(store)


STREAM_FILES_RESUME_SQL = f"""
    SELECT batch_id, count(*) FILTER (reason = '') AS valid_lines,
        count(DISTINCT event_id) FILTER (reason = '') AS valid_events,
        count(*) FILTER (reason <> '') AS dead_lines, count(*) FILTER (malformed) AS malformed_lines
    FROM {sql.VALIDATED_LINES} GROUP BY ALL"""


def stream_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an hourly rollup directly from the broker feed, handling duplicates, corrections and late events."""
    store = create_working_copy(spark, folder)
    rollup.exact_rollup_job(
        store, stream_table(spark, folder, "feed_events")
    ).catch_up()
    return store.hourly.rows()


STREAM_HOURLY_ROLLUP_SQL = (
    f"SELECT {sql.BUCKET_FIELDS} FROM {sql.hourly_buckets(sql.LATEST_FEED_EVENTS)}"
)


def stream_hourly_bounded_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored events in ingestion order to build an hourly rollup with a two-hour watermark."""
    store = create_working_copy(spark, folder)
    input_dir = make_scratch_path(spark, "inbox")
    events_df = read_table(spark, folder, "raw_events").select(
        *_SIGNAL_FIELDS, "ingestion_ts"
    )
    for batch_df in split_by_ingestion_time(events_df):
        batch_df.write.mode("append").parquet(input_dir)
        rollup.watermarked_rollup_job(
            store, spark.readStream.schema(events_df.schema).parquet(input_dir)
        ).catch_up()
    return store.hourly.rows()


def stream_context_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge edges from the broker feed into the stored graph as a stream and return the updated graph."""
    store = create_working_copy(spark, folder, EDGES)
    feed.edge_job(store, stream_table(spark, folder, "feed_events")).catch_up()
    return store.edges.rows()


STREAM_CONTEXT_EDGES_SQL = (
    f"SELECT {sql.EDGE_FIELDS} FROM {sql.merged_edges(sql.VALID_FEED)}"
)


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of validation failures per batch and rule to detect faulty producers in real time."""
    store = create_working_copy(spark, folder)
    fields = ("batch_id", "event_id", "ingestion_ts", *_SIGNAL_FIELDS)
    feed.reject_monitor_job(
        store, stream_table(spark, folder, "feed_events", fields)
    ).catch_up()
    return store.table(feed.RULE_FAILURES).rows()


STREAM_REJECT_MONITOR_SQL = f"""
    SELECT batch_id, rule, count(*) FILTER (contains(reason, rule || '; ')) AS failed_rows, count(*) AS batch_rows,
        failed_rows / batch_rows AS failure_rate
    FROM (
        SELECT batch_id, reason, unnest([
            'Missing event_id', 'Invalid or missing source', 'Missing machine_id', 'Invalid or missing event_ts',
            'Invalid or missing ingestion_ts', 'Missing metric or value for machine_signal']) AS rule
        FROM {sql.VALIDATED_FEED})
    GROUP BY batch_id, rule"""


def stream_sliding_top_vibration(spark: SparkSession, folder: str) -> DataFrame:
    """Track the top five machines by average vibration over a 24-hour window that slides hourly."""
    store = create_working_copy(spark, folder)
    machines.vibration_leaders_job(
        store, stream_table(spark, folder, "raw_events", _SIGNAL_FIELDS)
    ).catch_up()
    return store.table(machines.TOP_VIBRATION_MACHINES).rows()


STREAM_SLIDING_TOP_VIBRATION_SQL = f"""
    WITH periods AS (
        SELECT date_trunc('hour', event_ts) + to_hours(ahead) AS window_end, machine_id,
            avg(value) AS avg_vibration, count(*) AS sample_count
        FROM (SELECT *, unnest(generate_series(1, 24)) AS ahead FROM {sql.VIBRATION}) GROUP BY ALL)
    SELECT window_end, (row_number() OVER highest_first)::INT AS rank, machine_id, avg_vibration, sample_count
    FROM periods WINDOW highest_first AS (PARTITION BY window_end ORDER BY avg_vibration DESC, machine_id)
    QUALIFY rank <= 5"""


def stream_quiet_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each machine's signal gaps of more than an hour and when its signals resumed."""
    store = create_working_copy(spark, folder)
    events_df = stream_table(
        spark, folder, "raw_events", ("source", "machine_id", "event_ts")
    )
    machines.quiet_alerts_job(store, events_df).catch_up()
    return machines.quiet_alerts(store)


STREAM_QUIET_ALERTS_SQL = f"""
    SELECT * FROM (
        SELECT machine_id, event_ts AS last_signal_ts,
            lead(event_ts) OVER (PARTITION BY machine_id ORDER BY event_ts) AS resumed_ts
        FROM {sql.SIGNALS})
    WHERE coalesce(resumed_ts, {sql.LATEST_SIGNAL_TS}) > last_signal_ts + INTERVAL 1 HOUR"""


def stream_open_high_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return machines with multiple open high-priority work orders at the end of the stream, with the order IDs."""
    store = create_working_copy(spark, folder)
    events_df = stream_table(
        spark, folder, "raw_events", ("source", *orders.ORDER_STATES.columns)
    )
    orders.order_states_job(store, events_df).catch_up()
    return find_machines_with_current_urgent_orders(
        store.table(orders.ORDER_STATES).rows()
    )


STREAM_OPEN_HIGH_ORDERS_SQL = f"""
    SELECT machine_id, count(*) AS open_high_priority_count, list_sort(list(work_order_id)) AS work_order_ids
    FROM {sql.first_per_key(sql.ORDERS, "work_order_id", sql.LATEST_FIRST)}
    WHERE status = 'open' AND priority = 'high' GROUP BY ALL HAVING count(*) > 1"""


def stream_orders_with_recent_vibration(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each open high-priority work order event with its machine's vibration statistics for the preceding hour."""
    store = create_working_copy(spark, folder)
    fields = (*_SIGNAL_FIELDS, "event_id", "work_order_id", "status", "priority")
    orders.urgent_orders_job(
        store, stream_table(spark, folder, "raw_events", fields)
    ).catch_up()
    return store.table(orders.URGENT_ORDERS).rows()


STREAM_ORDERS_WITH_RECENT_VIBRATION_SQL = f"""
    SELECT o.event_id, o.work_order_id, o.machine_id, o.event_ts,
        count(v.value) AS readings, avg(v.value) AS avg_vibration, max(v.value) AS max_vibration
    FROM {sql.URGENT_ORDERS} AS o LEFT JOIN {sql.VIBRATION} AS v
        ON v.machine_id = o.machine_id AND v.event_ts BETWEEN o.event_ts - INTERVAL 1 HOUR AND o.event_ts
    GROUP BY ALL"""
