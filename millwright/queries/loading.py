"""Queries that load the feeds into the event store and the dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millwright.operators.dedup import deduplicate_by_batch_order
from millwright.operators.validation import get_valid_rows, get_rejected_rows, validate
from millwright.plans.ingest import split_batches, ingest, quarantine, upsert_backlog
from millwright.plans.replay import ingest_with_repairs
from millwright.queries import sql
from millwright.sources.jsonl import read_feed
from millwright.sources.layouts import DEAD_LETTERS, RAW_EVENTS
from millwright.sources.playback import write_feed_files
from millwright.sources.snapshot import read_table, create_working_copy


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, deduplicate and upsert the JSON-lines files as a single load and return the stored events."""
    store = create_working_copy(spark, folder, RAW_EVENTS, DEAD_LETTERS)
    ingest(store, read_feed(spark, write_feed_files(spark, folder)))
    return store.raw_events.rows()


INGEST_FEED_FILES_SQL = f"SELECT * FROM {sql.EVENTS_AFTER_LINES}"


def raw_upsert_last_load_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batches in order with last-write-wins semantics and return the stored events."""
    return _upsert_batches(spark, folder, newest_wins=False)


RAW_UPSERT_LAST_LOAD_WINS_SQL = f"SELECT * FROM {sql.EVENTS_AFTER_FEED}"


def raw_upsert_newest_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batches in order, keeping each event's latest record by ingestion time, and return the stored events."""
    return _upsert_batches(spark, folder, newest_wins=True)


_ALL_COPIES = f"""(
    SELECT {sql.EVENT_FIELDS}, NULL AS seq_no FROM raw_events
    UNION ALL SELECT {sql.EVENT_FIELDS}, seq_no FROM {sql.VALID_FEED})"""
RAW_UPSERT_NEWEST_WINS_SQL = f"""
    SELECT {sql.EVENT_FIELDS} FROM {sql.first_per_key(_ALL_COPIES, "event_id", "ingestion_ts DESC, seq_no NULLS FIRST")}"""


def _upsert_batches(
    spark: SparkSession, folder: str, *, newest_wins: bool
) -> DataFrame:
    store = create_working_copy(spark, folder, RAW_EVENTS)
    upsert_backlog(
        store, read_table(spark, folder, "feed_events"), newest_wins=newest_wins
    )
    return store.raw_events.rows()


def raw_daily_partition_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise stored events by date and source after an upsert that moves corrected events between daily partitions."""
    store = create_working_copy(spark, folder, RAW_EVENTS)
    store.raw_events.upsert(
        deduplicate_by_batch_order(
            get_valid_rows(validate(read_table(spark, folder, "feed_events")))
        )
    )
    return (
        store.raw_events.read()
        .groupBy("event_date", "source")
        .agg(
            count("*").alias("row_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


RAW_DAILY_PARTITION_UPSERT_SQL = f"""
    SELECT event_ts::DATE AS event_date, source, count(*) AS row_count,
        min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM {sql.EVENTS_AFTER_FEED} GROUP BY ALL"""


def dead_letter_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch's rejected rows and rejection reasons to the dead-letter table and return the table."""
    store = create_working_copy(spark, folder, DEAD_LETTERS)
    for load_id, batch in split_batches(
        read_table(spark, folder, "feed_events")
    ).items():
        quarantine(store, get_rejected_rows(validate(batch)), load_id)
    return store.dead_letters.rows()


DEAD_LETTER_APPEND_SQL = f"""
    SELECT event_id, machine_id, reason FROM dead_letter_events
    UNION ALL SELECT event_id, machine_id, reason FROM {sql.VALIDATED_FEED} WHERE reason <> ''"""


def dead_letter_repair_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and replay rejected broker messages and return the outcome for each."""
    store = create_working_copy(spark, folder, RAW_EVENTS, DEAD_LETTERS)
    return ingest_with_repairs(
        store, read_table(spark, folder, "feed_events"), "repaired"
    )
