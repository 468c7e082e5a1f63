"""Queries that read, validate and profile the feeds."""

from pyspark.sql import DataFrame, SparkSession

from millwright import schemas
from millwright.operators import feed_quality
from millwright.operators.dedup import validate_and_deduplicate
from millwright.operators.sketches import find_heavy_hitters
from millwright.operators.validation import validate
from millwright.plans.ingest import quarantine
from millwright.queries import sql
from millwright.sources.jsonl import read_feed
from millwright.sources.playback import write_feed_files
from millwright.sources.snapshot import read_table, create_working_copy


def feed_read_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages from the JSON-lines files, flagging lines that are not a single JSON object as malformed."""
    return read_feed(spark, write_feed_files(spark, folder))


FEED_READ_JSONL_SQL = (
    f"SELECT batch_id, {sql.EVENT_FIELDS}, malformed FROM {sql.PARSED_LINES}"
)


def feed_validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each broker message with its parsed timestamps and failed validation rules."""
    validated = validate(read_table(spark, folder, "feed_events"))
    return validated.select(
        "seq_no", "event_id", "machine_id", *schemas.EVENT_TIMESTAMP_COLUMNS, "reason"
    )


FEED_VALIDATE_RULES_SQL = f"""
    SELECT seq_no, event_id, machine_id, event_ts, ingestion_ts, reason FROM {sql.VALIDATED_FEED}"""


def feed_dedup_newest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid record per event in the broker feed, writing rejected rows to a dead-letter table."""
    events, rejected_rows = validate_and_deduplicate(
        read_table(spark, folder, "feed_events").drop("batch_id")
    )
    quarantine(create_working_copy(spark, folder), rejected_rows)
    return events.select(*schemas.EVENT)


FEED_DEDUP_NEWEST_SQL = f"SELECT {sql.EVENT_FIELDS} FROM {sql.LATEST_FEED_EVENTS}"


def feed_duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate event IDs and the columns in which their records conflict."""
    return feed_quality.find_duplicate_conflicts(
        read_table(spark, folder, "feed_events")
    )


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in feed_quality.PAYLOAD_COLUMNS
)
FEED_DUPLICATE_CONFLICTS_SQL = f"""
    SELECT event_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
        count(DISTINCT ({", ".join(feed_quality.PAYLOAD_COLUMNS)})) AS versions,
        list_sort(list_distinct([{_DIFFERING}])) AS differing_columns
    FROM feed_events WHERE event_id <> '' GROUP BY event_id HAVING count(*) > 1"""


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's JSON keys and types to detect schema drift: new fields, renames and type changes."""
    return feed_quality.profile_json_fields(read_table(spark, folder, "feed_lines"))


FEED_SCHEMA_DRIFT_SQL = f"""
    SELECT item.key AS field,
        CASE WHEN item.type = 'VARCHAR' THEN 'string' WHEN item.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(item.type) END AS json_type,
        count(*) AS line_count, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
        item.key IN {tuple(schemas.MESSAGE)} AS known
    FROM {sql.JSON_LINES}, json_each(doc) AS item GROUP BY ALL"""


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a dry run of each pending batch: rows read, rejected, dropped as duplicates, inserted and replaced."""
    return feed_quality.summarise_load(
        read_table(spark, folder, "feed_events"),
        read_table(spark, folder, "raw_events"),
    )


INGEST_RUN_SUMMARY_SQL = f"""
    WITH judged AS (SELECT batch_id, seq_no, if(reason = '', event_id, NULL) AS id FROM {sql.VALIDATED_FEED}),
    marked AS (
        SELECT *, id IN (SELECT event_id FROM raw_events) OR batch_id > min(batch_id) OVER (PARTITION BY id) AS known
        FROM judged)
    SELECT batch_id, count(*) AS rows_read, count(*) - count(id) AS dead_rows,
        count(id) - count(DISTINCT id) AS duplicate_rows, count(DISTINCT id) AS valid_events,
        count(DISTINCT id) FILTER (NOT known) AS inserted, count(DISTINCT id) FILTER (known) AS replaced,
        coalesce((list(seq_no ORDER BY seq_no) FILTER (id IS NULL))[1:5], []) AS first_dead
    FROM marked GROUP BY batch_id"""


def approx_heavy_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters, machines that send at least 1% of the broker feed, without keeping a counter per machine."""
    return find_heavy_hitters(read_table(spark, folder, "feed_events"))


APPROX_HEAVY_MACHINES_SQL = """
    SELECT machine_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM feed_events WHERE machine_id <> '' GROUP BY machine_id QUALIFY 100 * estimated_rows >= total_rows"""
