"""Column names and types of the feeds and tables.

Timestamps have no zone: they are wall-clock times, and no result depends on the session's time zone.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The values of `source` that the feed supports.
SIGNAL = "machine_signal"
METADATA = "machine_metadata"
WORK_ORDER = "cmms_work_order"
SOURCES = (SIGNAL, METADATA, WORK_ORDER)

EVENT: Columns = {
    "event_id": "string",
    "source": "string",
    "machine_id": "string",
    "sensor_id": "string",
    "event_ts": "timestamp_ntz",
    "ingestion_ts": "timestamp_ntz",
    "metric": "string",
    "value": "double",
    "unit": "string",
    "factory_id": "string",
    "line_id": "string",
    "work_order_id": "string",
    "status": "string",
    "machine_type": "string",
    "priority": "string",
}
EVENT_TIMESTAMP_COLUMNS = ("event_ts", "ingestion_ts")
# The event table also stores the date of each timestamp, for partition pruning and row group skipping.
EVENT_DATE_COLUMNS = {"event_date": "event_ts", "ingestion_date": "ingestion_ts"}

# Schema of an incoming event: timestamps remain strings until validation.
MESSAGE: Columns = {**EVENT, **dict.fromkeys(EVENT_TIMESTAMP_COLUMNS, "string")}
BROKER_FEED: Columns = {"seq_no": "bigint", "batch_id": "bigint", **MESSAGE}
LINE_FEED: Columns = {"batch_id": "bigint", "json_line": "string"}

DEAD_LETTER: Columns = {
    "event_id": "string",
    "machine_id": "string",
    "reason": "string",
}

BUCKET_KEY = ("machine_id", "metric", "hour_start")
BUCKET_MEASURES: Columns = {
    "sample_count": "bigint",
    "avg_value": "double",
    "min_value": "double",
    "max_value": "double",
    "last_event_ts": "timestamp_ntz",
}
BUCKET: Columns = {
    "machine_id": "string",
    "metric": "string",
    "hour_start": "timestamp_ntz",
    **BUCKET_MEASURES,
}

EDGE: Columns = {
    "edge_id": "string",
    "source_node_id": "string",
    "source_node_type": "string",
    "relationship": "string",
    "target_node_id": "string",
    "target_node_type": "string",
    "valid_from": "timestamp_ntz",
}

AUDIT_COLUMNS: Columns = {"created_at": "timestamp_ntz"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
