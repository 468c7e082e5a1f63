"""SQL fragments shared by multiple queries."""

EVENT_FIELDS = """event_id, source, machine_id, sensor_id, event_ts, ingestion_ts, metric, value, unit,
    factory_id, line_id, work_order_id, status, machine_type, priority"""
BUCKET_FIELDS = "machine_id, metric, hour_start, sample_count, avg_value, min_value, max_value, last_event_ts"
EDGE_FIELDS = "edge_id, source_node_id, source_node_type, relationship, target_node_id, target_node_type, valid_from"
BUCKET_KEY = "machine_id, metric, hour_start"
LATEST_FIRST = "event_ts DESC, ingestion_ts DESC, event_id DESC"
SOURCES = "('machine_signal', 'machine_metadata', 'cmms_work_order')"

SIGNALS = "(SELECT * FROM raw_events WHERE source = 'machine_signal')"
METADATA = "(SELECT * FROM raw_events WHERE source = 'machine_metadata')"
ORDERS = "(SELECT * FROM raw_events WHERE source = 'cmms_work_order' AND work_order_id IS NOT NULL)"
URGENT_ORDERS = "(SELECT * FROM raw_events WHERE source = 'cmms_work_order' AND status = 'open' AND priority = 'high')"
READINGS = f"(SELECT * FROM {SIGNALS} WHERE metric IS NOT NULL AND isfinite(value))"
VIBRATION = f"(SELECT * FROM {READINGS} WHERE metric = 'vibration')"
LATEST_SIGNAL_TS = f"(SELECT max(event_ts) FROM {SIGNALS})"

_STRING_FIELDS = """event_id source machine_id sensor_id metric unit factory_id line_id work_order_id status machine_type
    priority""".split()
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?(?:Z|[+-]\d\d:\d\d)?$"
_JSON_FIELDS = ", ".join(
    f"nullif(doc ->> '{name}', '') AS {name}"
    for name in (*_STRING_FIELDS, "event_ts", "ingestion_ts")
)

JSON_LINES = r"""(
    SELECT batch_id,
        CASE WHEN json_valid(json_line) AND regexp_matches(json_line, '^\s*\{') THEN json_line END::JSON AS doc
    FROM feed_lines WHERE regexp_matches(json_line, '\S'))"""
PARSED_LINES = rf"""(
    SELECT batch_id, {_JSON_FIELDS}, doc IS NULL AS malformed,
        CASE WHEN regexp_full_match(doc ->> 'value', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(doc ->> 'value' AS DOUBLE) END AS value
    FROM {JSON_LINES})"""


def _parse_timestamp(name: str) -> str:
    return rf"""CASE WHEN regexp_matches({name}, '{_TIMESTAMP_PATTERN}') AND {name} >= '0001'
        THEN try_cast(regexp_replace({name}, '{_TIMESTAMP_PATTERN}', '\1\2') AS TIMESTAMP) END AS {name}"""


def validate(feed: str) -> str:
    """Build a subquery that cleans the rows of `feed` and lists their validation failures in `reason`."""
    string_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_FIELDS)
    return f"""(
        SELECT *,
            if(event_id IS NULL, 'Missing event_id; ', '')
            || if(source IN {SOURCES}, '', 'Invalid or missing source; ')
            || if(machine_id IS NULL, 'Missing machine_id; ', '')
            || if(event_ts IS NULL, 'Invalid or missing event_ts; ', '')
            || if(ingestion_ts IS NULL, 'Invalid or missing ingestion_ts; ', '')
            || if(source = 'machine_signal' AND (metric IS NULL OR value IS NULL),
                'Missing metric or value for machine_signal; ', '') AS reason
        FROM (
            SELECT * REPLACE (
                {string_exprs}, {_parse_timestamp("event_ts")}, {_parse_timestamp("ingestion_ts")}, if(isnan(value), NULL, value) AS value)
            FROM {feed}))"""


def first_per_key(relation: str, key: str, order_by: str) -> str:
    """Build a subquery that deduplicates `relation` on `key`, keeping the first row according to `order_by`."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def upsert(table: str, batch: str, key: str, fields: str) -> str:
    """Build a subquery for the result of upserting `batch` into `table` on `key`."""
    return f"""(
        WITH batch AS (SELECT {fields} FROM {batch})
        SELECT * FROM batch UNION ALL SELECT {fields} FROM {table} ANTI JOIN batch USING ({key}))"""


def hourly_buckets(events: str) -> str:
    """Build a subquery that aggregates the signals in `events` into hourly buckets with their latest ingestion time."""
    return f"""(
        SELECT machine_id, metric, date_trunc('hour', event_ts) AS hour_start, count(*) AS sample_count,
            avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, max(event_ts) AS last_event_ts,
            max(ingestion_ts) AS last_ingested
        FROM {events} WHERE source = 'machine_signal' AND metric IS NOT NULL GROUP BY ALL)"""


def dirty_buckets(events: str) -> str:
    """Build a subquery for the `hourly_buckets` that an incremental run recomputes."""
    high_water_mark = (
        f"(SELECT max(ingestion_ts) FROM {events} WHERE source = 'machine_signal')"
    )
    return f"(SELECT * FROM {hourly_buckets(events)} WHERE last_ingested >= {high_water_mark} - INTERVAL 2 HOUR)"


def edges(events: str) -> str:
    """Build a subquery that derives graph edges from `events`."""
    return f"""(
        SELECT a_type || ':' || a AS source_node_id, a_type AS source_node_type, relationship,
            b_type || ':' || b AS target_node_id, b_type AS target_node_type,
            md5(a_type || ':' || a || '|' || relationship || '|' || b_type || ':' || b) AS edge_id,
            min(event_ts) AS valid_from
        FROM (
            SELECT source, event_ts,
                unnest(['machine_signal', 'machine_metadata', 'machine_metadata', 'cmms_work_order']) AS shown_by,
                unnest(['sensor', 'machine', 'line', 'workorder']) AS a_type,
                unnest([sensor_id, machine_id, line_id, work_order_id]) AS a,
                unnest(['MONITORS', 'BELONGS_TO', 'BELONGS_TO', 'AFFECTS']) AS relationship,
                unnest(['machine', 'line', 'factory', 'machine']) AS b_type,
                unnest([machine_id, line_id, factory_id, machine_id]) AS b
            FROM {events})
        WHERE source = shown_by AND a IS NOT NULL AND b IS NOT NULL GROUP BY ALL)"""


def merged_edges(events: str) -> str:
    """Build a subquery that merges the edges from `events` with the stored edges and adds a `change_type` to each."""
    edge_columns = (
        "source_node_id",
        "source_node_type",
        "relationship",
        "target_node_id",
        "target_node_type",
    )
    return f"""(
        SELECT edge_id, {", ".join(f"coalesce(held.{name}, seen.{name}) AS {name}" for name in edge_columns)},
            least(held.valid_from, seen.valid_from) AS valid_from,
            CASE WHEN held.valid_from IS NULL THEN 'added' WHEN seen.valid_from < held.valid_from THEN 'backdated'
                ELSE 'kept' END AS change_type
        FROM context_edges AS held FULL JOIN {edges(events)} AS seen USING (edge_id))"""


VALIDATED_FEED = validate("feed_events")
VALID_FEED = f"(SELECT * FROM {VALIDATED_FEED} WHERE reason = '')"
LAST_LOADED_EVENTS = first_per_key(
    VALID_FEED, "event_id", "batch_id DESC, ingestion_ts DESC, seq_no"
)
LATEST_FEED_EVENTS = first_per_key(VALID_FEED, "event_id", "ingestion_ts DESC, seq_no")
EVENTS_AFTER_FEED = upsert("raw_events", LAST_LOADED_EVENTS, "event_id", EVENT_FIELDS)

VALIDATED_LINES = validate(PARSED_LINES)
LATEST_LINE_EVENTS = first_per_key(
    f"(SELECT * FROM {VALIDATED_LINES} WHERE reason = '')",
    "event_id",
    f"ingestion_ts DESC, {EVENT_FIELDS}",
)
EVENTS_AFTER_LINES = upsert("raw_events", LATEST_LINE_EVENTS, "event_id", EVENT_FIELDS)
