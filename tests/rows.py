"""Factories for test events, messages and edges. All rows built with them are synthetic."""

import hashlib
from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millwright import schemas
from millwright.schemas import Columns
from millwright.sources.snapshot import TABLES, table_path

TODAY = "2025-03-30"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_event_id_counter = count()


def at(time: str | datetime) -> datetime:
    """Parse a timestamp. The date defaults to `TODAY`, when DST starts in Berlin (02:00 jumps to 03:00)."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{TODAY} {time}")


def make_event(
    source: str, time: str | datetime, ingested: str | datetime | None = None, **fields
) -> dict:
    timestamps = {"event_ts": at(time), "ingestion_ts": at(ingested or time)}
    return {
        "event_id": f"e{next(_event_id_counter):06}",
        "source": source,
        "machine_id": "M-1",
        **timestamps,
        **fields,
    }


def signal(time: str | datetime, value: float | None = 1.0, **fields) -> dict:
    return make_event(
        schemas.SIGNAL,
        time,
        **{"sensor_id": "S-1", "metric": "vibration", "value": value, **fields},
    )


def make_metadata_event(
    time: str | datetime, line_id: str | None = "L-1", **fields
) -> dict:
    return make_event(
        schemas.METADATA,
        time,
        **{"line_id": line_id, "factory_id": "F-1", "machine_type": "fan", **fields},
    )


def make_work_order(
    time: str | datetime,
    work_order_id: str | None,
    status: str | None = "open",
    **fields,
) -> dict:
    fields = {
        "work_order_id": work_order_id,
        "status": status,
        "priority": "high",
        **fields,
    }
    return make_event(schemas.WORK_ORDER, time, **fields)


def make_edge(
    source: str, relationship: str, target: str, valid_from: str | datetime = "00:00"
) -> dict:
    return {
        "edge_id": hashlib.md5(
            f"{source}|{relationship}|{target}".encode()
        ).hexdigest(),
        "source_node_id": source,
        "source_node_type": source.partition(":")[0],
        "relationship": relationship,
        "target_node_id": target,
        "target_node_type": target.partition(":")[0],
        "valid_from": at(valid_from),
    }


def make_bucket(
    hour: str | datetime, value: float | None = 1.0, sample_count: int = 1, **fields
) -> dict:
    key = {"machine_id": "M-1", "metric": "vibration", "hour_start": at(hour)}
    aggregates = dict.fromkeys(("avg_value", "min_value", "max_value"), value)
    return {
        **key,
        "sample_count": sample_count,
        **aggregates,
        "last_event_ts": at(hour),
        **fields,
    }


def serialize_timestamps(row: dict) -> dict:
    """Return a copy of the event with its timestamps as ISO 8601 strings."""
    return {
        name: value.isoformat() if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def make_broker_messages(rows: Iterable[dict], first_seq_no: int = 1) -> list[dict]:
    """Convert events to broker messages with consecutive sequence numbers."""
    return [
        {"seq_no": seq_no, "batch_id": 1, **serialize_timestamps(row)}
        for seq_no, row in enumerate(rows, first_seq_no)
    ]


def make_arrow_table(columns: Columns, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def frame(spark: SparkSession, columns: Columns, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def make_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.EVENT, rows)


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.BROKER_FEED, make_broker_messages(rows))


def edges(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.EDGE, rows)


def write_snapshot(directory: Path, **tables: Iterable[dict]) -> str:
    """Write a snapshot and return its path. Tables that are not provided are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())),
            table_path(str(directory), name),
        )
    return str(directory)


def list_data_files(location: str) -> set[str]:
    """Return the relative paths of all Parquet files under a local directory."""
    directory = Path(location.removeprefix("file:"))
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}
