"""Keys, partitioning and sort order of each table in a store."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from millwright import schemas
from millwright.functions.nodes import RELATIONSHIPS
from millwright.schemas import Columns


class DerivedColumn(NamedTuple):
    """A derived column's data type and the SQL expression that is cast to it."""

    kind: str
    expression: str


def day_of(time: str) -> DerivedColumn:
    """Derive a date column from a timestamp. Spark can skip Parquet row groups by date, but not by `timestamp_ntz`."""
    return DerivedColumn("date", time)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Every table also has `created_at`, the UTC time at which each row was last written.

    Attributes:
        columns: The data columns.
        key: The primary key. A table that has one is maintained by upserts.
        partition: The partition column. Required for a keyed table, and must not be part of the key.
        derived: Columns computed from other columns. May include the partition column.
        sort: Sort order within a keyed table's files, which enables row group skipping. Defaults to the key.
        origin: Optional lineage columns.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition: str | None = None
    derived: Mapping[str, DerivedColumn] = field(default_factory=dict)
    sort: tuple[str, ...] = ()
    origin: Columns = field(default_factory=dict)

    @property
    def given_columns(self) -> Columns:
        """The columns that a writer supplies."""
        return {**self.columns, **self.origin}

    @property
    def stored_columns(self) -> Columns:
        """All columns in catalog order, with the partition column last."""
        derived = {name: column.kind for name, column in self.derived.items()}
        columns = {**self.given_columns, **schemas.AUDIT_COLUMNS, **derived}
        if self.partition:
            columns[self.partition] = columns.pop(self.partition)
        return columns

    @property
    def partition_follows_key(self) -> bool:
        """Whether a key always maps to the same partition."""
        return self.derived.get(self.partition) in map(day_of, self.key)


RAW_EVENTS = TableSpec(
    "raw_events",
    schemas.EVENT,
    key=("event_id",),
    partition="event_date",
    derived={
        name: day_of(ts_column)
        for name, ts_column in schemas.EVENT_DATE_COLUMNS.items()
    },
    sort=("source", "event_id"),
    origin={"seq_no": "bigint"},
)
DEAD_LETTERS = TableSpec(
    "dead_letter_events",
    schemas.DEAD_LETTER,
    partition="load_id",
    origin={"seq_no": "bigint", "load_id": "string"},
)
# For a bucket whose signals have expired, `saved_until` is the latest load time of those signals.
HOURLY = TableSpec(
    "machine_signal_hourly",
    schemas.BUCKET,
    key=schemas.BUCKET_KEY,
    partition="day",
    derived={"day": day_of("hour_start")},
    origin={"saved_until": "timestamp_ntz"},
)
# Arbitrary strings are not safe as folder names, so unknown relationships share the OTHER partition.
EDGES = TableSpec(
    "context_edges",
    schemas.EDGE,
    key=("edge_id",),
    partition="kind",
    derived={
        "kind": DerivedColumn(
            "string", f"if(relationship IN {RELATIONSHIPS}, relationship, 'OTHER')"
        )
    },
    sort=("target_node_id",),
)

CORE_TABLES = (RAW_EVENTS, DEAD_LETTERS, HOURLY, EDGES)
