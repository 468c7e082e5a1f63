"""Derive plant graph edges from events and compare them with the stored graph."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, elt, explode, isnull, lit, when

from millwright import schemas
from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.nodes import AFFECTS, BELONGS_TO, MONITORS, edge_id, node_id
from millwright.functions.values import is_true
from millwright.operators.timeline import RunningAggregate, Timeline

EDGE_KEY_COLUMNS = ("source_node_id", "relationship", "target_node_id")


class EdgeKind(NamedTuple):
    """Maps events from `event_source` to an edge from the node in `source_column` to the node in `target_column`."""

    event_source: str
    source_type: str
    source_column: str
    relationship: str
    target_type: str
    target_column: str


# No edges are derived from the line and factory tags on signals, because they lag when a machine moves.
EDGE_KINDS = (
    EdgeKind(schemas.SIGNAL, "sensor", "sensor_id", MONITORS, "machine", "machine_id"),
    EdgeKind(schemas.METADATA, "machine", "machine_id", BELONGS_TO, "line", "line_id"),
    EdgeKind(schemas.METADATA, "line", "line_id", BELONGS_TO, "factory", "factory_id"),
    EdgeKind(
        schemas.WORK_ORDER,
        "workorder",
        "work_order_id",
        AFFECTS,
        "machine",
        "machine_id",
    ),
)


def derive_edges(events: DataFrame) -> DataFrame:
    """Derive the distinct edges from events, each valid from its earliest event time.

    All edge kinds share one scan and one aggregation. IDs are prefixed and hashed afterwards, per edge, not per event.
    """
    kind_indices = [
        when(col("source") == source, lit(_get_kind_indices(source)))
        for source in schemas.SOURCES
    ]
    observations = events.withColumn("kind", explode(coalesce(*kind_indices))).select(
        "kind",
        _select_by_kind([col(kind.source_column) for kind in EDGE_KINDS]).alias(
            "source_id"
        ),
        _select_by_kind([col(kind.target_column) for kind in EDGE_KINDS]).alias(
            "target_id"
        ),
        "event_ts",
    )
    edges = (
        observations.where(col("source_id").isNotNull() & col("target_id").isNotNull())
        .groupBy("kind", "source_id", "target_id")
        .agg(F.min("event_ts").alias("valid_from"))
    )

    source_type = _select_by_kind([lit(kind.source_type) for kind in EDGE_KINDS])
    target_type = _select_by_kind([lit(kind.target_type) for kind in EDGE_KINDS])
    relationship = _select_by_kind([lit(kind.relationship) for kind in EDGE_KINDS])
    source = node_id(source_type, col("source_id"))
    target = node_id(target_type, col("target_id"))
    return edges.select(
        edge_id(source, relationship, target).alias("edge_id"),
        source.alias("source_node_id"),
        source_type.alias("source_node_type"),
        relationship.alias("relationship"),
        target.alias("target_node_id"),
        target_type.alias("target_node_type"),
        "valid_from",
    )


def _get_kind_indices(source: str) -> list[int]:
    return [
        index for index, kind in enumerate(EDGE_KINDS) if kind.event_source == source
    ]


def _select_by_kind(choices: list[Column]) -> Column:
    return elt(col("kind") + 1, *choices)


def detect_edge_changes(
    stored_edges: DataFrame, observed_edges: DataFrame
) -> DataFrame:
    """Return observed edges that are new or start earlier than stored, with `change_type` 'added' or 'backdated'."""
    existing = stored_edges.select("edge_id", col("valid_from").alias("known_from"))
    change_type = when(isnull("known_from"), "added").when(
        col("valid_from") < col("known_from"), "backdated"
    )
    changes = observed_edges.join(existing, "edge_id", "left").withColumn(
        "change_type", change_type
    )
    return changes.where(col("change_type").isNotNull()).drop("known_from")


def find_stale_edges(stored_edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return stored edges no longer backed by any event. `moved_on` is true if the source now has another target."""
    derived_edges = checkpoint_with_metrics(
        derive_edges(events).select(*EDGE_KEY_COLUMNS)
    )
    active_sources = checkpoint_with_metrics(
        derived_edges.frame.select(
            "source_node_id", "relationship", lit(True).alias("moved_on")
        ).distinct()
    )
    return (
        stored_edges.join(derived_edges.lookup(), list(EDGE_KEY_COLUMNS), "left_anti")
        .join(active_sources.lookup(), ["source_node_id", "relationship"], "left")
        .select(
            "edge_id",
            *EDGE_KEY_COLUMNS,
            "valid_from",
            is_true(col("moved_on")).alias("moved_on")
        )
    )


def with_validity_intervals(edges: DataFrame) -> DataFrame:
    """Add `valid_to` and `is_current` to edges to support point-in-time queries.

    An edge ends when its source is next observed with another target: a sensor has one machine at a time, a machine
    one line and a line one factory. A work order may affect several machines at once, so its edges stay open-ended.
    """
    partition_keys = ["source_node_id", "relationship"]
    edges = edges.select("edge_id", *EDGE_KEY_COLUMNS, "valid_from")
    is_exclusive = col("relationship").isin(MONITORS, BELONGS_TO)
    exclusive_edges = edges.where(is_exclusive)

    starts = (
        exclusive_edges.select(*partition_keys, "valid_from")
        .distinct()
        .withColumn("valid_to", col("valid_from"))
    )
    timeline = Timeline.of(exclusive_edges, partition_keys, "valid_from")
    intervals = timeline.accumulate(
        starts, {"valid_to": RunningAggregate(F.min, later=True)}, inclusive=False
    )
    return (
        exclusive_edges.join(intervals, [*partition_keys, "valid_from"])
        .unionByName(edges.where(~is_exclusive), allowMissingColumns=True)
        .select(*edges.columns, "valid_to", isnull("valid_to").alias("is_current"))
    )
