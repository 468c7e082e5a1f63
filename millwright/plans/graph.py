"""Jobs that maintain the plant graph and the tables derived from it and from machine metadata."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.checkpoint import checkpoint_with_metrics
from millwright.operators.edges import (
    derive_edges,
    detect_edge_changes,
    with_validity_intervals,
)
from millwright.operators.graph_profile import compute_node_degrees
from millwright.operators.metadata import build_metadata_history
from millwright.sources.keyed import stored
from millwright.sources.layouts import TableSpec
from millwright.sources.store import Store
from millwright.sources.table import Table

log = logging.getLogger(__name__)

_VALIDITY_COLUMNS = {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"}
NODES = TableSpec(
    "context_nodes",
    {
        "node_id": "string",
        "node_type": "string",
        "out_degree": "bigint",
        "in_degree": "bigint",
        "first_seen": "timestamp_ntz",
    },
)
EDGE_HISTORY = TableSpec(
    "context_edge_history",
    {
        "edge_id": "string",
        "source_node_id": "string",
        "relationship": "string",
        "target_node_id": "string",
        **_VALIDITY_COLUMNS,
        "is_current": "boolean",
    },
)
MACHINE_HISTORY = TableSpec(
    "machine_history",
    {
        "machine_id": "string",
        "version": "int",
        "line_id": "string",
        "factory_id": "string",
        "machine_type": "string",
        **_VALIDITY_COLUMNS,
    },
)


def rebuild_edges(store: Store, events: DataFrame) -> int:
    """Unconditionally upsert the edges derived from `events` and return their count. Other stored edges are kept."""
    upserted_count = store.edges.put(derive_edges(events))
    log.info("Upserted %d edges.", upserted_count)
    return upserted_count


def merge_observed_edges(store: Store, observed_edges: DataFrame) -> int:
    """Insert new edges, backdate existing ones, and return the number changed.

    Unlike `rebuild_edges`, this never moves `valid_from` later, so it is safe after old events have expired.
    """
    is_earlier = col("valid_from") < stored("valid_from")
    return store.edges.upsert(
        observed_edges, when=is_earlier, update={"valid_from": col("valid_from")}
    )


def merge_edges(store: Store, events: DataFrame) -> DataFrame:
    """Merge the edges derived from `events` and return the graph with each edge's `change_type`."""
    changes = checkpoint_with_metrics(
        detect_edge_changes(store.edges.read(), derive_edges(events))
    )
    merge_observed_edges(store, changes.frame)
    merged = store.edges.rows().join(
        changes.lookup("edge_id", "change_type"), "edge_id", "left"
    )
    return merged.fillna("kept", "change_type")


def rebuild_nodes(store: Store, edges: DataFrame) -> Table:
    """Rebuild the node table from `edges`."""
    return _rebuild_table(store, NODES, compute_node_degrees(edges))


def rebuild_edge_history(store: Store, edges: DataFrame) -> Table:
    """Rebuild the edge history table with each edge's validity interval."""
    return _rebuild_table(store, EDGE_HISTORY, with_validity_intervals(edges))


def rebuild_machine_history(store: Store, events: DataFrame) -> Table:
    """Rebuild the version history of each machine's line, factory and type."""
    return _rebuild_table(store, MACHINE_HISTORY, build_metadata_history(events))


def _rebuild_table(store: Store, spec: TableSpec, df: DataFrame) -> Table:
    table = store.table(spec)
    log.info("Wrote %d rows to %s.", table.overwrite(df), spec.name)
    return table
