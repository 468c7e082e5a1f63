"""Relationship types and node and edge id helpers for the plant graph."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, substr

# Relationships between nodes.
MONITORS = "MONITORS"
BELONGS_TO = "BELONGS_TO"
AFFECTS = "AFFECTS"
RELATIONSHIPS = (MONITORS, BELONGS_TO, AFFECTS)


def node_id(node_type: Column | str, natural_id: Column) -> Column:
    """Build a graph-wide node id such as 'machine:M-7'. Returns null if the natural id is null."""
    return concat(lit(node_type), lit(":"), natural_id)


def extract_natural_id(node_id: Column | str, node_type: str) -> Column:
    """Strip the type prefix from a node id."""
    return substr(node_id, lit(len(node_type) + 2))


def has_node_type(node_id: Column, node_type: str) -> Column:
    """Check whether a node id has the `node_type` prefix."""
    return node_id.startswith(f"{node_type}:")


def edge_id(source_node: Column, relationship: Column, target_node: Column) -> Column:
    """Build a deterministic edge id by hashing the source node, relationship and target node."""
    return md5(concat_ws("|", source_node, relationship, target_node))


def matches_relationship(relationship: str, target_type: str | None = None) -> Column:
    """Build a predicate that matches edges by relationship and, optionally, target node type."""
    condition = col("relationship") == relationship
    return (
        condition & (col("target_node_type") == target_type)
        if target_type
        else condition
    )
