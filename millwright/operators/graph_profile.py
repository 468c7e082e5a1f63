"""Summary statistics and integrity checks for the plant graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from millwright.functions.nodes import BELONGS_TO, MONITORS, matches_relationship

# Each rule is (node type, neighbour role to count, finding if there are none, finding if there are several).
HIERARCHY_RULES = (
    ("machine", "lines", "machine_without_line", "machine_on_many_lines"),
    ("machine", "sensors", "machine_without_sensor", None),
    ("line", "factories", "line_without_factory", "line_in_many_factories"),
    ("sensor", "machines", None, "sensor_on_many_machines"),
)


def summarise_edge_kinds(edges: DataFrame) -> DataFrame:
    """Count edges and nodes for each combination of relationship and node types."""
    summary = edges.groupBy("source_node_type", "relationship", "target_node_type").agg(
        count("*").alias("edge_count"),
        count_distinct("source_node_id").alias("source_nodes"),
        count_distinct("target_node_id").alias("target_nodes"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    )
    return summary.withColumn(
        "relationship_edges",
        F.sum("edge_count").over(Window.partitionBy("relationship")),
    )


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's type, out-degree, in-degree and first-seen time."""
    return (
        _explode_edge_endpoints(edges)
        .groupBy("node_id")
        .agg(
            F.min("node_type").alias("node_type"),
            count_if("is_source").alias("out_degree"),
            count_if(~col("is_source")).alias("in_degree"),
            F.min("valid_from").alias("first_seen"),
        )
    )


def find_hierarchy_violations(edges: DataFrame) -> DataFrame:
    """Return nodes that violate `HIERARCHY_RULES` and would make a context lookup empty or ambiguous."""
    role = (
        when(
            matches_relationship(MONITORS),
            when(col("is_source"), "machines").otherwise("sensors"),
        )
        .when(col("is_source") & matches_relationship(BELONGS_TO, "line"), "lines")
        .when(
            col("is_source") & matches_relationship(BELONGS_TO, "factory"), "factories"
        )
    )
    node_types = sorted({node_type for node_type, *_ in HIERARCHY_RULES})
    endpoints = _explode_edge_endpoints(edges).withColumn("role", role)
    neighbours = (
        endpoints.where(col("role").isNotNull() | col("node_type").isin(node_types))
        .groupBy("node_id", "role", when(col("role").isNotNull(), col("neighbour")))
        .agg(
            *(
                bool_or(col("node_type") == name).alias(f"is_{name}")
                for name in node_types
            )
        )
    )
    nodes = neighbours.groupBy("node_id").agg(
        *(bool_or(f"is_{name}").alias(f"is_{name}") for name in node_types),
        *(
            count_if(col("role") == role_name).alias(role_name)
            for _, role_name, *_ in HIERARCHY_RULES
        ),
    )

    def evaluate_rule(
        node_type: str, role_name: str, if_none: str | None, if_many: str | None
    ) -> Column:
        finding = when(col(role_name) == 0, if_none).when(col(role_name) > 1, if_many)
        return struct(
            when(col(f"is_{node_type}"), finding).alias("finding"),
            col(role_name).alias("neighbours"),
        )

    rule_results = nodes.select(
        "node_id", inline(array(*(evaluate_rule(*rule) for rule in HIERARCHY_RULES)))
    )
    return rule_results.where(col("finding").isNotNull())


def _explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, one for its source node and one for its target node."""
    endpoints = [
        struct(
            col(f"{side}_node_id").alias("node_id"),
            col(f"{side}_node_type").alias("node_type"),
            col(f"{other_side}_node_id").alias("neighbour"),
            lit(side == "source").alias("is_source"),
        )
        for side, other_side in (("source", "target"), ("target", "source"))
    ]
    return edges.select(
        "relationship", "target_node_type", "valid_from", inline(array(*endpoints))
    )
