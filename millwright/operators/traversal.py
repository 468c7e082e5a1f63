"""Iterative traversals of the plant graph that run to convergence, with no depth limit.

Each iteration checkpoints the result of a few joins and aggregations, so plans stay short and a lost executor costs
one iteration. Neighbours are never collected per node: a hub is just a hot join key, which adaptive execution splits.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.functions.nodes import has_node_type

# Ids sort as factory, line, machine, sensor, work order, so this many iterations by id contract a plant hierarchy.
_PASSES_BY_ID = 4


def compute_reachability(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a directed path, with the shortest path length in `hops`.

    Each iteration extends the most distant pairs found so far with all known pairs, doubling the depth covered.
    """
    paths = checkpoint_with_metrics(
        _select_node_pairs(edges, "node_id", "reached_id")
        .distinct()
        .withColumn("hops", lit(1)),
        depth=F.max("hops"),
    )
    covered_depth = 1
    while paths.facts["depth"] == covered_depth:
        frontier = paths.frame.where(col("hops") == covered_depth).select(
            "node_id", col("reached_id").alias("via")
        )
        extensions = paths.lookup(
            col("node_id").alias("via"),
            "reached_id",
            (col("hops") + covered_depth).alias("hops"),
        )
        extended_paths = (
            frontier.join(extensions, "via")
            .drop("via")
            .where(col("node_id") != col("reached_id"))
        )
        shortest_paths = (
            paths.frame.unionByName(extended_paths)
            .groupBy("node_id", "reached_id")
            .agg(F.min("hops").alias("hops"))
        )
        paths = checkpoint_with_metrics(shortest_paths, depth=F.max("hops"))
        covered_depth *= 2
    return paths.frame


def find_nearest_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each node's nearest `node_id` in `seeds` and its undirected distance in `hops`. Ties go to the lowest id.

    Both are null if no path exists. This is a multi-source breadth-first search. A node's neighbours are at most one
    level back, so only the last two levels are needed to identify unvisited nodes.
    """
    undirected_edges = checkpoint_with_metrics(
        _to_undirected(edges.select("source_node_id", "target_node_id"))
    ).frame
    nodes = undirected_edges.select("node_id").distinct()
    levels = [
        checkpoint_with_metrics(
            seeds.select("node_id", col("node_id").alias("nearest_node_id")).distinct()
        )
    ]
    nearest = F.min("nearest_node_id").alias("nearest_node_id")
    is_new = bool_and(isnotnull("nearest_node_id")).alias("is_new")
    while levels[-1].rows:
        neighbours = undirected_edges.join(levels[-1].lookup(), "node_id").selectExpr(
            "neighbour AS node_id", "nearest_node_id"
        )
        visited = [level.frame.select("node_id", lit(None)) for level in levels[-2:]]
        reached = (
            reduce(DataFrame.union, visited, neighbours)
            .groupBy("node_id")
            .agg(nearest, is_new)
        )
        levels.append(checkpoint_with_metrics(reached.where("is_new").drop("is_new")))
    distances = reduce(
        DataFrame.union,
        (
            level.frame.withColumn("hops", lit(hops))
            for hops, level in enumerate(levels)
        ),
    )
    return nodes.join(distances, "node_id", "left").select(
        "node_id", "hops", "nearest_node_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with the id (lowest node id), size and factory count of its undirected connected component."""
    members = label_components(edges.select("source_node_id", "target_node_id")).frame
    components = members.groupBy("label").agg(
        F.min("node_id").alias("component_id"),
        F.count("*").alias("component_size"),
        count_if(has_node_type(col("node_id"), "factory")).alias("factory_count"),
    )
    return members.join(checkpoint_with_metrics(components).lookup(), "label").drop(
        "label"
    )


def label_components(pairs: DataFrame) -> CheckpointedFrame:
    """Assign each `node_id` in a two-column edge list a `label` that uniquely identifies its connected component.

    Each iteration contracts the graph by merging every node into the lowest-ranked of itself and its neighbours.
    Nodes are ranked by id at first, then by a new hash each iteration, which shrinks any graph geometrically, even
    long chains (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    graph = pairs.toDF("a", "b")
    label_mappings: list[CheckpointedFrame] = []
    for iteration in count():
        min_rank = F.min(
            least(
                _node_rank_key("node_id", iteration),
                _node_rank_key("neighbour", iteration),
            )
        )
        mapping = checkpoint_with_metrics(
            _to_undirected(graph).groupBy("node_id").agg(min_rank["id"].alias("label"))
        )
        label_mappings.append(mapping)
        for endpoint in ("a", "b"):
            graph = graph.join(
                mapping.lookup(
                    col("node_id").alias(endpoint),
                    col("label").alias(f"new_{endpoint}"),
                ),
                endpoint,
            )
        endpoints = [
            least("new_a", "new_b").alias("a"),
            greatest("new_a", "new_b").alias("b"),
        ]
        contracted = checkpoint_with_metrics(
            graph.select(*endpoints).where(col("a") != col("b")).distinct()
        )
        if not contracted.rows:
            break
        graph = contracted.frame

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.lookup(
            col("node_id").alias("label"), col("label").alias("final")
        )
        joined = mapping.frame.join(final_labels, "label", "left")
        labels = checkpoint_with_metrics(
            joined.select("node_id", coalesce("final", "label").alias("label"))
        )
    return labels


def _node_rank_key(node_col: str, iteration: int) -> Column:
    rank = (
        lit(0) if iteration < _PASSES_BY_ID else xxhash64(node_col, lit(str(iteration)))
    )
    return struct(rank.alias("rank"), col(node_col).alias("id"))


def _select_node_pairs(
    edges: DataFrame, source_alias: str, target_alias: str
) -> DataFrame:
    pairs = edges.select(
        col("source_node_id").alias(source_alias),
        col("target_node_id").alias(target_alias),
    )
    return pairs.where(col(source_alias) != col(target_alias))


def _to_undirected(pairs: DataFrame) -> DataFrame:
    source_col, target_col = pairs.columns
    return pairs.select(
        stack(lit(2), source_col, target_col, target_col, source_col).alias(
            "node_id", "neighbour"
        )
    )
