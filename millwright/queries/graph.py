"""Queries that build, validate and traverse the plant graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.functions.nodes import node_id
from millwright.operators import context, graph_profile, traversal
from millwright.operators.edges import find_stale_edges
from millwright.operators.work_orders import find_machines_with_urgent_orders
from millwright.plans import graph
from millwright.queries import sql
from millwright.sources.layouts import EDGES
from millwright.sources.snapshot import read_table, create_working_copy

_LINKS = """links AS (
    SELECT source_node_id AS a, target_node_id AS b FROM context_edges
    UNION SELECT target_node_id, source_node_id FROM context_edges)"""
_ENDS = """(
    SELECT source_node_id AS node_id, source_node_type AS node_type, true AS leaves, valid_from FROM context_edges
    UNION ALL SELECT target_node_id, target_node_type, false, valid_from FROM context_edges)"""


def context_edges_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Derive all edges from the stored events, upsert them and return the edge table."""
    store = create_working_copy(spark, folder, EDGES)
    graph.rebuild_edges(store, read_table(spark, folder, "raw_events"))
    return store.edges.rows()


CONTEXT_EDGES_UPSERT_SQL = f"""
    SELECT * FROM {sql.upsert("context_edges", sql.edges("raw_events"), "edge_id", sql.EDGE_FIELDS)}"""


def edges_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge edges into the stored graph, preserving first-seen times, and return each edge with its merge outcome."""
    return graph.merge_edges(
        create_working_copy(spark, folder, EDGES),
        read_table(spark, folder, "raw_events"),
    )


EDGES_INCREMENTAL_MERGE_SQL = f"SELECT * FROM {sql.merged_edges('raw_events')}"


def edges_without_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale edges with no supporting stored event. These are deletion candidates, as upserts never delete edges."""
    return find_stale_edges(
        read_table(spark, folder, "context_edges"),
        read_table(spark, folder, "raw_events"),
    )


EDGES_WITHOUT_EVIDENCE_SQL = f"""
    WITH supported AS {sql.edges("raw_events")}
    SELECT edge_id, source_node_id, relationship, target_node_id, valid_from,
        EXISTS (FROM supported AS s WHERE s.source_node_id = e.source_node_id AND s.relationship = e.relationship)
            AS moved_on
    FROM context_edges AS e ANTI JOIN supported USING (source_node_id, relationship, target_node_id)"""


def edges_valid_to(spark: SparkSession, folder: str) -> DataFrame:
    """Build an edge history table, setting `valid_to` when a sensor, machine or line is reassigned."""
    return graph.rebuild_edge_history(
        create_working_copy(spark, folder), read_table(spark, folder, "context_edges")
    ).rows()


EDGES_VALID_TO_SQL = """
    SELECT *, valid_to IS NULL AS is_current FROM (
        SELECT edge_id, source_node_id, relationship, target_node_id, valid_from, (
            SELECT min(later.valid_from) FROM context_edges AS later
            WHERE later.source_node_id = e.source_node_id AND later.relationship = e.relationship
                AND later.relationship IN ('MONITORS', 'BELONGS_TO') AND later.valid_from > e.valid_from) AS valid_to
        FROM context_edges AS e)"""


def machine_context_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines, factories, sensors and open work orders for every machine."""
    edges = read_table(spark, folder, "context_edges")
    return context.get_all_machine_contexts(
        edges, read_table(spark, folder, "raw_events")
    )


MACHINE_CONTEXT_ALL_SQL = f"""
    WITH parents AS (
        SELECT source_node_id AS child, target_node_id AS parent, target_node_type AS kind
        FROM context_edges WHERE relationship = 'BELONGS_TO'),
    attached AS (SELECT target_node_id AS machine, source_node_id AS node, relationship FROM context_edges),
    open_rows AS (SELECT 'workorder:' || work_order_id AS node FROM {sql.ORDERS} WHERE status = 'open'),
    items(machine, item_type, node_id) AS (
        SELECT child, kind, parent FROM parents WHERE kind = 'line'
        UNION ALL SELECT low.child, high.kind, high.parent FROM parents AS low
            JOIN parents AS high ON high.child = low.parent WHERE low.kind = 'line' AND high.kind = 'factory'
        UNION ALL SELECT machine, 'sensor', node FROM attached WHERE relationship = 'MONITORS'
        UNION ALL SELECT machine, 'open_work_order', node FROM attached
            JOIN open_rows USING (node) WHERE relationship = 'AFFECTS')
    SELECT machine[9:] AS machine_id, item_type, node_id FROM items WHERE starts_with(machine, 'machine:')"""


def machine_context_lookup(
    spark: SparkSession, folder: str, machine_id: str = "M-70"
) -> DataFrame:
    """Return the lines, factories, sensors and open work orders for one machine."""
    edges = read_table(spark, folder, "context_edges")
    return context.get_machine_context(
        edges, read_table(spark, folder, "raw_events"), machine_id
    )


MACHINE_CONTEXT_LOOKUP_SQL = f"SELECT item_type, node_id FROM ({MACHINE_CONTEXT_ALL_SQL}) WHERE machine_id = 'M-70'"


def machine_context_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's current line, factory, sensor count and unfinished order count, ignoring superseded edges."""
    edges = read_table(spark, folder, "context_edges")
    return context.get_machine_contexts_as_of(
        edges, read_table(spark, folder, "raw_events")
    )


def _stored_parents_sql(child: str, relationship: str, parent: str) -> str:
    return f"""(
        SELECT source_node_id[{len(child) + 2}:] AS {child}_id,
            last(target_node_id[{len(parent) + 2}:] ORDER BY valid_from, target_node_id) AS {parent}_id
        FROM context_edges WHERE relationship = '{relationship}'
            AND starts_with(source_node_id, '{child}:') AND starts_with(target_node_id, '{parent}:')
        GROUP BY ALL)"""


def _metadata_parents_sql(child: str, parent: str) -> str:
    return f"""(
        SELECT {child}_id, first({parent}_id ORDER BY {sql.LATEST_FIRST}) AS {parent}_id
        FROM {sql.METADATA} WHERE {child}_id || {parent}_id IS NOT NULL GROUP BY ALL)"""


def _current_parents_sql(child: str, parent: str) -> str:
    stored_sql = _stored_parents_sql(child, "BELONGS_TO", parent)
    return sql.upsert(
        stored_sql,
        _metadata_parents_sql(child, parent),
        f"{child}_id",
        f"{child}_id, {parent}_id",
    )


MACHINE_CONTEXT_CURRENT_SQL = f"""
    WITH sent AS (SELECT * REPLACE (lower(metric) AS metric) FROM {sql.SIGNALS} WHERE sensor_id IS NOT NULL),
    starts AS (SELECT machine_id, metric, min(event_ts) AS began FROM sent GROUP BY machine_id, metric, sensor_id),
    heard AS (
        SELECT machine_id, count(*) FILTER (NOT EXISTS (
            FROM starts WHERE machine_id = s.machine_id AND metric IS NOT DISTINCT FROM s.metric AND began > s.event_ts
        )) AS in_use
        FROM {sql.first_per_key("sent", "sensor_id", sql.LATEST_FIRST)} AS s GROUP BY machine_id),
    silent AS (
        SELECT machine_id, count(*) AS linked
        FROM {_stored_parents_sql("sensor", "MONITORS", "machine")} ANTI JOIN sent USING (sensor_id) GROUP BY ALL),
    pending AS (
        SELECT machine_id, count(*) AS orders FROM {sql.first_per_key(sql.ORDERS, "work_order_id", sql.LATEST_FIRST)}
        WHERE status IN ('open', 'in_progress') GROUP BY ALL)
    SELECT machine_id, line_id, coalesce(of_line.factory_id, own.factory_id) AS factory_id,
        coalesce(in_use, linked, 0) AS sensors, coalesce(orders, 0) AS unfinished_orders
    FROM (SELECT DISTINCT machine_id FROM raw_events)
    FULL JOIN {_current_parents_sql("machine", "line")} USING (machine_id) FULL JOIN silent USING (machine_id)
    LEFT JOIN heard USING (machine_id) LEFT JOIN pending USING (machine_id)
    LEFT JOIN {_metadata_parents_sql("machine", "factory")} AS own USING (machine_id)
    LEFT JOIN {_current_parents_sql("line", "factory")} AS of_line USING (line_id)"""


def factory_asset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines, machines, sensors and work orders per factory."""
    return context.count_factory_assets(read_table(spark, folder, "context_edges"))


FACTORY_ASSET_COUNTS_SQL = """
    SELECT line.target_node_id AS factory_node_id, count(DISTINCT line.source_node_id) AS line_count,
        count(DISTINCT machine.source_node_id) AS machine_count,
        count(DISTINCT leaf.source_node_id) FILTER (leaf.relationship = 'MONITORS') AS sensor_count,
        count(DISTINCT leaf.source_node_id) FILTER (leaf.relationship = 'AFFECTS') AS work_order_count
    FROM context_edges AS line
    LEFT JOIN context_edges AS machine
        ON machine.target_node_id = line.source_node_id AND machine.relationship = 'BELONGS_TO'
    LEFT JOIN context_edges AS leaf ON leaf.target_node_id = machine.source_node_id
    WHERE line.relationship = 'BELONGS_TO' AND line.target_node_type = 'factory' GROUP BY ALL"""


def edge_counts_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the stored edges by relationship and node types to sanity-check a graph build."""
    return graph_profile.summarise_edge_kinds(
        read_table(spark, folder, "context_edges")
    )


EDGE_COUNTS_BY_KIND_SQL = """
    SELECT source_node_type, relationship, target_node_type, count(*) AS edge_count,
        count(DISTINCT source_node_id) AS source_nodes, count(DISTINCT target_node_id) AS target_nodes,
        min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from,
        (sum(count(*)) OVER (PARTITION BY relationship))::BIGINT AS relationship_edges
    FROM context_edges GROUP BY source_node_type, relationship, target_node_type"""


def graph_node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Build a node table with each node's type, in-degree, out-degree and first-seen time."""
    return graph.rebuild_nodes(
        create_working_copy(spark, folder), read_table(spark, folder, "context_edges")
    ).rows()


GRAPH_NODE_DEGREES_SQL = f"""
    SELECT node_id, min(node_type) AS node_type, count(*) FILTER (leaves) AS out_degree,
        count(*) FILTER (NOT leaves) AS in_degree, min(valid_from) AS first_seen
    FROM {_ENDS} GROUP BY node_id"""


def graph_integrity_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find nodes with no parent or multiple parents, which would make a context lookup empty or ambiguous."""
    return graph_profile.find_hierarchy_violations(
        read_table(spark, folder, "context_edges")
    )


GRAPH_INTEGRITY_FINDINGS_SQL = f"""
    WITH checks(node_type, link, if_none, if_many) AS (VALUES
        ('machine', 'to line', 'machine_without_line', 'machine_on_many_lines'),
        ('machine', 'monitored', 'machine_without_sensor', NULL),
        ('line', 'to factory', 'line_without_factory', 'line_in_many_factories'),
        ('sensor', 'monitoring', NULL, 'sensor_on_many_machines')),
    links(node_id, link, neighbour) AS (
        SELECT source_node_id, 'to ' || target_node_type, target_node_id FROM context_edges
            WHERE relationship = 'BELONGS_TO'
        UNION SELECT source_node_id, 'monitoring', target_node_id FROM context_edges WHERE relationship = 'MONITORS'
        UNION SELECT target_node_id, 'monitored', source_node_id FROM context_edges WHERE relationship = 'MONITORS'),
    counted AS (
        SELECT node_id, if_none, if_many, count(DISTINCT neighbour) AS neighbours
        FROM (SELECT DISTINCT node_id, node_type FROM {_ENDS})
        JOIN checks USING (node_type) LEFT JOIN links USING (node_id, link) GROUP BY ALL)
    SELECT node_id, CASE WHEN neighbours = 0 THEN if_none WHEN neighbours > 1 THEN if_many END AS finding, neighbours
    FROM counted WHERE finding IS NOT NULL"""


def graph_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive closure with minimum hop counts, so reachability at any depth is a single lookup."""
    return traversal.compute_reachability(read_table(spark, folder, "context_edges"))


GRAPH_REACHABILITY_SQL = """
    WITH RECURSIVE paths(node_id, reached_id, hops) USING KEY (node_id, reached_id) AS (
        SELECT DISTINCT source_node_id, target_node_id, 1 FROM context_edges
        UNION ALL
        SELECT DISTINCT p.node_id, e.target_node_id, p.hops + 1
        FROM paths AS p JOIN context_edges AS e ON e.source_node_id = p.reached_id
        ANTI JOIN recurring.paths AS seen ON seen.node_id = p.node_id AND seen.reached_id = e.target_node_id)
    SELECT * FROM paths WHERE node_id <> reached_id"""


def graph_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find each node's connected component, revealing factories linked by moved assets and machines with no factory."""
    return traversal.connected_components(read_table(spark, folder, "context_edges"))


GRAPH_CONNECTED_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_LINKS},
    islands(node_id, component_id) USING KEY (node_id) AS (
        SELECT DISTINCT a, a FROM links
        UNION ALL
        SELECT b, min(changed.component_id)
        FROM islands AS changed JOIN links ON a = changed.node_id JOIN recurring.islands AS held ON held.node_id = b
        WHERE changed.component_id < held.component_id GROUP BY b)
    SELECT *, count(*) OVER island AS component_size,
        count(*) FILTER (starts_with(node_id, 'factory:')) OVER island AS factory_count
    FROM islands WINDOW island AS (PARTITION BY component_id)"""


def open_order_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's hop distance to the nearest machine with multiple open high-priority orders."""
    urgent_machines = find_machines_with_urgent_orders(
        read_table(spark, folder, "raw_events")
    )
    seeds = urgent_machines.select(
        node_id("machine", col("machine_id")).alias("node_id")
    )
    return traversal.find_nearest_seed(
        read_table(spark, folder, "context_edges"), seeds
    )


OPEN_ORDER_HOP_DISTANCE_SQL = f"""
    WITH RECURSIVE {_LINKS},
    reached(node_id, hops, nearest_node_id) USING KEY (node_id) AS (
        SELECT 'machine:' || machine_id, 0, 'machine:' || machine_id
        FROM {sql.URGENT_ORDERS} GROUP BY machine_id HAVING count(DISTINCT work_order_id) > 1
        UNION ALL
        SELECT b, min(near.hops) + 1, min(near.nearest_node_id)
        FROM reached AS near JOIN links ON a = near.node_id
        ANTI JOIN recurring.reached AS seen ON seen.node_id = b GROUP BY b)
    SELECT * FROM (SELECT DISTINCT a AS node_id FROM links) LEFT JOIN reached USING (node_id)"""
