"""Machine and factory context lookups on the plant graph."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    struct,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.nodes import (
    AFFECTS,
    BELONGS_TO,
    MONITORS,
    has_node_type,
    matches_relationship,
    extract_natural_id,
    node_id,
)
from millwright.functions.time import timestamp_ntz_lit
from millwright.operators.events import (
    event_order_struct,
    filter_metadata,
    filter_signals,
    filter_work_orders,
)
from millwright.operators.work_orders import (
    UNFINISHED_STATUSES,
    get_latest_order_states,
)


def get_machine_context(
    edges: DataFrame, events: DataFrame, machine_id: str
) -> DataFrame:
    """Return one machine's lines, factories, sensors and open work orders. See `get_all_machine_contexts`."""
    machine_node_id = node_id("machine", lit(machine_id))
    return _build_context_items(
        edges, events, lambda node: node == machine_node_id
    ).select("item_type", "node_id")


def get_all_machine_contexts(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return the lines, factories, sensors and open work orders of every machine.

    Results are not deduplicated: a factory reached through two lines appears twice, as does an order with two
    'open' events. Any order that was ever open is included, regardless of its later status.
    """
    items = _build_context_items(
        edges, events, lambda node: has_node_type(node, "machine")
    )
    return items.select(
        extract_natural_id("machine", "machine").alias("machine_id"),
        "item_type",
        "node_id",
    )


def _build_context_items(
    edges: DataFrame, events: DataFrame, machine_predicate: Callable[[Column], Column]
) -> DataFrame:
    machine_filter = machine_predicate(col("machine"))
    lines = _select_links(
        edges, matches_relationship(BELONGS_TO, "line"), "machine", "line"
    ).where(machine_filter)
    factories = lines.join(
        _select_links(
            edges, matches_relationship(BELONGS_TO, "factory"), "line", "factory"
        ),
        "line",
    )
    sensors = _select_links(
        edges, matches_relationship(MONITORS), "sensor", "machine"
    ).where(machine_filter)
    open_orders = filter_work_orders(events).where(col("status") == "open")
    open_nodes = open_orders.select(
        node_id("workorder", col("work_order_id")).alias("open_work_order")
    )
    orders = _select_links(
        edges, matches_relationship(AFFECTS), "open_work_order", "machine"
    ).where(machine_filter)

    items_by_type = {
        "line": lines,
        "factory": factories,
        "sensor": sensors,
        "open_work_order": orders.join(open_nodes, "open_work_order"),
    }
    items = [
        df.select(
            "machine",
            lit(item_type).alias("item_type"),
            col(item_type).alias("node_id"),
        )
        for item_type, df in items_by_type.items()
    ]
    return reduce(DataFrame.unionByName, items)


def get_machine_contexts_as_of(
    edges: DataFrame, events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each machine's line, factory, sensor count and unfinished order count at `as_of` (default: latest).

    A machine's line and a line's factory come from the latest metadata that includes them, and a sensor's machine from
    its latest signal. A sensor counts as replaced if another started on the same machine and metric after that signal.
    Orders use their latest state. The latest stored edge is a fallback, used only when no event provides the value.
    Sensors without signals are counted only if no sensor on their machine has reported.
    """
    if as_of is not None:
        edges = edges.where(col("valid_from") <= timestamp_ntz_lit(as_of))
        events = events.where(col("event_ts") <= timestamp_ntz_lit(as_of))
    event_summary = checkpoint_with_metrics(
        events.groupBy(
            "source",
            "machine_id",
            "sensor_id",
            lower("metric").alias("metric"),
            "line_id",
            "factory_id",
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max(event_order_struct()).alias("latest"),
        )
        .select("*", "latest.*")
    ).frame
    metadata = filter_metadata(event_summary)
    parts = [
        event_summary.select("machine_id").distinct(),
        _resolve_current_parents(edges, metadata, "machine", "line"),
        _get_parents_from_events(metadata, "machine", "factory").withColumnRenamed(
            "factory_id", "own_factory_id"
        ),
        _get_sensor_states(
            edges, filter_signals(event_summary).dropna(subset="sensor_id")
        ),
        get_latest_order_states(events)
        .where(col("status").isin(*UNFINISHED_STATUSES))
        .select("machine_id", "work_order_id"),
    ]
    sensor_count = when(count("is_in_use") > 0, count_if("is_in_use")).otherwise(
        count("sensor_id")
    )
    machines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parts
    ).groupBy("machine_id")
    machines = machines.agg(
        *(F.max(name).alias(name) for name in ("line_id", "own_factory_id")),
        sensor_count.alias("sensors"),
        count("work_order_id").alias("unfinished_orders"),
    )
    with_factory = machines.join(
        checkpoint_with_metrics(
            _resolve_current_parents(edges, metadata, "line", "factory")
        ).lookup(),
        "line_id",
        "left",
    )
    factory_id = coalesce("factory_id", "own_factory_id").alias("factory_id")
    return with_factory.select(
        "machine_id", "line_id", factory_id, "sensors", "unfinished_orders"
    )


def _resolve_current_parents(
    edges: DataFrame, metadata: DataFrame, child: str, parent: str
) -> DataFrame:
    stored_parents = _get_latest_links(
        edges, matches_relationship(BELONGS_TO, parent), child, parent
    ).toDF(f"{child}_id", "stored")
    joined = _get_parents_from_events(metadata, child, parent).join(
        stored_parents, f"{child}_id", "full"
    )
    return joined.select(
        f"{child}_id", coalesce(f"{parent}_id", "stored").alias(f"{parent}_id")
    )


def _get_parents_from_events(metadata: DataFrame, child: str, parent: str) -> DataFrame:
    child_id = f"{child}_id"
    parent_id = f"{parent}_id"
    latest_parent = F.max(event_order_struct(parent_id))[parent_id]
    return (
        metadata.dropna(subset=[child_id, parent_id])
        .groupBy(child_id)
        .agg(latest_parent.alias(parent_id))
    )


def _get_sensor_states(edges: DataFrame, signal_summary: DataFrame) -> DataFrame:
    """Return each sensor's current machine and `is_in_use` flag, which is null for sensors found only in the graph."""
    assignments = signal_summary.groupBy("sensor_id", "machine_id", "metric")
    assignments = assignments.agg(
        F.min("first_ts").alias("first_ts"), F.max("latest").alias("latest")
    )
    latest_start = F.max("first_ts").over(Window.partitionBy("machine_id", "metric"))
    assignments = assignments.withColumn(
        "is_in_use", col("latest.event_ts") >= latest_start
    )
    states = assignments.groupBy("sensor_id").agg(
        F.max(struct("latest", "machine_id", "is_in_use")).alias("state")
    )
    joined = states.join(
        _get_latest_links(edges, matches_relationship(MONITORS), "sensor", "machine"),
        "sensor_id",
        "full",
    )
    return joined.select(
        "sensor_id",
        coalesce("state.machine_id", "machine_id").alias("machine_id"),
        "state.is_in_use",
    )


def count_factory_assets(edges: DataFrame) -> DataFrame:
    """Count the distinct lines, machines, sensors and work orders linked to each factory."""
    lines = _select_links(
        edges, matches_relationship(BELONGS_TO, "factory"), "line", "factory_node_id"
    ).distinct()
    machines = (
        _select_links(edges, matches_relationship(BELONGS_TO), "machine", "line")
        .join(lines, "line")
        .drop("line")
        .distinct()
    )
    assets_by_kind = {
        "line": lines,
        "machine": machines,
        "sensor": _select_links(
            edges, matches_relationship(MONITORS), "sensor", "machine"
        ).join(machines, "machine"),
        "work_order": _select_links(
            edges, matches_relationship(AFFECTS), "work_order", "machine"
        ).join(machines, "machine"),
    }
    assets = [
        df.select("factory_node_id", lit(kind).alias("kind"), col(kind).alias("node"))
        for kind, df in assets_by_kind.items()
    ]
    counts = [
        count_if(col("kind") == kind).alias(f"{kind}_count") for kind in assets_by_kind
    ]
    return (
        reduce(DataFrame.unionByName, assets)
        .distinct()
        .groupBy("factory_node_id")
        .agg(*counts)
    )


def _select_links(
    edges: DataFrame, condition: Column, source_alias: str, target_alias: str
) -> DataFrame:
    return edges.where(condition).select(
        col("source_node_id").alias(source_alias),
        col("target_node_id").alias(target_alias),
    )


def _get_latest_links(
    edges: DataFrame, condition: Column, source_type: str, target_type: str
) -> DataFrame:
    latest_target = F.max(struct("valid_from", "target_node_id"))["target_node_id"]
    types_match = has_node_type(col("source_node_id"), source_type) & has_node_type(
        col("target_node_id"), target_type
    )
    links = edges.where(condition & types_match).groupBy(
        extract_natural_id("source_node_id", source_type).alias(f"{source_type}_id")
    )
    return links.agg(
        extract_natural_id(latest_target, target_type).alias(f"{target_type}_id")
    )
