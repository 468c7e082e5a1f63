"""Tests for the graph reports, using a small plant graph with hand-computed expected results."""

from functools import partial

import pytest

from millwright.queries import graph
from tests.compare import assert_rows
from tests.rows import at, make_edge, make_work_order, make_metadata_event, signal

# Machine 1 has belonged to two lines in the same factory. Its sensor was reassigned to machine 2, which has no line.
PLANT_EDGES = [
    make_edge("machine:1", "BELONGS_TO", "line:A", "01:00"),
    make_edge("machine:1", "BELONGS_TO", "line:B", "01:00"),
    make_edge("line:A", "BELONGS_TO", "factory:F", "02:00"),
    make_edge("line:B", "BELONGS_TO", "factory:F", "03:00"),
    make_edge("sensor:S-1", "MONITORS", "machine:1", "04:00"),
    make_edge("sensor:S-1", "MONITORS", "machine:2", "05:00"),
    make_edge("workorder:W", "AFFECTS", "machine:1", "06:00"),
    make_edge("workorder:W", "AFFECTS", "machine:2", "07:00"),
]


@pytest.fixture
def of_plant(answer):
    return partial(answer, context_edges=PLANT_EDGES)


def test_machine_context_has_one_row_per_path_and_matching_event(of_plant):
    result_df = of_plant(
        graph.machine_context_all,
        make_work_order("06:00", "W"),
        make_work_order("07:00", "W"),
        make_work_order("08:00", "W", "closed"),
    )
    shared_nodes = ["sensor:S-1", "workorder:W", "workorder:W"]
    expected_nodes = {
        "1": ["line:A", "line:B", "factory:F", "factory:F", *shared_nodes],
        "2": shared_nodes,
    }
    assert_rows(
        result_df.drop("item_type"),
        [
            (machine, node)
            for machine in expected_nodes
            for node in expected_nodes[machine]
        ],
    )


def test_asset_reachable_by_two_paths_is_counted_once_per_factory(of_plant):
    assert_rows(of_plant(graph.factory_asset_counts), [("factory:F", 2, 1, 1, 1)])


def test_relationship_total_includes_both_belongs_to_edge_types(of_plant):
    result_df = (
        of_plant(graph.edge_counts_by_kind)
        .where("relationship = 'BELONGS_TO'")
        .drop("relationship")
    )
    machine_to_line_row = ("machine", "line", 2, 1, 2, at("01:00"), at("01:00"), 4)
    assert_rows(
        result_df,
        [
            machine_to_line_row,
            ("line", "factory", 2, 2, 1, at("02:00"), at("03:00"), 4),
        ],
    )


def test_degrees_count_edges_of_every_relationship(of_plant):
    result_df = (
        of_plant(graph.graph_node_degrees)
        .where("node_type = 'machine'")
        .drop("node_type")
    )
    assert_rows(
        result_df, [("machine:1", 2, 2, at("01:00")), ("machine:2", 0, 2, at("05:00"))]
    )


def test_integrity_check_flags_orphan_and_multi_parent_nodes(of_plant):
    machine_findings = [
        ("machine:1", "machine_on_many_lines", 2),
        ("machine:2", "machine_without_line", 0),
    ]
    assert_rows(
        of_plant(graph.graph_integrity_findings),
        [*machine_findings, ("sensor:S-1", "sensor_on_many_machines", 2)],
    )


def test_valid_to_is_set_only_by_later_exclusive_edge(of_plant):
    superseded_df = of_plant(graph.edges_valid_to).where("NOT is_current")
    assert_rows(
        superseded_df.select("edge_id", "valid_to"),
        [(PLANT_EDGES[4]["edge_id"], at("05:00"))],
    )


def test_edge_without_supporting_events_is_flagged_moved_on_if_source_has_another_target(
    of_plant,
):
    events = [
        make_metadata_event("09:00", "A", machine_id="1", factory_id="F"),
        signal("09:00", machine_id="2", line_id="B"),
    ]
    result_df = of_plant(graph.edges_without_evidence, *events).select(
        "edge_id", "moved_on"
    )
    assert_rows(
        result_df, [(PLANT_EDGES[i]["edge_id"], i in (1, 4)) for i in (1, 3, 4, 6, 7)]
    )
