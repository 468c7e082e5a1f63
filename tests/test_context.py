"""Tests for current and point-in-time machine context, with hand-computed expected results."""

from millwright.operators.context import get_machine_contexts_as_of
from tests.compare import assert_rows
from tests.rows import (
    at,
    make_edge,
    edges,
    make_events_df,
    make_work_order,
    make_metadata_event,
    signal,
)


def test_machine_location_uses_latest_metadata_and_falls_back_to_graph(spark):
    edges_df = edges(
        spark,
        *(
            make_edge(f"machine:{machine_id}", "BELONGS_TO", "line:A")
            for machine_id in ("moved", "returned", "unstated")
        ),
        make_edge("machine:returned", "BELONGS_TO", "line:B", "01:00"),
        make_edge("line:A", "BELONGS_TO", "factory:old"),
    )
    events_df = make_events_df(
        spark,
        make_metadata_event("08:00", "B", machine_id="moved", factory_id="new"),
        make_metadata_event(
            "07:00", "A", machine_id="moved", factory_id=None, ingested="12:00"
        ),
        make_metadata_event("09:00", None, machine_id="moved", factory_id=None),
        make_metadata_event("08:00", "A", machine_id="returned", factory_id=None),
        make_metadata_event("08:00", "C", machine_id="added", factory_id="new"),
        make_metadata_event("08:00", None, machine_id="in the yard", factory_id="new"),
        signal("08:00", machine_id="unplaced", line_id="tag"),
    )
    expected = {
        "moved": ("B", "new"),
        "returned": ("A", "old"),
        "unstated": ("A", "old"),
        "added": ("C", "new"),
    }
    expected |= {"in the yard": (None, "new"), "unplaced": (None, None)}
    assert {
        row[0]: row[1:3]
        for row in get_machine_contexts_as_of(edges_df, events_df).collect()
    } == expected
    as_of_df = get_machine_contexts_as_of(edges_df, events_df, at("07:59")).select(
        "machine_id", "line_id"
    )
    assert_rows(as_of_df, [("moved", "A"), ("returned", "B"), ("unstated", "A")])


def test_counts_exclude_replaced_or_moved_sensors_and_closed_orders(spark):
    sensor_to_machine = {"retired": "M-1", "moved": "M-1", "unheard": "M-3"}
    edges_df = edges(
        spark,
        *(
            make_edge(f"sensor:{sensor}", "MONITORS", f"machine:{machine}")
            for sensor, machine in sensor_to_machine.items()
        ),
    )
    signal_times = {
        "replaced": ("01:00", "02:00"),
        "successor": ("03:00", "09:00"),
        "twin": ("01:00", "08:00"),
    }
    events_df = make_events_df(
        spark,
        *(
            signal(time, sensor_id=sensor)
            for sensor, times in signal_times.items()
            for time in times
        ),
        signal("01:00", sensor_id="rare", metric="pressure"),
        signal("01:00", sensor_id="moved", metric="speed"),
        signal("02:00", sensor_id="moved", metric="speed", machine_id="M-2"),
        *(make_work_order("05:00", order_id) for order_id in ("W-1", "W-2")),
        make_work_order("06:00", "W-1", "closed"),
    )
    result_df = get_machine_contexts_as_of(edges_df, events_df).select(
        "machine_id", "sensors", "unfinished_orders"
    )
    assert_rows(result_df, [("M-1", 3, 1), ("M-2", 1, 0), ("M-3", 1, 0)])
