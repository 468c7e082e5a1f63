"""Tests for work order reports, with manually calculated expected results."""

from datetime import date

from millwright.operators import maintenance
from millwright.queries import work_orders
from tests.compare import assert_rows
from tests.rows import at, make_events_df, make_work_order, signal


def test_reliability_metrics_handle_cancelled_reopened_escalated_and_overlapping_orders(
    spark,
):
    order_histories = {
        ("cancelled", "W-1"): [("01", "open", "high"), ("02", "cancelled", "high")],
        ("reopened", "W-2"): [
            ("01", "open", "high"),
            ("02", "closed", None),
            ("05", "open", "high"),
        ],
        ("elsewhere", "W-2"): [("15", "closed", "high")],
        ("raised", "W-3"): [
            ("01", "open", "low"),
            ("04", "open", "high"),
            ("05", "open", "high"),
        ],
        ("raised", "W-4"): [
            ("06", "open", "high"),
            ("07", "in_progress", "high"),
            ("08", "closed", "high"),
        ],
        ("routine", "W-5"): [("01", "open", "low"), ("23", "closed", "low")],
    }
    rows = [
        make_work_order(
            f"{hour}:00", order_id, status, priority=priority, machine_id=machine_id
        )
        for (machine_id, order_id), history in order_histories.items()
        for hour, status, priority in history
    ]
    assert_rows(
        maintenance.compute_reliability_metrics(make_events_df(spark, *rows)),
        [
            ("cancelled", 1, 0, None, None, 1.0),
            ("reopened", 2, 2, 4.0, 5.5, 11.0),
            ("raised", 2, 1, 2.0, 2.0, 19.0),
        ],
    )


def test_open_high_orders_report_requires_two_distinct_orders_with_exact_match_in_history(
    answer,
):
    rows = [
        make_work_order("01:00", "W-1"),
        make_work_order("01:00", "W-2"),
        make_work_order("02:00", "W-2", "closed"),
    ]
    other_machine_orders = [
        ("W-1", "open"),
        ("W-1", "open"),
        (None, "open"),
        ("W-3", "Open"),
        ("W-4", "open "),
    ]
    rows += [
        make_work_order("01:00", *order, machine_id="M-2")
        for order in other_machine_orders
    ]
    assert_rows(answer(work_orders.machines_with_open_high_orders, *rows), [("M-1", 2)])


def test_latest_status_is_selected_by_event_time_then_ingestion_time(answer):
    result = answer(
        work_orders.work_order_latest_status,
        make_work_order("03:00", "W-1", "closed", machine_id="M-2"),
        make_work_order("01:00", "W-1", ingested="09:00"),
        make_work_order("02:00", "W-2", None, ingested="02:01", priority=None),
        make_work_order("02:00", "W-2", "in_progress"),
        make_work_order("02:00", None),
    )
    expected_closed = (
        "W-1",
        "M-2",
        "closed",
        "high",
        at("03:00"),
        False,
        at("01:00"),
        2,
    )
    assert_rows(
        result,
        [expected_closed, ("W-2", "M-1", None, None, at("02:00"), False, None, 2)],
    )


def test_time_to_close_is_measured_from_first_open_to_next_close(answer):
    rows = [
        make_work_order("01:00", order_id) for order_id in ("W-1", "W-2", "W-3")
    ] + [make_work_order("01:00", "W-4", priority=None)]
    rows += [
        make_work_order(time, "W-1", "closed") for time in ("00:30", "04:30", "09:00")
    ]
    rows += [
        make_work_order("01:00", "W-2", "closed"),
        make_work_order("02:00", "W-3", "cancelled"),
        make_work_order("02:00", "W-5", "closed"),
    ]
    expected = [("high", 3, 2, 1.75, 1.75, 3.5), ("(none)", 1, 0, None, None, None)]
    assert_rows(answer(work_orders.work_order_time_to_close, *rows), expected)


def test_daily_backlog_carries_orders_forward_to_days_with_events(answer):
    result = answer(
        work_orders.work_order_daily_backlog,
        make_work_order("2025-03-01 08:00", "W-1"),
        make_work_order("2025-03-01 09:00", "W-2", priority=None),
        make_work_order("2025-03-03 23:59", "W-2", "in_progress"),
        make_work_order("2025-03-04 00:00", "W-1", "closed"),
    )
    expected = [
        (1, "high", 1, 0),
        (1, "(none)", 1, 0),
        (3, "high", 2, 1),
        (4, "high", 1, 1),
    ]
    assert_rows(result, [(date(2025, 3, day), *values) for day, *values in expected])


def test_vibration_windows_around_order_include_only_outer_bounds(answer):
    readings = {
        "2025-03-29 07:59": 99.0,
        "2025-03-29 08:00": 2.0,
        "07:59": 4.0,
        "08:00": 99.0,
        "10:00": 99.0,
    }
    readings |= {
        "2025-03-31 10:00": 5.0,
        "2025-03-31 10:01": 99.0,
        "11:00": float("inf"),
    }
    orders = [
        make_work_order("08:00", "W-1"),
        make_work_order("10:00", "W-1", "closed"),
        make_work_order("08:00", "W-1", machine_id="M-2"),
    ]
    assert_rows(
        answer(
            work_orders.vibration_around_work_orders,
            *orders,
            *(signal(*item) for item in readings.items()),
        ),
        [
            ("W-1", "M-1", at("08:00"), at("10:00"), 2, 3.0, 1, 5.0),
            ("W-1", "M-2", at("08:00"), None, 0, None, 0, None),
        ],
    )


def test_repeated_status_is_not_counted_as_transition(answer):
    status_history = {
        "01:00": "open",
        "02:00": "open",
        "03:00": None,
        "04:00": "open",
        "08:00": None,
    }
    result = answer(
        work_orders.work_order_transitions,
        *(
            make_work_order(time, "W-1", status)
            for time, status in status_history.items()
        ),
    )
    assert_rows(
        result, [("open", "(none)", 2, 1, 3.0, 4.0), ("(none)", "open", 1, 1, 1.0, 1.0)]
    )
