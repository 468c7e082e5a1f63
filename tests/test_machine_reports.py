"""Tests for machine and sensor reports and scores, with hand-computed expected results."""

import math

from millwright.functions.time import HOUR, SECOND
from millwright.queries import machines, models, quality
from tests.compare import assert_rows
from tests.rows import at, make_bucket, make_work_order, make_metadata_event, signal

DAY_BEFORE = "2025-03-29 12:00"
JUST_EARLIER = "2025-03-29 11:59:59.999999"


def test_top_five_sorts_null_then_nan_first_and_breaks_ties_by_id(answer):
    rows = [
        signal(DAY_BEFORE, value, machine_id=name)
        for name, value in zip("abcdef", (1, 2, 2, math.nan, None, 1))
    ]
    rows += [signal(JUST_EARLIER, 99.0), signal("12:00", 99.0, metric="Vibration")]
    result_df = answer(machines.top_vibration_machines, *rows)
    assert "".join(row.machine_id for row in result_df.collect()) == "edbca"


def test_per_factory_ranking_uses_latest_non_null_factory_from_metadata(answer):
    rows = [signal("12:00", machine_id=name, factory_id="tag") for name in "abcdefg"]
    rows += [make_metadata_event("01:00", machine_id=name) for name in "abcdef"]
    result_df = answer(
        machines.top_vibration_per_factory,
        *rows,
        make_metadata_event("02:00", machine_id="a", factory_id=None),
    )
    expected = [("F-1", rank, name, 1.0, 1) for rank, name in enumerate("abcde", 1)]
    assert_rows(result_df, [*expected, ("(none)", 1, "g", 1.0, 1)])


def test_machine_with_signal_exactly_one_hour_ago_is_still_active(answer):
    rows = [
        signal(time, None, machine_id=time) for time in ("10:59:59", "11:00", "12:00")
    ]
    assert_rows(
        answer(machines.machines_gone_quiet, *rows, make_work_order("23:00", "W-1")),
        [("10:59:59", at("10:59:59"))],
    )


def test_signal_history_has_inclusive_bounds_and_keeps_nulls(answer):
    rows = [
        signal(*reading, machine_id="M-70")
        for reading in [(JUST_EARLIER, 1), (DAY_BEFORE, 2), ("12:00", None)]
    ]
    assert_rows(
        answer(machines.signal_history_lookup, *rows, signal("12:00")).select("value"),
        [(2.0,), (None,)],
    )


def test_health_snapshot_includes_every_machine_with_non_null_counts(answer):
    rows = [
        make_metadata_event("01:00"),
        make_metadata_event("02:00", None),
        signal(DAY_BEFORE, 3.0),
        signal(JUST_EARLIER, 99.0),
    ]
    rows += [
        signal("12:00", math.inf, machine_id="M-2"),
        *(make_work_order("01:00", "W-1", machine_id="M-3") for _ in "ab"),
    ]
    assert_rows(
        answer(
            machines.machine_health_snapshot,
            *rows,
            dead_letter_events=[{"machine_id": "M-1"}] * 2 + [{}],
        ),
        [
            ("M-1", "fan", None, "F-1", at(DAY_BEFORE), True, 3.0, 0, 2),
            ("M-2", None, None, None, at("12:00"), False, None, 0, 0),
            ("M-3", None, None, None, None, False, None, 1, 0),
        ],
    )


def test_subtotals_sum_signal_counts_and_count_distinct_machines(answer):
    rows = [
        signal("01:00", value, line_id=line)
        for value, line in [(1, "A"), (2, "A"), (6, None), (math.nan, "B")]
    ]
    assert_rows(
        answer(machines.plant_metric_subtotals, *rows).drop("metric"),
        [
            ("line", "(none)", "A", 2, 1, 1.5, 1.0, 2.0),
            ("line", "(none)", "(none)", 1, 1, 6.0, 6.0, 6.0),
            ("factory", "(none)", "(all)", 3, 1, 3.0, 1.0, 6.0),
            ("total", "(all)", "(all)", 3, 1, 3.0, 1.0, 6.0),
        ],
    )


def test_metadata_history_adds_version_on_change_using_latest_row_per_timestamp(answer):
    rows = [
        make_metadata_event(f"0{hour}:00", line)
        for hour, line in enumerate(["A", "A", None, "A"], 1)
    ]
    result_df = answer(
        machines.machine_metadata_history,
        make_metadata_event("02:00", "B", ingested="01:59"),
        *rows,
    )
    expected = [
        (1, "A", at("01:00"), at("03:00")),
        (2, None, at("03:00"), at("04:00")),
        (3, "A", at("04:00"), None),
    ]
    assert_rows(
        result_df.select("version", "line_id", "valid_from", "valid_to"), expected
    )


def test_as_of_join_uses_metadata_valid_at_signal_timestamp(answer):
    rows = [
        make_metadata_event("02:00", "A", ingested="23:00"),
        make_metadata_event("02:00", "rival"),
        make_metadata_event("04:00", None),
    ]
    rows += [signal(f"0{hour}:00", line_id="tag") for hour in (1, 2, 3, 4)]
    expected = [
        (None, None),
        ("A", at("02:00")),
        ("A", at("02:00")),
        (None, at("04:00")),
    ]
    assert_rows(
        answer(machines.signals_with_metadata_as_of, *rows).select(
            "line_id", "metadata_ts"
        ),
        expected,
    )
    assert_rows(
        answer(machines.signal_location_mismatch, *rows),
        [("M-1", "tag", "A", 2, at("02:00"), at("03:00"))],
    )


def test_flatline_requires_ten_equal_readings_and_ignores_nulls(answer):
    values = [1.0] * 9 + [2.0] * 5 + [None] + [2.0] * 5 + [1.0]
    rows = [
        signal(at("00:00") + hour * HOUR, value, event_id=str(hour))
        for hour, value in enumerate(values)
    ]
    expected = [("9", "M-1", "S-1", "vibration", 2.0, at("09:00"), at("19:00"), 10)]
    assert_rows(answer(quality.sensor_flatlines, *reversed(rows)), expected)


def test_reporting_gap_must_exceed_three_times_lower_median_interval(answer):
    rows = [signal(at("01:00") + seconds * SECOND) for seconds in (0, 0, 1, 3, 9, 15.5)]
    result_df = answer(
        quality.sensor_reporting_gaps, *rows, signal("01:00", sensor_id="once")
    )
    assert_rows(result_df, [("S-1", 4, 2.0, 1, 6.5)])


def test_most_frequent_unit_breaks_ties_alphabetically(answer):
    units = {
        "01:00": "mm/s",
        "01:59": "in/s",
        "02:00": "in/s",
        "02:30": None,
        "03:00": "mm/s",
    }
    result_df = answer(
        quality.mixed_unit_series,
        *(signal(time, unit=unit) for time, unit in units.items()),
    )
    assert_rows(result_df, [("M-1", "vibration", ["in/s", "mm/s"], "in/s", 2, 1)])


def test_clock_faults_flag_future_timestamps_and_multi_year_lag(answer):
    rows = [
        signal("01:01", ingested="01:00"),
        signal("2000-01-01 00:00", ingested="02:00"),
        signal("03:00"),
    ]
    result_df = answer(
        quality.sensor_clock_faults,
        *rows,
        signal(DAY_BEFORE, ingested="04:00", sensor_id="late"),
    )
    assert_rows(result_df, [("S-1", 3, 1, 60.0, 1, at("02:00"))])


def test_anomaly_score_requires_six_buckets_in_preceding_24_hours(answer):
    values = {-25: 99.0, -24: 1.0, -5: 3.0, -4: 1.0, -3: 3.0, -2: 1.0, -1: 3.0, 0: 6.0}
    buckets = [
        make_bucket(at("12:00") + hour * HOUR, value) for hour, value in values.items()
    ]
    buckets += [
        make_bucket(row["hour_start"], row["avg_value"], metric="short")
        for row in buckets[2:]
    ]
    expected = [
        (
            "M-1",
            "vibration",
            at("12:00"),
            6.0,
            6,
            2.0,
            math.sqrt(1.2),
            4 / math.sqrt(1.2),
        )
    ]
    assert_rows(
        answer(models.hourly_anomaly_scores, machine_signal_hourly=buckets), expected
    )


def test_multimetric_score_is_distance_from_training_hours_only(answer):
    points = {
        -24 - hour: (2.0 * (hour % 2), 4.0 * (hour // 2 % 2)) for hour in range(24)
    } | {-23: (1, 2), 0: (4, 10)}
    rows = [
        signal(at("12:00") + hour * HOUR, value, metric=metric)
        for hour, point in points.items()
        for metric, value in zip(("vibration", "temperature"), point)
    ]
    result_df = answer(models.multimetric_anomaly_model, *rows).select(
        "training_hours", "score"
    )
    assert_rows(result_df, [(24, 0.0), (24, (3**2 + 4**2) * 23 / 24)])


def test_trend_fit_requires_ten_readings_in_last_three_days(answer):
    ages = [*range(0, 73, 8), 73]
    rows = [
        signal(at("12:00") - age * HOUR, 10 - age / 12 if age < 73 else 99.0)
        for age in ages
    ]
    rows += [signal(at("12:00") - age * HOUR, machine_id="nine") for age in ages[1:]]
    assert_rows(answer(models.vibration_trend_fit, *rows), [("M-1", 10, 2.0, 10.0)])
