"""Tests for rollups and rollup reports, with hand-computed expected results."""

from datetime import date

from millwright.operators import hourly
from millwright.queries import rollup
from tests.compare import assert_rows
from tests.rows import at, make_bucket, make_events_df, make_work_order, signal


def test_missing_unit_is_forward_filled_per_sensor(spark):
    units = {
        "01:00": None,
        "02:00": "in/s",
        "03:00": None,
        "04:00": "mm/s",
        "05:00": None,
    }
    rows = [signal(time, unit=unit) for time, unit in units.items()]
    rows += [
        signal("03:10", sensor_id="S-2"),
        signal("03:20", metric="Vibration "),
        signal("06:00", -999.0),
    ]
    result_df = hourly.build_standardised_rollup(make_events_df(spark, *rows)).select(
        "hour_start", "avg_value"
    )
    assert_rows(
        result_df, zip(map(at, units), [1.0, 25.4, (25.4 + 1 + 25.4) / 3, 1.0, 1.0])
    )


def test_dirty_bucket_reports_recent_and_total_signal_counts(answer):
    rows = [
        signal("01:10"),
        signal("01:20", None, ingested="10:00"),
        signal("09:59"),
        signal("12:00", metric=None),
    ]
    result_df = answer(
        rollup.hourly_dirty_buckets, *rows, make_work_order("23:00", "W-1")
    )
    assert_rows(
        result_df, [("M-1", "vibration", at("01:00"), 1, 2, at("12:00"), at("10:00"))]
    )


def test_reconciliation_tolerates_rounding_and_ignores_hours_before_first_ingestion(
    answer,
):
    averages = {"00:00": 1.0, "01:00": 1.0000005, "02:00": 1.00001, "05:00": 1.0}
    buckets = [
        make_bucket(hour, avg_value=average) for hour, average in averages.items()
    ]
    result_df = answer(
        rollup.hourly_reconcile,
        *map(signal, ("01:00", "02:00", "03:00")),
        machine_signal_hourly=buckets
    )
    expected = [
        (at("02:00"), "stale", 1, 1),
        (at("03:00"), "missing", None, 1),
        (at("05:00"), "orphan", 1, None),
    ]
    assert_rows(result_df.drop("machine_id", "metric"), expected)


def test_lookback_misses_data_strictly_before_window_start(answer):
    times = [
        ("08:00", "08:00"),
        ("07:00", "07:00"),
        ("07:30", "11:00"),
        ("12:00", "12:00"),
    ]
    rows = [
        signal(time, ingested=ingested, created_at=at("13:00"))
        for time, ingested in times
    ]
    misses_by_lookback = {
        1: (2, 1),
        2: (2, 1),
        4: (1, 0),
        8: (0, 0),
        24: (0, 0),
        48: (0, 0),
    }
    expected = [
        (hours, 4, signals, 3, buckets)
        for hours, (signals, buckets) in misses_by_lookback.items()
    ]
    assert_rows(answer(rollup.lookback_miss_rates, *rows), expected)


def test_daily_average_weights_non_null_hourly_averages_by_sample_count(answer):
    buckets = [
        make_bucket("00:00", 1.0, 3),
        make_bucket("12:00", None, 10),
        make_bucket("23:00", 5.0),
    ]
    result_df = answer(rollup.hourly_to_daily_rollup, machine_signal_hourly=buckets)
    assert_rows(
        result_df,
        [("M-1", "vibration", date(2025, 3, 30), 3, 14, 2.0, 1.0, 5.0, at("23:00"))],
    )
