"""Tests for feed, table and dead-letter quality reports, using synthetic rows with hand-computed expected results."""

import math

from millwright.functions.time import SECOND
from millwright.queries import feed, quality
from tests.compare import assert_rows
from tests.rows import at, make_bucket, make_broker_messages, signal


def make_dead_letter(time, reason=None, event_id=None, machine_id=None):
    return {
        "event_id": event_id,
        "machine_id": machine_id,
        "reason": reason,
        "created_at": at(time),
    }


def test_dead_letter_is_counted_once_per_violated_rule(answer):
    dead_letters = [
        *[make_dead_letter("01:00", "A; B; A; ", machine_id="M-1")] * 2,
        make_dead_letter("02:00", "A; "),
        make_dead_letter("03:00"),
    ]
    result_df = answer(
        quality.dead_letter_by_rule, dead_letter_events=dead_letters
    ).drop("load_date")
    assert_rows(
        result_df, [("A", 3, 1, 0.75), ("B", 2, 1, 0.5), ("(none)", 1, 0, 0.25)]
    )


def test_event_is_recovered_only_if_loaded_after_last_rejection(answer):
    dead_letters = [
        make_dead_letter("02:00", reason, event_id)
        for event_id in "abc"
        for reason in (None, "A", "B")
    ]
    stored_events = [
        signal("00:00", event_id=event_id, created_at=at(time))
        for event_id, time in [("a", "02:01"), ("b", "02:00")]
    ]
    result_df = answer(
        quality.dead_letter_recovery,
        *stored_events,
        dead_letter_events=[*dead_letters, make_dead_letter("01:00", "Z", "a")]
    )
    expected = [
        ("a", 4, "B", "recovered"),
        ("b", 3, "B", "already_stored"),
        ("c", 3, "B", "lost"),
    ]
    assert_rows(result_df.drop("first_rejected_at", "last_rejected_at"), expected)


def test_reject_rate_of_exactly_five_percent_does_not_alert(answer):
    stored_events = [signal("00:00", created_at=at("01:59")) for _ in range(19)]
    result_df = answer(
        quality.reject_rate_by_hour,
        *stored_events,
        dead_letter_events=[make_dead_letter("01:00"), make_dead_letter("03:00")]
    )
    assert_rows(
        result_df, [(at("01:00"), 19, 1, 0.05, False), (at("03:00"), 0, 1, 1.0, True)]
    )


def test_lag_percentiles_are_discrete_and_two_hour_lag_is_not_late(answer):
    rows = [
        signal(at("12:00") - lag * SECOND, ingested="12:00")
        for lag in (-0.5, 0, 7200, 7200.5)
    ]
    result_df = answer(quality.ingest_lag_by_source, *rows).drop(
        "source", "ingestion_date"
    )
    assert_rows(result_df, [(4, -0.5, 3600.0, 7200.5, 0.0, 7200.5, 1, 1)])


def test_feed_stall_must_exceed_two_hours_and_ignores_future_timestamps(answer):
    load_times = ("01:00", "03:00", "05:30", "05:30", "9000-01-01 00:00")
    result_df = answer(
        quality.feed_stall_alerts,
        *(signal("9000-01-01 00:00", created_at=at(time)) for time in load_times)
    )
    assert_rows(
        result_df.drop("source"),
        [(at("03:00"), at("05:30"), 2.5, 2), (at("05:30"), None, None, 0)],
    )


def test_column_profile_treats_empty_string_and_nan_as_non_null_and_counts_code_points(
    answer,
):
    readings = [
        (math.nan, ""),
        (math.nan, "😀😀"),
        (0.0, "a"),
        (-0.0, "A"),
        (None, None),
    ]
    result_df = answer(
        quality.raw_column_profile,
        *(signal("01:00", value, unit=unit) for value, unit in readings)
    )
    filtered_df = result_df.where("column_name IN ('value', 'unit', 'status')").drop(
        "source"
    )
    assert_rows(
        filtered_df,
        [("value", 5, 1, 2, None), ("unit", 5, 1, 4, 2), ("status", 5, 5, 0, None)],
    )


def test_constraint_audit_checks_feed_without_cleaning(answer):
    events = [
        *[signal("01:00", event_id="")] * 3,
        *[{"source": None}] * 2,
        {**signal("01:00"), "source": ""},
    ]
    result_df = answer(
        quality.table_constraint_audit,
        feed_events=make_broker_messages(events),
        machine_signal_hourly=[make_bucket("01:00")],
    )
    expected = [("primary_key", 6, 2), ("not_null", 6, 2), ("source_domain", 6, 1)]
    assert_rows(result_df.where("violations > 0").drop("table_name"), expected)


def test_duplicate_conflicts_compare_raw_values_and_ignore_ingestion_time(answer):
    events = [
        signal("01:00", math.nan, event_id="a", ingested=time)
        for time in ("02:00", "03:00")
    ]
    events += [
        signal("01:00", event_id="b"),
        signal("02:00", event_id="b", unit="", batch_id=2),
    ]
    result_df = answer(
        feed.feed_duplicate_conflicts,
        feed_events=make_broker_messages(events + [signal("01:00", event_id="")] * 2),
    )
    assert_rows(result_df, [("a", 2, 1, 1, []), ("b", 2, 2, 2, ["event_ts", "unit"])])


def test_schema_drift_lists_top_level_keys_with_json_types(answer):
    lines = [
        '{"value": "1", "Unit": {"value": 1}}',
        '{"value": null}',
        '{"value": 1',
        ' {"value":"x"}',
    ]
    result_df = answer(
        feed.feed_schema_drift,
        feed_lines=[{"batch_id": n, "json_line": x} for n, x in enumerate(lines)],
    )
    expected_value_rows = [
        ("value", "string", 2, 0, 3, True),
        ("value", "null", 1, 1, 1, True),
    ]
    assert_rows(result_df, [*expected_value_rows, ("Unit", "object", 1, 0, 0, False)])


def test_ingest_summary_accounts_for_every_row_in_each_batch(answer):
    first_batch = [signal("01:00", event_id=event_id) for event_id in "aab"] + [
        signal("01:00", None, event_id="c")
    ] * 6
    messages = make_broker_messages(
        first_batch
        + [signal("01:00", event_id=event_id, batch_id=2) for event_id in "bc"]
    )
    result_df = answer(
        feed.ingest_run_summary, signal("00:00", event_id="a"), feed_events=messages
    )
    assert_rows(
        result_df, [(1, 9, 6, 1, 2, 1, 1, [4, 5, 6, 7, 8]), (2, 2, 0, 0, 2, 1, 1, [])]
    )
