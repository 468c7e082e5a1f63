"""Tests for reading, validating, deduplicating and repairing messages. All invalid input is synthetic."""

import gzip
import json
import math
from datetime import datetime

from millwright import schemas
from millwright.functions.time import parse_timestamp
from millwright.operators.dedup import (
    deduplicate_by_batch_order,
    validate_and_deduplicate,
)
from millwright.operators.repair import repair_messages
from millwright.operators.validation import get_valid_rows, validate
from millwright.sources.jsonl import parse_lines, read_feed
from tests.compare import assert_rows
from tests.rows import (
    serialize_timestamps,
    at,
    make_events_df,
    feed,
    frame,
    make_work_order,
    make_metadata_event,
    signal,
)


def parse_json_lines(spark, *lines):
    return parse_lines(
        frame(spark, {"json_line": "string"}, [{"json_line": line} for line in lines])
    )


def test_parse_timestamp_keeps_wall_clock_time_and_returns_null_if_invalid(spark):
    expected = {
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
        "2025-03-30 02:30:00Z": datetime(2025, 3, 30, 2, 30),
        "2025-03-30T02:30:00-07:00": datetime(2025, 3, 30, 2, 30),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
        **dict.fromkeys(
            [
                "2025-02-29T10:00:00",
                "2025-03-30T24:00:00",
                "2025-03-30T10:00:60",
                "0000-01-01T00:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-03-30",
                "10:00:00",
                "2025-03-30T10:00",
                "2025-3-30T10:00:00",
                "1743328800",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            [" 2025-03-30T10:00:00", "2025-03-30T10:00:00\n", "2025-03-30T10:00:00 UTC"]
        ),
    }
    df = frame(spark, {"text": "string"}, [{"text": text} for text in expected])
    assert_rows(df.select("text", parse_timestamp("text")), expected.items())


def test_rejection_reason_lists_all_failed_rules_in_order(spark):
    cases = [
        (signal("08:00"), ""),
        (signal("08:00", math.inf, machine_id=" "), ""),
        (make_work_order("08:00", None, None), ""),
        (signal("08:00", math.nan), "Missing metric or value for machine_signal; "),
        (
            signal("08:00", metric="", event_id=""),
            "Missing event_id; Missing metric or value for machine_signal; ",
        ),
        (
            {**signal("08:00", None), "source": "Machine_Signal"},
            "Invalid or missing source; ",
        ),
        (
            {"event_ts": "soon"},
            "Missing event_id; Invalid or missing source; Missing machine_id; "
            "Invalid or missing event_ts; Invalid or missing ingestion_ts; ",
        ),
    ]
    rows, reasons = zip(*cases, strict=True)
    assert_rows(
        validate(feed(spark, *rows)).select("seq_no", "reason"), enumerate(reasons, 1)
    )


def test_accepts_feed_without_optional_columns(spark):
    required_columns = dict.fromkeys(
        ("event_id", "source", "machine_id", *schemas.EVENT_TIMESTAMP_COLUMNS), "string"
    )
    valid_df, rejected_df = validate_and_deduplicate(
        frame(
            spark,
            required_columns,
            [serialize_timestamps(make_metadata_event("08:00", event_id="a"))],
        )
    )
    assert dict(valid_df.dtypes) == schemas.EVENT
    assert_rows(valid_df.select("event_id", "value"), [("a", None)])
    assert rejected_df.isEmpty()


def test_dedup_keeps_entire_latest_valid_row_and_first_on_ties(spark):
    duplicates_df = feed(
        spark,
        signal("08:00", 1.0, event_id="a", ingested="08:01", unit="mm/s"),
        signal("08:00", 3.0, event_id="a", ingested="08:05"),
        signal("08:00", 2.0, event_id="a", ingested="08:05"),
        signal("08:00", None, event_id="a", ingested="08:09"),
        signal("08:00", 9.0, event_id="A"),
    )
    valid_df, rejected_df = validate_and_deduplicate(duplicates_df)
    assert_rows(
        valid_df.select("event_id", "value", "unit"),
        [("a", 3.0, None), ("A", 9.0, None)],
    )
    assert_rows(rejected_df.select("seq_no"), [(4,)])
    without_seq_no_df, _ = validate_and_deduplicate(duplicates_df.drop("seq_no"))
    assert_rows(without_seq_no_df.select("event_id", "value"), [("a", 2.0), ("A", 9.0)])


def test_dedup_across_batches_prefers_last_batch_over_latest_ingestion_time(spark):
    newer_event = signal("08:00", 1.0, event_id="a", ingested="09:00")
    duplicates_df = feed(
        spark, newer_event, signal("08:00", 2.0, event_id="a", batch_id=2)
    )
    assert_rows(
        deduplicate_by_batch_order(get_valid_rows(validate(duplicates_df))).select(
            "value"
        ),
        [(2.0,)],
    )


def test_line_must_contain_exactly_one_complete_json_object(spark):
    malformed_lines = [
        '{"event_id": "a"',
        '{"event_id": "a"}{}',
        '{"event_id": "a"} x',
        "{}]",
        "[{}]",
        "null",
        "{'unit': 'C'}",
    ]
    malformed_lines += [
        r'{"unit": "\u00"}',
        '{"value": NaN}',
        '{"unit": "C",}',
        "{}]}",
        '],"items":[{"event_id":"y"}',
    ]
    parsed_df = parse_json_lines(
        spark,
        "",
        " \t",
        "{}",
        ' {"event_id": "007"} ',
        '{"event_id": 12, "Unit": "C"}',
        *malformed_lines,
    )
    expected = [
        (None, None, False),
        ("007", None, False),
        ("12", None, False),
        *[(None, None, True)] * len(malformed_lines),
    ]
    assert_rows(parsed_df.select("event_id", "unit", "malformed"), expected)
    assert (
        validate(parsed_df)
        .where("malformed")
        .first()
        .reason.startswith("Malformed record; Missing event_id; ")
    )


def test_value_accepts_only_numbers_and_strictly_numeric_strings(spark):
    expected = {"4.75": 4.75, '"4.75"': 4.75, '"-1e2"': -100.0}
    expected |= dict.fromkeys(['"NaN"', '"4,75"', '" 4"', '"4d"', '""'])
    parsed_df = parse_json_lines(
        spark, *(f'{{"value": {value}}}' for value in expected)
    )
    assert_rows(
        parsed_df.select("value"),
        [(value,) for value in expected.values()],
        ordered=True,
    )


def test_reads_nested_gzipped_and_crlf_files(spark, tmp_path):
    (tmp_path / "batch_id=12").mkdir()
    (tmp_path / "batch_id=12" / "a.jsonl.gz").write_bytes(
        gzip.compress(b'{"event_id": "packed"}\n')
    )
    (tmp_path / "b.jsonl").write_bytes(
        json.dumps({"event_id": "Mä"}, ensure_ascii=False).encode() + b"\r\n\r\n"
    )
    assert_rows(
        read_feed(spark, str(tmp_path)).select("batch_id", "event_id"),
        [(12, "packed"), (None, "Mä")],
    )


def test_repairs_only_fields_that_can_be_reliably_inferred(spark):
    events_df = make_events_df(
        spark,
        signal("07:00", sensor_id="fixed", machine_id="M-9", metric="pressure"),
        signal("07:00", sensor_id="roaming", machine_id="M-1"),
        signal("07:00", sensor_id="roaming", machine_id="M-2"),
    )
    invalid_df = feed(
        spark,
        signal("08:00", sensor_id="fixed", machine_id="", metric=None),
        signal("08:00", sensor_id="roaming", machine_id=None),
        {**signal("10:00"), "source": " Machine_Signal", "event_ts": "1743328800"},
        {**signal("08:00"), "event_ts": "1843328800"},
        {**make_work_order("08:00", "W-1"), "source": None},
        signal("08:00", None),
    )
    assert_rows(
        validate(repair_messages(invalid_df, events_df)).select(
            "seq_no", "machine_id", "event_ts", "repairs", "reason"
        ),
        [
            (1, "M-9", at("08:00"), ["machine_id", "metric"], ""),
            (2, None, at("08:00"), [], "Missing machine_id; "),
            (3, "M-1", at("10:00"), ["source", "event_ts"], ""),
            (4, "M-1", None, [], "Invalid or missing event_ts; "),
            (5, "M-1", at("08:00"), ["source"], ""),
            (6, "M-1", at("08:00"), [], "Missing metric or value for machine_signal; "),
        ],
    )
