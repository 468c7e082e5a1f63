"""A small synthetic plant dataset rich in edge cases: ties, nulls, NaN, unusual IDs, corrections, cycles and key skew.

The malformed lines and timestamps are intentional. Timestamps use coarse increments so that many fall exactly on a
boundary, and values are multiples of 1/4 so that their sums are exact in any order.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.rows import (
    serialize_timestamps,
    make_edge,
    make_work_order,
    make_metadata_event,
    signal,
)

START = datetime(2025, 3, 26)
HISTORY_HOURS = 7 * 24
MACHINES = ["M-70"] * 5 + [
    "M-1",
    "M-2",
    "m-1",
    "007",
    "7",
    " M-1",
    "Mä|𝔘",
    "M-'%_",
    "ﬁ",
]
SENSORS = ["S-1", "S-1", "S-1", "S-2", "S:3", None]
LINES = ["L-1", "L-1", "L-2", "(none)", None]
FACTORIES = ["F-1", "F-1", "F-2", None]
METRICS = ["vibration"] * 5 + ["temperature"] * 4 + ["Vibration", None]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -999.0]
STATUSES = ["open"] * 4 + ["closed"] * 2 + ["in_progress", "cancelled", "Open", None]
PRIORITIES = ["high"] * 4 + ["low", "HIGH", None]
DELAY_MINUTES = [0, 0, 0, 10, 10, -10, 120, 130, 3000]
INVALID_OVERRIDES = [
    {"event_id": None},
    {"event_id": "", "machine_id": ""},
    {"source": "Machine_Signal"},
    {"source": None, "value": None},
    {"event_ts": "2025-02-30T10:00:00"},
    {"event_ts": "2025-04-01", "ingestion_ts": "2025-04-01T24:00:00"},
    {"ingestion_ts": " 2025-04-01T10:00:00"},
    {"metric": ""},
    {"unit": "", "sensor_id": ""},
    {"event_ts": "2025-04-01 23:59:59.9999999+05:30"},
    {"event_ts": "0001-01-01T00:30:00Z"},
    {"event_ts": "1582-10-10T12:00:00"},
    {"event_ts": "9999-12-31T23:59:59"},
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "[]",
    "null",
    "12",
    "plain text",
    '{"event_id": "cut", "sou',
    '[{"event_id": "in-array"}]',
    '{"event_id": "a"}{"event_id": "b"}',
    '{"event_id": "a"},{"event_id": "b"}',
    "{'event_id': 'single-quoted'}",
    '  {"event_id": 17, "Source": "x", "value": "4,75", "extra": {"unit": "\\"{"}, "tags": [1], "ok": true}  ',
    '{"\\u0065vent_id": "007", "value": "-1.5e2", "unit": null, "": 0.5}',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(20)
    raw_events = [_make_stored_event(rng, f"e{i}") for i in range(2500)]
    raw_events += [
        signal(START + timedelta(hours=step // 2), 2.5, sensor_id="S-stuck")
        for step in range(31)
    ]
    raw_events += [
        signal("0001-01-01 00:10", ingested=START),
        make_work_order("0001-01-01 00:20", "W-old", ingested=START),
    ]
    raw_events += [signal(START, machine_id="", sensor_id="", metric="")]
    raw_events += [
        make_metadata_event(START, machine_id="M-silent"),
        make_work_order(START, "W-alone", machine_id="M-unplaced"),
    ]
    raw_events += _make_tied_timestamp_events(rng, START + timedelta(days=3, hours=5))
    for row in raw_events:
        row["created_at"] = row["ingestion_ts"].replace(minute=0) + timedelta(
            hours=rng.choice([1, 1, 1, 4, 30])
        )

    messages = [_make_message(rng) for _ in range(900)]
    feed = [
        {"seq_no": 3 * i, "batch_id": rng.choice([2, 9, 10]), **row}
        for i, row in enumerate(messages)
    ]
    lines = [
        json.dumps(row)
        for row in messages[:500]
        if math.isfinite(row.get("value") or 0)
    ] + 2 * EDGE_CASE_LINES
    return {
        "raw_events": raw_events,
        "feed_events": rng.sample(feed, len(feed)),
        "feed_lines": [
            {"batch_id": rng.choice([2, 9, 10]), "json_line": line} for line in lines
        ],
        "dead_letter_events": [_make_dead_letter(rng) for _ in range(120)],
        "machine_signal_hourly": _make_stored_buckets(rng),
        "context_edges": _make_stored_edges(rng),
    }


def _make_stored_event(
    rng: Random, event_id: str, first_hour: int = 0, hours: int = HISTORY_HOURS
) -> dict:
    event_ts = START + timedelta(
        hours=first_hour, minutes=10 * rng.randrange(6 * hours)
    )
    ingestion_ts = event_ts + timedelta(minutes=rng.choice(DELAY_MINUTES))
    common_fields = {
        "event_id": event_id,
        "machine_id": rng.choice(MACHINES),
        "ingested": ingestion_ts,
    }
    location = {"line_id": rng.choice(LINES), "factory_id": rng.choice(FACTORIES)}
    source_draw = rng.random()
    if source_draw < 0.08:
        return make_metadata_event(
            event_ts,
            machine_type=rng.choice(["fan", "fan", " Pump ", None]),
            **location,
            **common_fields,
        )
    if source_draw < 0.2:
        work_order_id = rng.choice(
            ["W-hot", None, *(f"W-{rng.randrange(60)}" for _ in range(4))]
        )
        return make_work_order(
            event_ts,
            work_order_id,
            rng.choice(STATUSES),
            priority=rng.choice(PRIORITIES),
            **common_fields,
        )
    value = (
        rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.04 else rng.randrange(40) / 4
    )
    unit = rng.choice(["mm/s"] * 6 + ["in/s", None])
    series_key = {"sensor_id": rng.choice(SENSORS), "metric": rng.choice(METRICS)}
    return signal(event_ts, value, unit=unit, **series_key, **location, **common_fields)


def _make_tied_timestamp_events(rng: Random, event_ts: datetime) -> list[dict]:
    """Build runs of equal readings, metadata and orders that share a timestamp, plus orders one range length away."""
    values = [
        value
        for value in (1.0, 2.0, 2.0, 3.0, 1.0)
        for _ in range(rng.randrange(7, 14))
    ]
    rows = [
        signal(event_ts, value, sensor_id="S-frozen", line_id="L-2") for value in values
    ]
    rows += [make_metadata_event(event_ts, line_id) for line_id in ("L-2", "L-1")]
    for hours in (-24, 0, 1, 24):
        rows += [
            make_work_order(event_ts + timedelta(hours=hours), f"W-at-{hours}", status)
            for status in ("open", "closed")
        ]
    rows += [make_work_order(event_ts, "W-at-0", "closed") for _ in range(12)]
    return rows


def _make_message(rng: Random) -> dict:
    """Build a feed message. IDs repeat and overlap stored IDs, so most are corrections, often across days and sources."""
    row = _make_stored_event(
        rng, f"e{rng.randrange(2300, 2800)}", HISTORY_HOURS - 8, 16
    )
    return {
        **serialize_timestamps(row),
        **(rng.choice(INVALID_OVERRIDES) if rng.random() < 0.2 else {}),
    }


def _make_dead_letter(rng: Random) -> dict:
    reasons = [
        "Missing event_id; ",
        "Missing event_id; Missing machine_id; ",
        "odd; ; odd",
        "; ",
        "",
        None,
    ]
    return {
        "event_id": rng.choice([None, "", f"e{rng.randrange(2480, 2520)}"]),
        "machine_id": rng.choice([*MACHINES, None, "M-unknown"]),
        "reason": rng.choice(reasons),
        "created_at": START + timedelta(hours=20 * rng.randrange(12)),
    }


def _make_stored_buckets(rng: Random) -> list[dict]:
    buckets = {}
    for _ in range(900):
        hour = START + timedelta(hours=rng.randrange(-30, HISTORY_HOURS + 50))
        key = {
            "machine_id": rng.choice(MACHINES),
            "metric": rng.choice(METRICS[:-1]),
            "hour_start": hour,
        }
        value = (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.1
            else rng.randrange(40) / 4
        )
        measures = {
            "sample_count": rng.randrange(3),
            "avg_value": value,
            "min_value": value,
            "max_value": value,
        }
        timestamps = {"last_event_ts": rng.choice([hour, None]), "created_at": START}
        buckets[tuple(key.values())] = {**key, **measures, **timestamps}
    return list(buckets.values())


def _make_stored_edges(rng: Random) -> list[dict]:
    machines = [f"machine:{machine_id}" for machine_id in MACHINES]
    edges = [
        (f"workorder:W-{rng.randrange(70)}", "AFFECTS", rng.choice(machines))
        for _ in range(60)
    ]
    edges += [
        (f"sensor:S-{rng.randrange(4)}", "MONITORS", rng.choice(machines[:-1]))
        for _ in range(12)
    ]
    edges += [("sensor:S-roaming", "MONITORS", f"machine:R-{i}") for i in range(20)]
    edges += [
        (machine, "BELONGS_TO", f"line:L-{rng.randrange(4)}")
        for machine in machines[:-2]
    ]
    edges += [
        (f"line:L-{line}", "BELONGS_TO", f"factory:F-{factory}")
        for line, factory in ((0, 1), (1, 1), (1, 2))
    ]
    edges += [
        ("factory:F-2", "BELONGS_TO", "region:0"),
        ("region:5", "FEEDS", "region:2"),
    ]
    edges += [(f"region:{i}", "BELONGS_TO", f"region:{i + 1}") for i in range(5)]
    edges += [
        ("machine:loop", "BELONGS_TO", "machine:loop"),
        ("line:L-0", "FEEDS", "factory:F-1"),
    ]
    edges += [
        ("line:L-0", relationship, "line:L-1")
        for relationship in ("", "monitors", "a/b=c " * 60)
    ]
    return [
        {
            **make_edge(*edge, START + timedelta(days=rng.randrange(-4, 4))),
            "created_at": START,
        }
        for edge in dict.fromkeys(edges)
    ]
