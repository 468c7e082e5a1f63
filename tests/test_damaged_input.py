"""Fuzz tests that check parsing of randomly corrupted synthetic JSON lines and timestamps against Python's parsers."""

import json
import re
from collections import Counter
from datetime import datetime
from random import Random

import pytest

from millwright import schemas
from millwright.functions.time import parse_timestamp
from millwright.operators.feed_quality import profile_json_fields
from millwright.sources.jsonl import parse_lines
from tests.compare import assert_rows
from tests.rows import frame

VALID_LINE = r'{"event_id": "e\u00e9\"1", "unit":"°F", "value": -4.5e1, "extra": {"unit": [true, null]}, "ok": false}'
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}
TIMESTAMP = re.compile(
    r"(\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?", re.ASCII
)


def make_corrupted_variants(text: str, alphabet: str) -> list[str]:
    rng, variants = Random(11), []
    for _ in range(5000):
        variant = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(variant) + 1)
            inserted = "".join(rng.choices(alphabet, k=rng.randint(0, 1)))
            variant = (
                variant[:start]
                + inserted
                + variant[start + rng.choice([0, 1, 1, 1, 2, 9]) :]
            )
        variants.append(variant)
    return variants


def as_object(line: str) -> dict | None:
    try:
        parsed = json.loads(line)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_time(text: str) -> datetime | None:
    match = TIMESTAMP.fullmatch(text)
    try:
        return match and datetime.fromisoformat(match[1])
    except ValueError:
        return None


CORRUPTED_LINES = make_corrupted_variants(VALID_LINE, '{}[]",:\\ \t0u.')


@pytest.fixture
def lines(spark):
    return frame(
        spark,
        schemas.LINE_FEED,
        [{"batch_id": n, "json_line": line} for n, line in enumerate(CORRUPTED_LINES)],
    )


def test_malformed_flag_matches_python_json_parser(lines):
    objects = map(as_object, CORRUPTED_LINES)
    expected = [
        (n, parsed is None, (parsed or {}).get("unit") or None)
        for n, parsed in enumerate(objects)
    ]
    assert_rows(parse_lines(lines).select("batch_id", "malformed", "unit"), expected)


def test_field_profile_counts_keys_and_types_of_well_formed_lines(lines):
    items = (
        item for line in CORRUPTED_LINES for item in (as_object(line) or {}).items()
    )
    counts = Counter((key, JSON_TYPES.get(type(value), "null")) for key, value in items)
    profile_df = profile_json_fields(lines).select("field", "json_type", "line_count")
    assert_rows(profile_df, [(*field, count) for field, count in counts.items()])


def test_parse_timestamp_matches_python_reference_parser(spark):
    texts = make_corrupted_variants(
        "2024-02-29T23:59:50.123456+02:00", "0123456789-:.TZ+ ٣"
    )
    df = frame(spark, {"text": "string"}, [{"text": text} for text in texts])
    assert_rows(
        df.select("text", parse_timestamp("text")),
        [(text, as_time(text)) for text in texts],
    )
