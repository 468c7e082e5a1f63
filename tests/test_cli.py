"""End-to-end CLI tests, from feed file to query results, on a plant dataset small enough to verify by hand."""

import json
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from millwright.cli import main
from tests.compare import assert_rows
from tests.rows import (
    serialize_timestamps,
    at,
    make_work_order,
    make_metadata_event,
    signal,
)

PLANT_EVENTS = [
    make_metadata_event("06:00"),
    make_metadata_event("06:00", "L-2", machine_id="M-2"),
    signal("07:15", 2.0, machine_id="M-2", sensor_id="S-2"),
    signal("09:10", 1.0, event_id="resent"),
    signal("09:10", 4.0, event_id="resent", ingested="09:30"),
    signal("10:20", 8.0),
    signal("10:25", None),
    make_work_order("08:00", "W-1"),
    make_work_order("08:30", "W-2"),
    make_work_order("09:00", "W-3", "closed"),
]


@pytest.fixture
def run(spark, tmp_path):
    output_paths = (str(tmp_path / f"output-{i}") for i in count())

    def run_command(command, *args):
        output_path = next(output_paths)
        main(
            [command, str(tmp_path / "store"), *map(str, args), "--output", output_path]
        )
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "plant.jsonl").write_text(
        "\n".join(json.dumps(serialize_timestamps(row)) for row in PLANT_EVENTS)
    )
    return tmp_path / "inbox"


def expected_row_counts(events, dead_letters, hourly, edges):
    table_names = (
        "raw_events",
        "dead_letter_events",
        "machine_signal_hourly",
        "context_edges",
    )
    return list(zip(table_names, (events, dead_letters, hourly, edges), strict=True))


def test_query_commands_return_expected_results_after_load(run, inbox):
    assert_rows(
        run("load", inbox).select("table_name", "rows_written"),
        expected_row_counts(8, 1, 2, 9),
    )
    assert_rows(run("top-machines"), [("M-1", 6.0, 2), ("M-2", 2.0, 1)])
    assert_rows(
        run("top-machines", "--now", at("11:20"), "--hours", 1), [("M-1", 8.0, 1)]
    )
    assert_rows(run("troubled-machines"), [("M-1", 2)])
    assert_rows(run("quiet-machines", "--now", at("11:20")), [("M-2", at("07:15"))])
    assert_rows(
        run("quiet-machines", "--now", at("11:21")),
        [("M-1", at("10:20")), ("M-2", at("07:15"))],
    )
    assert_rows(
        run("quiet-machines", "--now", "clock").select("machine_id"),
        [("M-1",), ("M-2",)],
    )
    assert_rows(
        run("runs").select("rows_read", "dead_rows", "max_lag"), [(10, 1, 1200.0)]
    )
    assert (run("stalls").count(), run("stalls", "--silence", 0).count()) == (0, 3)
    assert_rows(
        run("machine-context", "M-1").select("node_id"),
        [
            ("line:L-1",),
            ("factory:F-1",),
            ("sensor:S-1",),
            ("workorder:W-1",),
            ("workorder:W-2",),
        ],
    )
    assert_rows(
        run(
            "sql",
            "SELECT value FROM {raw_events} WHERE event_id = :id",
            "--bind",
            "id",
            "resent",
        ),
        [(4.0,)],
    )


def test_watch_is_idempotent_and_rolls_up_all_hours(run, inbox):
    for _ in range(2):
        assert_rows(run("watch", inbox), expected_row_counts(8, 1, 3, 9))


def test_backfill_fixes_missing_bucket_found_by_reconcile(run, inbox):
    run("load", inbox)
    assert_rows(run("reconcile").select("machine_id", "finding"), [("M-2", "missing")])
    assert_rows(
        run("backfill", at("00:00"), at("12:00")), expected_row_counts(8, 1, 3, 9)
    )
    assert run("reconcile").isEmpty()
    assert run("audit").where("violations > 0").isEmpty()


def test_expire_deletes_rows_from_imported_snapshot(run, small_snapshot):
    imported_counts = dict(run("import-snapshot", small_snapshot).collect())
    expired_count = sum(
        row.rows_expired for row in run("expire", "--days", 2).collect()
    )
    assert (
        0
        < run("sql", "SELECT * FROM {raw_events}").count()
        == imported_counts["raw_events"] - expired_count
    )
    assert expired_count


def test_command_propagates_step_failure(run, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("load", tmp_path / "absent.jsonl")


def test_query_on_missing_store_exits_with_error(run):
    with pytest.raises(SystemExit, match="no store"):
        run("quiet-machines")
