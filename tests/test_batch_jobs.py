"""Tests for the batch jobs, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from millwright.functions.time import HOUR
from millwright.plans import etl, graph, rollup, run_log
from millwright.plans.ingest import split_batches, ingest
from millwright.plans.replay import ingest_with_repairs
from millwright.sources.layouts import CORE_TABLES, RAW_EVENTS
from millwright.sources.snapshot import read_table, create_working_copy
from millwright.sources.store import Store
from tests.compare import assert_rows
from tests.rows import (
    at,
    list_data_files,
    make_edge,
    make_events_df,
    feed,
    make_work_order,
    make_metadata_event,
    signal,
)


def fail(*_, **__):
    raise ConnectionError


def assert_counts(store, counts):
    assert_rows(
        store.hourly.read().select("hour_start", "sample_count"),
        [(at(hour), n) for hour, n in counts.items()],
    )


def test_ingest_reports_written_events_and_dead_letters(spark, store):
    valid_event = signal("08:00")
    invalid_event = signal("08:00", None, event_id="bad")
    report = ingest(store, feed(spark, valid_event, valid_event, *[invalid_event] * 7))
    assert (report.events_written, report.dead_letters) == (1, 7)
    assert (
        report.first_dead_letters
        == [("bad", "M-1", "Missing metric or value for machine_signal; ")] * 5
    )


def test_dead_letters_are_appended_and_named_loads_are_idempotent(spark, store):
    invalid_df = feed(spark, signal("08:00", None))
    ingest(store, invalid_df)
    initial_files = list_data_files(store.dead_letters.path)
    ingest(store, feed(spark, signal("08:00")))
    assert list_data_files(store.dead_letters.path) == initial_files
    for _ in range(2):
        ingest(store, invalid_df, "named")
    assert store.dead_letters.read().where("created_at IS NOT NULL").count() == 2
    assert initial_files < list_data_files(store.dead_letters.path)


def test_late_signal_updates_its_hourly_bucket(spark, store):
    etl.run(store, feed(spark, signal("02:10", 4.0), signal("02:40", 6.0)))
    assert_rows(
        store.hourly.rows(),
        [("M-1", "vibration", at("02:00"), 2, 5.0, 4.0, 6.0, at("02:40"))],
    )
    rows_written = etl.run(store, feed(spark, signal("02:20", 11.0, ingested="19:00")))
    assert_rows(
        store.hourly.rows(),
        [("M-1", "vibration", at("02:00"), 3, 7.0, 4.0, 11.0, at("02:40"))],
    )
    assert rows_written == {
        "raw_events": 1,
        "dead_letter_events": 0,
        "machine_signal_hourly": 1,
        "context_edges": 1,
    }


def test_every_run_logs_its_counts_and_lag_once(spark, store):
    rows = [
        signal("12:00:01.5", ingested="12:00"),
        signal("08:00", ingested="10:00"),
        signal("08:00", None),
    ]
    rows += [signal("07:00", ingested="09:00:01.5")] * 2
    for _ in range(2):
        etl.run(store, feed(spark, *rows), "named")
    etl.run(store, feed(spark, signal("13:00", None)))
    assert_rows(
        store.table(run_log.RUN_LOG).rows().drop("load_id"),
        [
            (5, 1, 3, at("12:00"), 2, 1, 4800.0, 7201.5, 7201.5, 1, 1),
            (1, 1, 0, at("12:00"), 2, 1, *[None] * 3, 0, 0),
        ],
    )


def test_lateness_window_has_inclusive_start_and_advances_only_on_signals(spark, store):
    events_df = make_events_df(
        spark,
        signal("05:00", ingested="09:59:59.999999"),
        signal("06:00", ingested="10:00"),
        signal("12:00", metric=None),
        make_work_order("23:00", "W-1"),
    )
    assert rollup.refresh_recent(store, events_df) == 1
    assert_counts(store, {"06:00": 1})
    assert rollup.refresh_recent(store, events_df, 3 * HOUR) == 2
    assert_counts(store, {"05:00": 1, "06:00": 1})


@pytest.mark.parametrize("guess", ["03:00", "12:00", "12:30", "23:00"])
def test_high_water_mark_hint_does_not_affect_results(spark, store, guess):
    events_df = make_events_df(spark, signal("09:00"), signal("10:00"), signal("12:00"))
    rollup.refresh_recent(store, events_df, likely_mark=at(guess))
    assert_counts(store, {"10:00": 1, "12:00": 1})


def test_events_without_buckets_or_edges_write_nothing(spark, store):
    events_df = make_events_df(
        spark, make_work_order("08:00", None), make_metadata_event("08:00", None)
    )
    assert (
        rollup.refresh_recent(store, events_df),
        graph.rebuild_edges(store, events_df),
    ) == (0, 0)
    assert list_data_files(store.root) == set()


def test_backfill_overwrites_only_requested_hours(spark, store):
    rollup.refresh_all(
        store, make_events_df(spark, *(signal(f"0{hour}:30") for hour in (4, 5, 6, 7)))
    )
    corrected_df = make_events_df(
        spark,
        *(signal(f"0{hour}:{minute}0") for hour in (4, 5, 7) for minute in (0, 1)),
    )
    assert rollup.backfill(store, corrected_df, at("05:00"), at("07:00")) == 1
    assert_counts(store, {"04:00": 1, "05:00": 2, "07:00": 1})
    with pytest.raises(ValueError, match="on the hour"):
        rollup.backfill(store, corrected_df, at("05:30"), at("07:00"))


def test_correction_deletes_emptied_bucket_even_after_interrupted_load(
    spark, store, monkeypatch
):
    rollup.load_with_rollup(
        store,
        make_events_df(
            spark, signal("05:10", event_id="a"), signal("06:10"), signal("07:10")
        ),
    )
    correction_df = make_events_df(spark, signal("06:20", event_id="a"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store.raw_events, "put", fail)
        rollup.load_with_rollup(store, correction_df)

    refreshed_df = rollup.load_with_rollup(store, correction_df)
    assert_rows(
        refreshed_df.select("hour_start", "action"),
        [(at("05:00"), "delete"), (at("06:00"), "upsert")],
    )
    assert_counts(store, {"06:00": 2, "07:00": 1})
    assert store.raw_events.read().count() == 3


def test_rollup_retains_aggregates_of_expired_signals(spark, store):
    expired_ts = "2025-03-28 23:59"
    retention_cutoff = "2025-03-29 00:00"
    rows = [
        signal(expired_ts),
        signal(expired_ts, metric=None),
        make_metadata_event(expired_ts),
        signal(retention_cutoff),
        signal("08:00"),
    ]
    store.raw_events.append(make_events_df(spark, *rows))
    report = rollup.expire_signals(store, days=1)
    assert_rows(
        report,
        [
            (date(2025, 3, 28), 2, 1),
            (date(2025, 3, 29), 0, 0),
            (date(2025, 3, 30), 0, 0),
        ],
    )
    rollup.expire_signals(store, days=1)
    assert_rows(
        store.raw_events.read().select("event_id"),
        [(row["event_id"],) for row in rows[2:]],
    )
    assert_counts(store, {"2025-03-28 23:00": 1})


@pytest.mark.parametrize(
    "interrupted", [None, (rollup.EXPIRED_IDS, "append"), (RAW_EVENTS, "delete_where")]
)
def test_late_signal_is_merged_into_expired_bucket_exactly_once(
    spark, store, monkeypatch, interrupted
):
    hour = "2025-03-20 08:00"
    on_time_signals = [signal(hour) for _ in range(10)]
    late_signal = signal("2025-03-20 08:30", 12.0, ingested="08:00")
    ingest(store, feed(spark, *on_time_signals, make_work_order("08:00", "W-1")))
    rollup.expire_signals(store)
    etl.run(store, feed(spark, late_signal))
    rollup.backfill(store, store.raw_events.read(), at(hour), at("00:00"))
    assert_counts(store, {hour: 10})

    if interrupted:
        layout, method_name = interrupted
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(store.table(layout), method_name, fail)
            rollup.expire_signals(store)
    else:
        rollup.expire_signals(store)
        rollup.load_with_rollup(
            store, make_events_df(spark, late_signal, on_time_signals[0])
        )
    rollup.expire_signals(store)
    assert_rows(
        store.hourly.rows(),
        [("M-1", "vibration", at(hour), 11, 2.0, 1.0, 12.0, late_signal["event_ts"])],
    )
    assert_rows(
        spark.read.parquet(store.raw_events.path).select("source"),
        [("cmms_work_order",)],
    )


def test_edges_are_deduplicated_with_earliest_valid_from(spark, store):
    events_df = make_events_df(
        spark,
        signal("09:00", line_id="tag", factory_id="tag"),
        signal("08:00"),
        signal("07:00", sensor_id=None),
        make_metadata_event("06:00"),
        make_metadata_event("05:00", factory_id=None),
        make_work_order("10:00", "W-1", "closed"),
    )
    expected = [
        make_edge("sensor:S-1", "MONITORS", "machine:M-1", "08:00"),
        make_edge("machine:M-1", "BELONGS_TO", "line:L-1", "05:00"),
        make_edge("line:L-1", "BELONGS_TO", "factory:F-1", "06:00"),
        make_edge("workorder:W-1", "AFFECTS", "machine:M-1", "10:00"),
    ]
    for _ in range(2):
        assert graph.rebuild_edges(store, events_df) == 4
        assert_rows(store.edges.rows(), [row.values() for row in expected])


def test_merge_keeps_earliest_valid_from_and_rebuild_resets_it(spark, store):
    graph.rebuild_edges(store, make_events_df(spark, signal("08:00")))
    for event_time, change_type in [
        ("07:00", "backdated"),
        ("07:00", "kept"),
        ("09:00", "kept"),
    ]:
        files_before = list_data_files(store.edges.path)
        merged_df = graph.merge_edges(store, make_events_df(spark, signal(event_time)))
        assert_rows(
            merged_df.select("valid_from", "change_type"), [(at("07:00"), change_type)]
        )
        assert (list_data_files(store.edges.path) == files_before) == (
            change_type == "kept"
        )
    graph.rebuild_edges(store, make_events_df(spark, signal("09:00")))
    assert_rows(store.edges.read().select("valid_from"), [(at("09:00"),)])


def test_restart_after_failure_matches_uninterrupted_run(
    spark, awkward_snapshot, monkeypatch
):
    batches = split_batches(read_table(spark, awkward_snapshot, "feed_events"))
    assert list(batches) == ["batch-2", "batch-9", "batch-10"]
    baseline_store, interrupted_store = (
        create_working_copy(spark, awkward_snapshot, *CORE_TABLES) for _ in range(2)
    )
    etl.run_pending(baseline_store, batches)

    etl.run(interrupted_store, batches["batch-2"], "batch-2")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(etl, "refresh_buckets", fail)
        etl.run_pending(interrupted_store, batches)
    restarted_store = Store(spark, interrupted_store.root)
    assert etl.run_pending(restarted_store, batches) == ["batch-9", "batch-10"]
    assert etl.run_pending(restarted_store, batches) == []
    for layout in CORE_TABLES:
        assert_rows(
            restarted_store.table(layout).rows(),
            baseline_store.table(layout).rows().collect(),
        )


def test_repaired_row_is_loaded_unless_superseded(spark, store):
    correction = signal("07:00", 5.0, event_id="corrected", ingested="12:00")
    ingest(store, feed(spark, correction, signal("07:00", None, event_id="lost")))
    invalid_df = feed(
        spark,
        signal("08:00", None, event_id="lost"),
        signal("08:00", 2.0, event_id="mended", machine_id=None),
        signal("07:00", 3.0, event_id="corrected", machine_id=None),
    )
    assert_rows(
        ingest_with_repairs(store, invalid_df, "second").select(
            "event_id", "outcome", "earlier_rejections"
        ),
        [
            ("lost", "unrepairable", 1),
            ("mended", "loaded", 0),
            ("corrected", "superseded", 0),
        ],
    )
    assert_rows(
        store.raw_events.read().select("event_id", "value"),
        [("corrected", 5.0), ("mended", 2.0)],
    )
    assert_rows(store.dead_letters.read().select("event_id"), [("lost",), ("lost",)])
