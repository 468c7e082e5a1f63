"""Streaming job tests using small batches: late data, replays, restarts and micro-batch retries."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwright import schemas
from millwright.operators.work_orders import find_machines_with_current_urgent_orders
from millwright.plans.run_log import RUN_LOG
from millwright.queries import sql, streams
from millwright.sources.jsonl import parse_lines, stream_feed
from millwright.sources.playback import stream_table
from millwright.sources.snapshot import read_table, table_path
from millwright.streaming import feed, machines, orders, rollup
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.rows import (
    make_arrow_table,
    serialize_timestamps,
    at,
    list_data_files,
    make_events_df,
    make_broker_messages,
    make_work_order,
    signal,
)


class StreamJobHarness:
    """Restart a job for each input file and apply every micro-batch twice to simulate a retry after failure."""

    def __init__(self, store, base_dir: Path, job_factory, schema=schemas.EVENT):
        self.store = store
        self.folder = base_dir / "inbox"
        self.job = job_factory
        self.columns = schema
        self.folder.mkdir(parents=True)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.columns, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        stream_df = self.store.spark.readStream.schema(
            schemas.to_ddl(self.columns)
        ).parquet(str(self.folder))
        return catch_up_with_replays(self.job(self.store, stream_df))


def catch_up_with_replays(job):
    def apply_twice(batch_df, epoch_id):
        checkpointed_df = batch_df.checkpoint()
        job.apply(checkpointed_df, epoch_id)
        job.apply(checkpointed_df, epoch_id)

    return replace(job, apply=apply_twice).catch_up()


def test_ingest_ignores_stale_duplicates_and_replayed_rows(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, feed.ingest_job, schemas.BROKER_FEED)
    first, tied, stale, invalid = make_broker_messages(
        [
            signal("08:00", 1.0, event_id="a", ingested="09:00"),
            signal("08:00", 2.0, event_id="a", ingested="09:00"),
            signal("08:00", 3.0, event_id="a", ingested="08:30"),
            signal("08:00", None, event_id="a", ingested="10:00"),
        ]
    )
    harness.deliver(tied, invalid, invalid)
    harness.deliver(first, invalid)
    harness.deliver(stale, tied)
    assert_rows(store.raw_events.read().select("value"), [(1.0,)])
    assert store.dead_letters.read().count() == 1
    harness.deliver(*make_broker_messages([signal("08:00", 4.0)]))
    assert_rows(
        store.spark.table(store.raw_events.name).select("value"), [(1.0,), (4.0,)]
    )


def test_feeds_with_same_sequence_numbers_keep_all_dead_letters(store, tmp_path):
    for name in ("north", "north-0"):
        harness = StreamJobHarness(
            store,
            tmp_path / name,
            partial(feed.ingest_job, name=name),
            schemas.BROKER_FEED,
        )
        harness.deliver(*make_broker_messages([signal("08:00", None, event_id=name)]))
    assert_rows(
        store.dead_letters.read().select("event_id", "seq_no"),
        [("north", 1), ("north-0", 1)],
    )


def test_corrections_recompute_max_and_remove_empty_hourly_bucket(store, tmp_path):
    harness = StreamJobHarness(
        store, tmp_path, rollup.exact_rollup_job, schemas.BROKER_FEED
    )
    harness.deliver(
        *make_broker_messages(
            [
                signal("05:10", 99.0, event_id="a"),
                signal("05:20", 2.0),
                signal("06:10", event_id="b"),
            ]
        )
    )
    corrections = [
        signal("05:10", 3.0, event_id="a", ingested="22:00"),
        signal("05:30", event_id="b", ingested="22:00"),
    ]
    harness.deliver(*make_broker_messages(corrections, first_seq_no=10))
    assert_rows(
        store.hourly.rows(),
        [("M-1", "vibration", at("05:00"), 3, 2.0, 1.0, 3.0, at("05:30"))],
    )


@pytest.mark.parametrize("job", [feed.ingest_job, rollup.exact_rollup_job])
def test_json_stream_does_not_require_sequence_numbers(store, tmp_path, job):
    harness = StreamJobHarness(
        store,
        tmp_path,
        lambda store, lines_df: job(store, parse_lines(lines_df)),
        {"json_line": "string"},
    )
    for value, ingestion_time in [(2.0, "09:00"), (1.0, "08:30")]:
        harness.deliver(
            {
                "json_line": json.dumps(
                    serialize_timestamps(
                        signal("08:00", value, event_id="a", ingested=ingestion_time)
                    )
                )
            }
        )
    assert_rows(store.raw_events.read().select("value"), [(2.0,)])


def test_watermark_evicts_expired_windows_and_drops_late_signals(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, rollup.watermarked_rollup_job)
    harness.deliver(signal("02:10"), signal("04:10"), signal("06:00"))
    query = harness.deliver(signal("02:20"), signal("04:20"))
    expected = [(at("02:00"), 1), (at("04:00"), 2), (at("06:00"), 1)]
    assert_rows(store.hourly.read().select("hour_start", "sample_count"), expected)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


@pytest.mark.parametrize("snapshot", ["small_snapshot", "awkward_snapshot"])
def test_watermarked_rollup_counts_all_on_time_signals(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    bounds = run_sql(
        snapshot_dir,
        f"""SELECT machine_id, metric, date_trunc('hour', event_ts), count(*) FILTER (timely), count(*) FROM (
            SELECT *, event_ts > max(event_ts) OVER (ORDER BY ingestion_ts) - INTERVAL 2 HOUR AS timely
            FROM {sql.SIGNALS})
        WHERE metric IS NOT NULL GROUP BY ALL""",
    )
    counts = {
        row[:3]: row.sample_count
        for row in streams.stream_hourly_bounded_lateness(spark, snapshot_dir).collect()
    }
    assert all(
        on_time <= counts.pop(tuple(bucket), 0) <= total
        for *bucket, on_time, total in bounds
    )
    assert not counts


def test_landing_job_reads_each_file_once(store, tmp_path):
    for batch_id, lines in {
        1: [json.dumps(serialize_timestamps(signal("08:00")))] * 2 + ["{}"],
        2: ["cut off {", ""],
    }.items():
        batch_dir = tmp_path / "inbox" / f"batch_id={batch_id}"
        batch_dir.mkdir(parents=True)
        (batch_dir / "events.jsonl").write_text("\n".join(lines))
        catch_up_with_replays(feed.build_landing_job(store, str(batch_dir.parent)))
    idle_query = feed.build_landing_job(store, str(tmp_path / "inbox")).catch_up()
    assert sum(progress["numInputRows"] for progress in idle_query.recentProgress) == 0
    assert_rows(feed.build_landing_report(store), [(1, 2, 1, 1, 0), (2, 0, 0, 1, 1)])


def test_load_job_limits_batch_size_and_does_not_backfill_history(
    spark, store, tmp_path
):
    store.raw_events.append(
        make_events_df(
            spark,
            signal("01:00", sensor_id="old"),
            signal("02:00", 9.0, event_id="moved"),
        )
    )
    (tmp_path / "inbox").mkdir()
    for value in (3.0, 2.0, 4.0, None):
        line = json.dumps(
            serialize_timestamps(signal("08:00", value, event_id="moved"))
        )
        (tmp_path / "inbox" / f"{value}.jsonl").write_text(line)
    job = feed.build_load_job(
        store, stream_feed(spark, str(tmp_path / "inbox"), most_bytes=500)
    )
    job.catch_up()
    assert_rows(
        store.table(RUN_LOG).read().select("rows_read", "max_lag"), [(2, 0.0)] * 2
    )
    assert_rows(
        store.hourly.read().select("hour_start", "avg_value"), [(at("08:00"), 2.0)]
    )
    assert_rows(
        store.edges.read().select("source_node_id", "valid_from"),
        [("sensor:S-1", at("08:00"))],
    )
    assert store.dead_letters.read().count() == 1

    files_before = list_data_files(store.root)
    job.apply(make_events_df(spark, signal("08:00")), 1)
    assert list_data_files(store.root) == files_before


def test_late_event_backdates_edge_valid_from(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, feed.edge_job, schemas.BROKER_FEED)
    for rows in (
        [signal("08:00")],
        [signal("07:00"), signal("01:00", None)],
        [signal("09:00")],
    ):
        harness.deliver(*make_broker_messages(rows))
    assert_rows(store.edges.read().select("valid_from"), [(at("07:00"),)])


def test_rule_failure_counts_persist_across_restarts(store, tmp_path):
    harness = StreamJobHarness(
        store, tmp_path, feed.reject_monitor_job, schemas.BROKER_FEED
    )
    harness.deliver(
        *make_broker_messages(
            [signal("08:00", event_id=None), signal("08:00", batch_id=2)]
        )
    )
    harness.deliver(*make_broker_messages([signal("08:00")] * 3))
    failure_rates_df = (
        store.table(feed.RULE_FAILURES)
        .rows()
        .where("rule = 'Missing event_id'")
        .drop("rule")
    )
    assert_rows(failure_rates_df, [(1, 1, 4, 0.25), (2, 0, 1, 0.0)])


def test_late_reading_updates_top_machine_in_24_sliding_windows(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, machines.vibration_leaders_job)
    harness.deliver(signal("10:00", 2.0), signal("10:00", 3.0, machine_id="M-2"))
    harness.deliver(signal("08:59", 6.0))
    top_machines_df = (
        store.table(machines.TOP_VIBRATION_MACHINES).rows().where("rank = 1")
    )
    window_counts_df = top_machines_df.groupBy(
        "machine_id", "avg_vibration", "sample_count"
    ).count()
    assert_rows(
        window_counts_df, [("M-1", 6.0, 1, 2), ("M-1", 4.0, 2, 22), ("M-2", 3.0, 1, 2)]
    )


def test_late_signals_split_shorten_and_retract_inactivity_alerts(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, machines.quiet_alerts_job)
    steps = [
        ([signal("05:00"), signal("08:30", machine_id="M-2")], [("05:00", None)]),
        ([signal("08:00")], [("05:00", "08:00")]),
        ([signal("06:30")], [("05:00", "06:30"), ("06:30", "08:00")]),
        ([signal("05:30"), signal("07:45"), signal("04:30")], [("06:30", "07:45")]),
    ]
    for rows, gaps in steps:
        harness.deliver(*rows)
        expected = [
            ("M-1", at(gap_start), gap_end and at(gap_end))
            for gap_start, gap_end in gaps
        ]
        assert_rows(machines.quiet_alerts(store), expected)


def test_late_event_does_not_reopen_closed_order(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, orders.order_states_job)
    state_table = store.table(orders.ORDER_STATES)
    harness.deliver(
        make_work_order("08:00", "W-2"),
        make_work_order("08:00", "W-1"),
        make_work_order("08:00", "W-3"),
    )
    harness.deliver(make_work_order("2025-04-02 08:00", "W-3", "closed"))
    harness.deliver(make_work_order("09:00", "W-3", ingested="2025-04-03 08:00"))
    assert_rows(
        find_machines_with_current_urgent_orders(state_table.rows()),
        [("M-1", 2, ["W-1", "W-2"])],
    )


def test_readings_join_to_work_orders_regardless_of_arrival_order(store, tmp_path):
    harness = StreamJobHarness(store, tmp_path, orders.urgent_orders_job)
    harness.deliver(signal("00:30", 2.0), signal("00:30:01", 50.0))
    harness.deliver(
        make_work_order("00:30", "W-1"),
        make_work_order("00:30", None, machine_id="M-2"),
    )
    harness.deliver(
        signal("2025-03-29 23:30", 4.0), signal("2025-03-29 23:29:59", 50.0)
    )
    result_df = (
        store.table(orders.URGENT_ORDERS)
        .rows()
        .drop("event_id", "machine_id", "event_ts")
    )
    assert_rows(result_df, [("W-1", 2, 3.0, 4.0), (None, 0, None, None)])


@pytest.mark.parametrize(
    ("job", "result", "statement"),
    [
        (
            machines.quiet_alerts_job,
            machines.quiet_alerts,
            streams.STREAM_QUIET_ALERTS_SQL,
        ),
        (
            machines.vibration_leaders_job,
            lambda store: store.table(machines.TOP_VIBRATION_MACHINES).rows(),
            streams.STREAM_SLIDING_TOP_VIBRATION_SQL,
        ),
        (
            orders.urgent_orders_job,
            lambda store: store.table(orders.URGENT_ORDERS).rows(),
            streams.STREAM_ORDERS_WITH_RECENT_VIBRATION_SQL,
        ),
    ],
    ids=["alerts", "leaders", "orders"],
)
def test_streaming_unordered_table_in_place_matches_batch_result(
    spark, store, tmp_path, awkward_snapshot, job, result, statement
):
    shuffled_df = read_table(spark, awkward_snapshot, "raw_events").repartition(
        4, "event_id"
    )
    shuffled_df.write.parquet(table_path(str(tmp_path), "raw_events"))
    query = job(
        store, stream_table(spark, str(tmp_path), "raw_events", most_bytes=1)
    ).catch_up()
    assert len(query.recentProgress) == 4
    assert str(tmp_path) in query.lastProgress["sources"][0]["description"]
    assert_matches_sql(result(store), awkward_snapshot, statement)
