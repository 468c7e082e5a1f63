"""End-to-end ETL: ingest a feed, refresh the hourly rollup and rebuild the plant graph. A failed step fails the run."""

import logging
import uuid
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from millwright import schemas
from millwright.checkpoint import cached, checkpoint_with_metrics
from millwright.operators import hourly
from millwright.operators.dedup import deduplicate_by_ingestion_time
from millwright.operators.edges import derive_edges
from millwright.operators.hourly import ALLOWED_LATENESS
from millwright.operators.table_quality import count_row_changes
from millwright.operators.validation import get_valid_rows, get_rejected_rows, validate
from millwright.plans import run_log
from millwright.plans.graph import merge_observed_edges, rebuild_edges
from millwright.plans.ingest import ingest, is_newer, is_newer_line, quarantine
from millwright.plans.rollup import load_with_rollup, refresh_buckets
from millwright.session import run_concurrently
from millwright.sources.jsonl import read_feed
from millwright.sources.layouts import DEAD_LETTERS, EDGES, HOURLY, RAW_EVENTS
from millwright.sources.store import Store
from millwright.sources.table import Table

log = logging.getLogger(__name__)

# Columns compared, per table, to decide whether the row for an existing key has changed.
_COMPARED = {
    RAW_EVENTS.name: tuple(schemas.EVENT),
    HOURLY.name: ("sample_count",),
    EDGES.name: ("valid_from",),
}


def run_files(
    store: Store,
    feed_path: str,
    load_id: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> dict[str, int]:
    """Call `run` on the JSON Lines files at `feed_path`."""
    return run(store, read_feed(store.spark, feed_path), load_id, lateness)


def run(
    store: Store,
    feed: DataFrame,
    load_id: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> dict[str, int]:
    """Load a feed into the four core tables, creating them if needed, and return the number of rows written to each.

    The run log is written last. A run with a `load_id` can be safely retried after a failure at any point.
    """
    load_id = load_id or uuid.uuid4().hex
    store.core_tables()
    report = ingest(store, feed, load_id)
    events = store.raw_events.read()

    def refresh_rollup() -> list:
        dirty_buckets = hourly.find_dirty_buckets(
            events, lateness, report.high_water_mark
        )
        return run_concurrently(
            store.spark,
            lambda: refresh_buckets(store, events, dirty_buckets),
            lambda: run_log.compute_lag_metrics(
                report.winners, dirty_buckets.facts["mark"], lateness
            ),
        )

    (buckets_written, lag_metrics), edges_written = run_concurrently(
        store.spark, refresh_rollup, lambda: rebuild_edges(store, events)
    )
    counts = {
        "rows_read": report.rows_read,
        "dead_rows": report.dead_letters,
        "events_written": report.events_written,
    }
    run_log.record_load(
        store,
        load_id,
        {
            **counts,
            "buckets_written": buckets_written,
            "edges_written": edges_written,
            **lag_metrics,
        },
    )
    return {
        RAW_EVENTS.name: report.events_written,
        DEAD_LETTERS.name: report.dead_letters,
        HOURLY.name: buckets_written,
        EDGES.name: edges_written,
    }


def run_increment(
    store: Store, feed: DataFrame, load_id: str, lateness: timedelta = ALLOWED_LATENESS
) -> None:
    """Incrementally load one batch into the four core tables. Batch order and boundaries do not affect the result.

    The latest version of each event is kept. Only affected buckets are recomputed, however late the batch is, and
    edges are derived from the batch alone. `lateness` only determines what the run log reports as late. Loads already
    in the run log are skipped.
    """
    if run_log.get_finished_load_ids(store, [load_id]):
        return
    store.core_tables()
    update_condition = is_newer() if "seq_no" in feed.columns else is_newer_line()
    with cached(validate(feed)) as validated:
        valid_rows = get_valid_rows(validated)
        deduped = checkpoint_with_metrics(deduplicate_by_ingestion_time(valid_rows))
        buckets_written, edges_written, dead_letter_count, rows_read = run_concurrently(
            store.spark,
            lambda: load_with_rollup(
                store, deduped.frame, update_condition, sightings=valid_rows
            ).count(),
            lambda: merge_observed_edges(store, derive_edges(valid_rows)),
            lambda: quarantine(store, get_rejected_rows(validated), load_id),
            validated.count,
        )
    high_water_mark = hourly.high_water_mark(
        store.raw_events.read(), hourly.high_water_mark(deduped.frame)
    )
    counts = {
        "rows_read": rows_read,
        "dead_rows": dead_letter_count,
        "events_written": deduped.rows,
    }
    lag_metrics = run_log.compute_lag_metrics(deduped.frame, high_water_mark, lateness)
    run_log.record_load(
        store,
        load_id,
        {
            **counts,
            "buckets_written": buckets_written,
            "edges_written": edges_written,
            **lag_metrics,
        },
    )


def run_pending(
    store: Store, loads: Mapping[str, DataFrame], lateness: timedelta = ALLOWED_LATENESS
) -> list[str]:
    """Run the loads not marked as finished in the run log, in order, and return their ids."""
    finished_ids = run_log.get_finished_load_ids(store, loads)
    pending_ids = [load_id for load_id in loads if load_id not in finished_ids]
    for load_id in pending_ids:
        log.info("Loading %s.", load_id)
        run(store, loads[load_id], load_id, lateness)
    return pending_ids


def build_table_report(store: Store, **metrics: Mapping[str, int]) -> DataFrame:
    """Return one row per core table with its `table_name`, its value for each of `metrics`, and `rows_after`."""

    def build_row(table: Table) -> DataFrame:
        name = table.layout.name
        metric_cols = [
            lit(by_table[name]).cast("bigint").alias(metric)
            for metric, by_table in metrics.items()
        ]
        return table.read().agg(
            lit(name).alias("table_name"), *metric_cols, count("*").alias("rows_after")
        )

    return reduce(DataFrame.unionByName, map(build_row, store.core_tables()))


def build_change_report(store: Store, earlier: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per core table with the result of `count_row_changes` against its snapshot in `earlier`."""

    def build_row(table: Table) -> DataFrame:
        name, spec = table.layout.name, table.layout
        changes = count_row_changes(
            earlier[name],
            table.read(),
            spec.key or list(spec.columns),
            _COMPARED.get(name, ()),
        )
        return changes.select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(build_row, store.core_tables()))


def get_row_counts(store: Store) -> dict[str, int]:
    """Return the current row count of each core table."""
    return dict(build_table_report(store).collect())
