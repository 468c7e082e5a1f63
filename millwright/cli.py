"""The command line: load a store, maintain it, and ask it questions. A failed step ends with a non-zero status."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millwright.functions.time import HOUR, SECOND, utc_now
from millwright.operators import (
    context,
    machines,
    rollup_quality,
    table_quality,
    work_orders,
)
from millwright.operators.events import VIBRATION
from millwright.operators.hourly import ALLOWED_LATENESS
from millwright.plans import etl, rollup, run_log
from millwright.session import build_session
from millwright.sources.jsonl import STRETCH_BYTES, stream_feed
from millwright.sources.layouts import CORE_TABLES
from millwright.sources.snapshot import import_tables
from millwright.sources.store import Store
from millwright.streaming.feed import build_load_job

Options = argparse.Namespace
Command = Callable[[Store, Options], DataFrame]

MAX_DISPLAY_ROWS = 50
OUTPUT_HELP = f"write the whole result to this new Parquet folder instead of showing {MAX_DISPLAY_ROWS} rows"


def load(store: Store, options: Options) -> DataFrame:
    """Ingest JSON-lines files, refresh the hourly rollup and rebuild the plant graph."""
    return etl.build_table_report(
        store,
        rows_written=etl.run_files(
            store, options.feed, options.load_id, options.lateness
        ),
    )


def watch(store: Store, options: Options) -> DataFrame:
    """Load the JSON-lines files that appear in a folder, each exactly once."""
    feed = stream_feed(store.spark, options.feed, options.stretch_bytes)
    build_load_job(store, feed, options.lateness, options.name).start(
        options.every
    ).awaitTermination()
    return etl.build_table_report(store)


def import_snapshot(store: Store, options: Options) -> DataFrame:
    """Fill an empty store from a folder with one <table>.parquet for each of its four tables."""
    import_tables(store, options.snapshot, *CORE_TABLES)
    return etl.build_table_report(store)


def backfill(store: Store, options: Options) -> DataFrame:
    """Rebuild the hourly rollup from one full hour up to another."""
    rollup.backfill(store, store.raw_events.read(), options.start, options.end)
    return etl.build_table_report(store)


def expire(store: Store, options: Options) -> DataFrame:
    """Save old signals in the rollup and take them out of the event table."""
    return rollup.expire_signals(store, options.days).orderBy("event_date")


def runs(store: Store, _: Options) -> DataFrame:
    """List the finished loads, newest first, with their row counts and lag."""
    return store.table(run_log.RUN_LOG).read().orderBy("created_at", ascending=False)


def stalls(store: Store, options: Options) -> DataFrame:
    """List the times when a source loaded nothing for too long, by the real clock."""
    return table_quality.find_load_stalls(
        store.raw_events.read(), silence=options.silence
    ).orderBy("source", "last_load_at")


def audit(store: Store, _: Options) -> DataFrame:
    """Count violations of the tables' keys, required columns and source values."""
    keyed = (store.raw_events, store.hourly, store.edges)
    return table_quality.audit_tables(
        {table.layout.name: table.read() for table in keyed}
    )


def reconcile(store: Store, _: Options) -> DataFrame:
    """List the hourly buckets that differ from the stored signals."""
    return rollup_quality.reconcile_rollup(store.raw_events.read(), store.hourly.read())


def top_machines(store: Store, options: Options) -> DataFrame:
    """List the machines with the highest recent average of a metric."""
    events = store.raw_events.read()
    return machines.get_top_machines(
        events,
        now=options.now,
        metric=options.metric,
        hours=options.hours,
        count=options.top,
    )


def quiet_machines(store: Store, options: Options) -> DataFrame:
    """List the machines that have sent signals, but none in the last hour."""
    return machines.find_inactive_machines(store.raw_events.read(), now=options.now)


def troubled_machines(store: Store, _: Options) -> DataFrame:
    """List the machines with more than one open high-priority work order."""
    return work_orders.find_machines_with_urgent_orders(store.raw_events.read())


def machine_context(store: Store, options: Options) -> DataFrame:
    """Show one machine's lines, factories, sensors and open work orders."""
    return context.get_machine_context(
        store.edges.read(), store.raw_events.read(), options.machine_id
    )


def sql(store: Store, options: Options) -> DataFrame:
    """Run a query in which {raw_events} and the like stand for the tables, and :name for a bound value."""
    return store.sql(options.statement, dict(options.bind))


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each of the functions above."""
    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command, may_create=False)
        sub.add_argument("store", help="the store's folder")
        sub.add_argument("--output", help=OUTPUT_HELP)
        return sub

    loading = add(load)
    watching = add(watch)
    importing = add(import_snapshot)
    for sub in (loading, watching, importing):
        sub.set_defaults(may_create=True)
    for sub in (loading, watching):
        sub.add_argument("feed", help="where the JSON-lines files are")
        sub.add_argument(
            "--lateness",
            type=_make_duration_parser(HOUR),
            default=ALLOWED_LATENESS,
            metavar="HOURS",
        )
    loading.add_argument(
        "--load-id",
        help="names the load, so that repeating it does not double its dead letters",
    )
    watching.add_argument(
        "--every",
        type=_make_duration_parser(SECOND),
        metavar="SECONDS",
        help="keep looking for new files",
    )
    watching.add_argument(
        "--name", default="load", help="tells apart several feeds of one store"
    )
    watching.add_argument(
        "--stretch-bytes",
        type=int,
        default=STRETCH_BYTES,
        help="the most to load in one step",
    )
    importing.add_argument("snapshot")

    ranking = add(top_machines)
    quiet = add(quiet_machines)
    for sub in (ranking, quiet):
        sub.add_argument(
            "--now",
            type=_wall_clock,
            help="a time, or 'clock' for UTC; by default the latest signal's",
        )
    ranking.add_argument("--metric", default=VIBRATION)
    ranking.add_argument("--hours", type=float, default=24)
    ranking.add_argument("--top", type=int, default=5)
    add(troubled_machines)
    add(machine_context).add_argument("machine_id")
    querying = add(sql)
    querying.add_argument("statement")
    querying.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    for command in (audit, reconcile, runs):
        add(command)
    add(stalls).add_argument(
        "--silence",
        type=_make_duration_parser(HOUR),
        default=ALLOWED_LATENESS,
        metavar="HOURS",
    )
    add(expire).add_argument(
        "--days",
        type=int,
        default=rollup.RETENTION_DAYS,
        help="whole days of signals to keep",
    )
    repairing = add(backfill)
    repairing.add_argument("start", type=_wall_clock)
    repairing.add_argument("end", type=_wall_clock)
    return parser


def _make_duration_parser(unit: timedelta) -> Callable[[str], timedelta]:
    return lambda text: float(text) * unit


def _wall_clock(text: str) -> datetime:
    return (
        utc_now()
        if text == "clock"
        else datetime.fromisoformat(text).replace(tzinfo=None)
    )


def show_or_write(result: DataFrame, output: str | None) -> None:
    """Print the first rows of a result, or write all of them to a folder that does not exist yet."""
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show or write its result."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    spark = build_session()
    if not options.may_create and not Store.exists(spark, options.store):
        raise SystemExit(f"There is no store at {options.store}.")
    show_or_write(options.command(Store(spark, options.store), options), options.output)
