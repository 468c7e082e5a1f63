"""Streaming jobs that consume the unvalidated feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
)

from millwright import schemas
from millwright.checkpoint import cached
from millwright.operators.edges import derive_edges
from millwright.operators.feed_quality import compute_rule_failure_rates
from millwright.operators.hourly import ALLOWED_LATENESS
from millwright.operators.validation import get_valid_rows, get_rejected_rows, validate
from millwright.plans import etl
from millwright.plans.graph import merge_observed_edges
from millwright.plans.ingest import quarantine, upsert_events
from millwright.session import run_concurrently
from millwright.sources.jsonl import stream_feed
from millwright.sources.layouts import TableSpec
from millwright.sources.store import Store
from millwright.streaming.runner import StreamJob

_BATCH_COLUMNS = {"batch_id": "bigint"}
_EPOCH_COLUMNS = {"epoch": "bigint"}
VALID_LINES = TableSpec(
    "valid_lines",
    {**_BATCH_COLUMNS, **schemas.EVENT},
    partition="epoch",
    origin=_EPOCH_COLUMNS,
)
DEAD_LINES = TableSpec(
    "dead_lines",
    {**_BATCH_COLUMNS, **schemas.DEAD_LETTER, "malformed": "boolean"},
    partition="epoch",
    origin=_EPOCH_COLUMNS,
)
RULE_FAILURES = TableSpec(
    "rule_failures",
    {
        **_BATCH_COLUMNS,
        "rule": "string",
        "failed_rows": "bigint",
        "batch_rows": "bigint",
        "failure_rate": "double",
    },
    partition="batch_id",
)


def build_load_job(
    store: Store,
    feed: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    name: str = "load",
) -> StreamJob:
    """Build a job that updates all four tables and the run log.

    Feeds that share a store must run one at a time, each with a unique `name`.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        etl.run_increment(store, batch_df, f"{name}-{epoch_id}", lateness)

    return StreamJob(name, store, feed, process_batch)


def ingest_job(store: Store, feed: DataFrame, name: str = "ingest") -> StreamJob:
    """Build a job that upserts the latest version of each valid event and quarantines each invalid row once.

    Events are deduplicated against the event store, so duplicates can arrive arbitrarily far apart. Feeds that
    share a store must run one at a time, each with a unique `name`.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        load_id = f"{name}-{epoch_id}"
        with cached(validate(batch_df)) as validated_df:
            run_concurrently(
                store.spark,
                lambda: upsert_events(
                    store, get_valid_rows(validated_df), newest_wins=True
                ),
                lambda: quarantine(
                    store,
                    _exclude_quarantined(
                        store, get_rejected_rows(validated_df), name, load_id
                    ),
                    load_id,
                ),
            )

    return StreamJob(name, store, feed, process_batch)


def _exclude_quarantined(
    store: Store, rejected_df: DataFrame, name: str, load_id: str
) -> DataFrame:
    """Drop broker redeliveries: rows whose `seq_no` was already quarantined by another load of the same job."""
    if "seq_no" not in rejected_df.columns:
        return rejected_df
    could_match = col("seq_no") >= rejected_df.agg(F.min("seq_no")).scalar()
    is_same_job = regexp_extract("load_id", r"(?s)\A(.*)-\d+\z", 1) == name
    quarantined_df = store.dead_letters.read().where(
        could_match & is_same_job & (col("load_id") != load_id)
    )
    return (
        rejected_df.select("seq_no", *schemas.DEAD_LETTER)
        .distinct()
        .join(quarantined_df, "seq_no", "left_anti")
    )


def edge_job(store: Store, feed: DataFrame) -> StreamJob:
    """Build a job that inserts and backdates edges derived from valid rows.

    Each edge keeps its earliest observation, so the result is independent of arrival order.
    """
    valid_df = get_valid_rows(validate(feed))
    return StreamJob(
        "edges",
        store,
        valid_df,
        lambda batch_df, _: merge_observed_edges(store, derive_edges(batch_df)),
    )


def reject_monitor_job(store: Store, feed: DataFrame) -> StreamJob:
    """Build a job that maintains `RULE_FAILURES`: running failure counts per validation rule and feed batch."""
    table = store.table(RULE_FAILURES)
    rates_df = compute_rule_failure_rates(feed)
    return StreamJob(
        "rule-failures",
        store,
        rates_df,
        lambda updates_df, _: table.overwrite(updates_df),
        "update",
    )


def build_landing_job(store: Store, input_dir: str) -> StreamJob:
    """Build a job that routes each JSONL line in `input_dir` to `VALID_LINES` or `DEAD_LINES` exactly once.

    Spark tracks which files each epoch read, and each epoch writes its own partition of both tables, so a
    replayed epoch overwrites its previous output.
    """
    valid_table = store.table(VALID_LINES)
    dead_letter_table = store.table(DEAD_LINES)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(
            validate(batch_df).withColumn("epoch", lit(epoch_id))
        ) as validated_df:
            run_concurrently(
                store.spark,
                lambda: valid_table.overwrite(get_valid_rows(validated_df)),
                lambda: dead_letter_table.overwrite(get_rejected_rows(validated_df)),
            )

    return StreamJob(
        "landing", store, stream_feed(store.spark, input_dir), process_batch
    )


def build_landing_report(store: Store) -> DataFrame:
    """Summarize the output of `build_landing_job` per batch."""
    valid_df = store.table(VALID_LINES).read().select("batch_id", "event_id")
    dead_letters_df = store.table(DEAD_LINES).read().select("batch_id", "malformed")
    return (
        valid_df.unionByName(dead_letters_df, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            count("event_id").alias("valid_lines"),
            count_distinct("event_id").alias("valid_events"),
            count("malformed").alias("dead_lines"),
            count_if("malformed").alias("malformed_lines"),
        )
    )
