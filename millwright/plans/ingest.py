"""Feed ingestion: valid events go to the event store and rejected rows to the dead-letter table."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millwright import schemas
from millwright.checkpoint import cached, checkpoint_with_metrics
from millwright.operators.dedup import deduplicate_by_ingestion_time, tiebreak_key
from millwright.operators.events import is_signal
from millwright.operators.validation import get_valid_rows, get_rejected_rows, validate
from millwright.session import run_concurrently
from millwright.sources.keyed import stored
from millwright.sources.store import Store

log = logging.getLogger(__name__)

DEAD_LETTER_SAMPLE_SIZE = 5
BATCH_LOAD_PREFIX = "batch-"


@dataclass(frozen=True)
class IngestReport:
    """A load's row counts, sample dead letters, latest signal ingestion time and deduplicated events."""

    rows_read: int
    events_written: int
    dead_letters: int
    first_dead_letters: list[Row]
    high_water_mark: datetime | None
    winners: DataFrame


def ingest(
    store: Store,
    feed: DataFrame,
    load_id: str | None = None,
    *,
    newest_wins: bool = False,
) -> IngestReport:
    """Validate a feed, deduplicate and upsert the valid events, and quarantine the rejected rows.

    Args:
        load_id: Identifies the load and makes retries idempotent; see `quarantine`.
        newest_wins: See `upsert_events`.
    """
    with cached(validate(feed)) as validated:
        rejected_rows = get_rejected_rows(validated)
        last_signal_ts = F.max(when(is_signal(), col("ingestion_ts")))
        deduped = checkpoint_with_metrics(
            deduplicate_by_ingestion_time(get_valid_rows(validated)),
            mark=last_signal_ts,
        )
        events_written, dead_letter_count, dead_letter_sample, rows_read = (
            run_concurrently(
                store.spark,
                lambda: store.raw_events.upsert(
                    deduped.frame, when=is_newer() if newest_wins else None
                ),
                lambda: quarantine(store, rejected_rows, load_id),
                lambda: rejected_rows.select(*schemas.DEAD_LETTER).take(
                    DEAD_LETTER_SAMPLE_SIZE
                ),
                validated.count,
            )
        )
    log.info(
        "Wrote %d valid events and %d dead letters.", events_written, dead_letter_count
    )
    for dead_letter in dead_letter_sample:
        log.info("Dead letter: event %r of machine %r: %s", *dead_letter)
    return IngestReport(
        rows_read,
        events_written,
        dead_letter_count,
        dead_letter_sample,
        deduped.facts["mark"],
        deduped.frame,
    )


def upsert_events(
    store: Store, valid_rows: DataFrame, *, newest_wins: bool = False
) -> int:
    """Upsert the latest version of each valid event and return the number written.

    The default is last-write-wins. With `newest_wins`, an incoming row replaces the stored row only if `is_newer`
    holds, which makes loads idempotent and order-independent.
    """
    return store.raw_events.upsert(
        deduplicate_by_ingestion_time(valid_rows),
        when=is_newer() if newest_wins else None,
    )


def upsert_backlog(store: Store, feed: DataFrame, *, newest_wins: bool = False) -> int:
    """Upsert the valid rows of each pending batch in order and return the number of events written."""
    pending_batches = split_batches(feed).values()
    return sum(
        upsert_events(store, get_valid_rows(validate(batch)), newest_wins=newest_wins)
        for batch in pending_batches
    )


def is_newer() -> Column:
    """Return a predicate for incoming rows ingested later than the stored row, breaking ties by lowest `seq_no`.

    On a tie, a stored row with a null `seq_no` is kept.
    """
    is_tied = col("ingestion_ts") == stored("ingestion_ts")
    return (col("ingestion_ts") > stored("ingestion_ts")) | (
        is_tied & (col("seq_no") < stored("seq_no"))
    )


def is_newer_line() -> Column:
    """Like `is_newer`, for file records with no `seq_no`. Ties go to the lowest `tiebreak_key`, as within a load."""
    is_tied = col("ingestion_ts") == stored("ingestion_ts")
    return (col("ingestion_ts") > stored("ingestion_ts")) | (
        is_tied & (tiebreak_key(col) < tiebreak_key(stored))
    )


def quarantine(
    store: Store, rejected_rows: DataFrame, load_id: str | None = None
) -> int:
    """Write rejected rows to the dead-letter table and return their count. No file is written if there are none.

    Each load has its own partition, so earlier rows are never rewritten, and retrying with the same `load_id`
    overwrites that load's dead letters instead of duplicating them.
    """
    return store.dead_letters.overwrite(
        rejected_rows.withColumn("load_id", lit(load_id or uuid.uuid4().hex))
    )


def split_batches(feed: DataFrame) -> dict[str, DataFrame]:
    """Split the feed into batches keyed by load id, in ascending `batch_id` order."""
    return {
        f"{BATCH_LOAD_PREFIX}{batch_id}": feed.where(col("batch_id") == batch_id)
        for batch_id in list_batch_ids(feed)
    }


def list_batch_ids(feed: DataFrame) -> list[int]:
    """Return the feed's distinct batch ids in ascending order."""
    return sorted(row.batch_id for row in feed.select("batch_id").distinct().collect())
