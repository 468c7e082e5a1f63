"""Event deduplication."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from millwright import schemas
from millwright.operators.validation import get_valid_rows, get_rejected_rows, validate

_CONTENT_COLUMNS = [
    name for name in schemas.EVENT if name not in ("event_id", "ingestion_ts")
]


def validate_and_deduplicate(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid record for each event, and the rejected rows with their reasons.

    Validation runs first, so an invalid resend never replaces a valid original.
    """
    validated = validate(feed)
    return deduplicate_by_ingestion_time(get_valid_rows(validated)), get_rejected_rows(
        validated
    )


def deduplicate_by_ingestion_time(valid_rows: DataFrame) -> DataFrame:
    """Keep the most recently ingested record for each event ID.

    Ties are broken by the lowest `seq_no`. Rows read from files have no `seq_no`, so their ties are broken by the
    content columns in ascending order, nulls last.
    """
    return _keep_first_per_event(valid_rows, _latest_first_order(valid_rows))


def deduplicate_by_batch_order(valid_rows: DataFrame) -> DataFrame:
    """Keep each event ID's latest record from its highest batch, as loading the batches sequentially would."""
    return _keep_first_per_event(
        valid_rows, ["batch_id DESC", *_latest_first_order(valid_rows)]
    )


def tiebreak_key(get_field: Callable[[str], Column]) -> Column:
    """Build a struct sort key that breaks ties between rows read from files. The smallest key takes precedence."""
    return struct(
        *(
            part
            for name in _CONTENT_COLUMNS
            for part in (get_field(name).isNull(), get_field(name).alias(name))
        )
    )


def _latest_first_order(df: DataFrame) -> list[str]:
    content_order = [f"{name} NULLS LAST" for name in _CONTENT_COLUMNS]
    return [
        "ingestion_ts DESC",
        *(["seq_no"] if "seq_no" in df.columns else content_order),
    ]


def _keep_first_per_event(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Keep the first row per event ID. Spark applies the rank limit before the shuffle, so duplicates cause no skew."""
    rank = expr(
        f"row_number() OVER (PARTITION BY event_id ORDER BY {', '.join(order_by)})"
    )
    return df.withColumn("_copy", rank).where("_copy = 1").drop("_copy")
