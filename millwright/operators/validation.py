"""Validation rules that a message must pass to be stored as an event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from millwright import schemas
from millwright.functions.time import parse_timestamp
from millwright.functions.values import prevent_inlining

# Maps each dead-letter message to its failure condition on a cleaned row. Messages appear in `reason` in this order.
RULES = {
    "Missing event_id": "event_id IS NULL",
    "Invalid or missing source": f"source IS NULL OR source NOT IN {schemas.SOURCES}",
    "Missing machine_id": "machine_id IS NULL",
    "Invalid or missing event_ts": "event_ts IS NULL",
    "Invalid or missing ingestion_ts": "ingestion_ts IS NULL",
    "Missing metric or value for machine_signal": "source <=> 'machine_signal' AND (metric IS NULL OR value IS NULL)",
}
MALFORMED_REASON = "Malformed record"
REASON_TERMINATOR = "; "


def clean(feed: DataFrame) -> DataFrame:
    """Parse timestamps and normalize empty strings, NaN and missing columns to null."""
    input_columns = feed.columns
    extra_columns = [
        f"`{name}`" for name in input_columns if name not in schemas.MESSAGE
    ]

    def build_clean_expr(name: str, data_type: str) -> str:
        cast_expr = (
            f"try_cast({name if name in input_columns else 'NULL'} AS {data_type})"
        )
        return f"CASE WHEN {cast_expr} <> '{'NaN' if data_type == 'double' else ''}' THEN {cast_expr} END AS {name}"

    messages = feed.selectExpr(
        *extra_columns,
        *(build_clean_expr(*column) for column in schemas.MESSAGE.items()),
    )
    return messages.withColumns(
        {
            name: prevent_inlining(parse_timestamp(name))
            for name in schemas.EVENT_TIMESTAMP_COLUMNS
        }
    )


def validate(feed: DataFrame) -> DataFrame:
    """Clean the feed and add a `reason` column listing every failed rule, or an empty string for valid rows."""
    rules = (
        {MALFORMED_REASON: "malformed", **RULES}
        if "malformed" in feed.columns
        else RULES
    )
    failure_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}{REASON_TERMINATOR}' END"
        for reason, condition in rules.items()
    )
    return clean(feed).withColumn("reason", expr(f"concat_ws('', {failure_exprs})"))


def is_valid() -> Column:
    """Return a predicate matching validated rows that passed every rule."""
    return expr("reason = ''")


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, including duplicates."""
    return validated.where(is_valid()).drop("reason", "malformed")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation with their reasons, including duplicates."""
    return validated.where(~is_valid())
