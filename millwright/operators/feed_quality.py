"""Feed data quality reports: load dry runs, rule failure rates, duplicate conflicts and JSON field profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from millwright import schemas
from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import (
    prevent_inlining,
    get_matching_names,
    null_to_zero,
)
from millwright.operators.skew import skew_aware_semi_join
from millwright.operators.validation import RULES, is_valid, validate
from millwright.sources.jsonl import with_json_object

PAYLOAD_COLUMNS = sorted(set(schemas.MESSAGE) - {"event_id", "ingestion_ts"})

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a value's first character to its JSON type, after strings are prefixed with 's'. Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def summarise_load(
    feed: DataFrame, events: DataFrame, max_listed_rejects: int = 5
) -> DataFrame:
    """Dry-run loading the batches in order, counting the rows read, rejected, deduplicated, inserted and replaced.

    Returns one row per batch. `first_dead` holds the `seq_no` of the first `max_listed_rejects` rejected rows.
    """
    valid_id = when(is_valid(), col("event_id")).alias("event_id")
    validated = checkpoint_with_metrics(
        validate(feed).select("batch_id", "seq_no", valid_id)
    ).frame
    totals = validated.groupBy("batch_id").agg(
        count("*").alias("rows_read"),
        count("event_id").alias("valid_rows"),
        count_distinct("event_id").alias("valid_events"),
    )
    first_batches = (
        validated.dropna().groupBy("event_id").agg(F.min("batch_id").alias("batch_id"))
    )
    # Force a sort-merge join: Spark underestimates a single well-compressed column and would broadcast millions of IDs.
    new_events = first_batches.join(events.hint("merge"), "event_id", "left_anti")
    inserted = new_events.groupBy("batch_id").agg(count("*").alias("inserted"))
    first_rejects = (
        validated.where(isnull("event_id"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("batch_id").orderBy("seq_no"))
        )
        .where(col("rank") <= max_listed_rejects)
        .groupBy("batch_id")
        .agg(sort_array(collect_list("seq_no")).alias("first_dead"))
    )
    return (
        totals.join(inserted, "batch_id", "left")
        .join(first_rejects, "batch_id", "left")
        .select(
            "batch_id",
            "rows_read",
            (col("rows_read") - col("valid_rows")).alias("dead_rows"),
            (col("valid_rows") - col("valid_events")).alias("duplicate_rows"),
            "valid_events",
            null_to_zero("inserted").alias("inserted"),
            (col("valid_events") - null_to_zero("inserted")).alias("replaced"),
            coalesce("first_dead", array().cast("array<bigint>")).alias("first_dead"),
        )
    )


def compute_rule_failure_rates(feed: DataFrame) -> DataFrame:
    """Compute failure counts and rates per batch and validation rule. Supports streaming, with one state row per batch."""
    failure_counts = [
        struct(
            lit(rule).alias("rule"),
            count_if(expr(failure_condition)).alias("failed_rows"),
        )
        for rule, failure_condition in RULES.items()
    ]
    batches = (
        validate(feed)
        .groupBy("batch_id")
        .agg(array(*failure_counts).alias("rules"), count("*").alias("batch_rows"))
    )
    rates = batches.select("batch_id", inline("rules"), "batch_rows")
    return rates.withColumn("failure_rate", col("failed_rows") / col("batch_rows"))


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Report the record count, distinct payload count and conflicting columns for each duplicated event ID.

    Duplicate IDs are found from two columns first, so the full payload comparison can usually skip unique events.
    """
    rows = feed.where(col("event_id") != "")
    id_counts = rows.groupBy("event_id").agg(
        count("*").alias("copies"), count_distinct("batch_id").alias("batches")
    )
    duplicate_ids = checkpoint_with_metrics(id_counts.where(col("copies") > 1))
    payloads = (
        skew_aware_semi_join(rows, duplicate_ids, ["event_id"])
        .select("event_id", *PAYLOAD_COLUMNS)
        .distinct()
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicts = payloads.groupBy("event_id").agg(
        count("*").alias("versions"),
        get_matching_names(
            {name: has_conflict(name) for name in PAYLOAD_COLUMNS}
        ).alias("differing_columns"),
    )
    return duplicate_ids.lookup().join(conflicts, "event_id")


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Report the line count and the first and last batch for each top-level key and JSON type."""
    # Parsing to a string map makes "4.5" and 4.5 identical, so prefix every JSON string with 's' to distinguish them.
    prefixed = lines.select(
        "batch_id",
        prevent_inlining(
            regexp_replace("json_line", _JSON_STRING_PATTERN, '"s$1"')
        ).alias("text"),
    )
    objects = with_json_object(prefixed, col("text"), "map<string,string>")
    keys = objects.select(
        "batch_id", "object", explode(array_distinct(map_keys("object"))).alias("key")
    )

    first_char = substring(col("object")[col("key")], 1, 1)
    key_counts = keys.groupBy("key", first_char.alias("initial"), "batch_id").count()
    json_type = when(isnull("initial"), "null")
    for character, type_name in _JSON_TYPES.items():
        json_type = json_type.when(col("initial") == character, type_name)
    field = substr("key", lit(2)).alias("field")
    usage = key_counts.groupBy(
        field, json_type.otherwise("number").alias("json_type")
    ).agg(
        F.sum("count").alias("line_count"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return usage.withColumn("known", col("field").isin(*schemas.MESSAGE))
