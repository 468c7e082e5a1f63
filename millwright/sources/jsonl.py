"""The JSON-lines feed: one event per line, read with an explicit schema so that each line is parsed independently."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    substring_index,
    when,
)

from millwright import schemas
from millwright.functions.values import prevent_inlining

STRETCH_BYTES = 2**30
# Gzip files are not splittable, so keep each one small.
LINES_PER_FILE = 50_000

_TEXT_FILES = {"lineSep": "\n", "recursiveFileLookup": "true"}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NOT_BLANK = r"(?U)\S"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read messages recursively from the optionally compressed JSON-lines files at `path`; see `parse_lines`.

    `batch_id` comes from an enclosing `batch_id=N` folder, and is null if there is none.
    """
    return _parse_messages(spark.read.options(**_TEXT_FILES).text(path))


def stream_feed(
    spark: SparkSession, path: str, most_bytes: int = STRETCH_BYTES
) -> DataFrame:
    """Stream the files under `path` like `read_feed`. Each micro-batch reads up to `most_bytes`, or one larger file."""
    return _parse_messages(
        spark.readStream.options(**_TEXT_FILES, maxBytesPerTrigger=most_bytes).text(
            path
        )
    )


def _parse_messages(text: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    marker = "/batch_id="
    batch_id = when(
        path.contains(marker),
        substring_index(substring_index(path, marker, -1), "/", 1),
    )
    return parse_lines(
        text.select(
            batch_id.try_cast("bigint").alias("batch_id"),
            col("value").alias("json_line"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `json_line` with the parsed event fields and a `malformed` flag, skipping blank lines.

    Every field is read as a string, so ids keep their leading zeros and a type mismatch affects only that field.
    A line that is not exactly one JSON object is flagged, and all its fields are null.
    """
    string_schema = (
        f"struct<{schemas.to_ddl(dict.fromkeys(schemas.MESSAGE, 'string'))}>"
    )
    other_columns = [f"`{name}`" for name in lines.columns if name != "json_line"]
    parsed = with_json_object(
        lines.where(col("json_line").rlike(_NOT_BLANK)), col("json_line"), string_schema
    )

    fields = [f"nullif(object.{name}, '') AS {name}" for name in schemas.MESSAGE]
    numeric_value = when(
        col("value").rlike(_DECIMAL_NUMBER), col("value").try_cast("double")
    )
    return parsed.selectExpr(
        *other_columns, *fields, "object IS NULL AS malformed"
    ).withColumn("value", numeric_value)


def with_json_object(rows: DataFrame, text: Column, object_type: str) -> DataFrame:
    """Add `object`: `text` parsed as a struct or map of strings, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value, so it would accept two concatenated records and drop the second.
    The text is therefore parsed as the first element of an array whose second element must be a random sentinel. The
    array's field name is also random, so the input cannot close it and inject another. The parser also skips some
    malformed strings, which can only be detected through the envelope's corrupt-record field.
    """
    sentinel = secrets.token_hex(8)
    array_field = f"items_{secrets.token_hex(8)}"
    wrapped_json = concat(
        lit(f'{{"{array_field}":['), text, lit(f',{{"event_id":"{sentinel}"}}]}}')
    )
    envelope = from_json(
        wrapped_json,
        f"{array_field} array<{object_type}>, corrupt string",
        _STRICT_JSON,
    )
    first, second = (get(f"envelope.{array_field}", index) for index in (0, 1))
    is_valid = isnull("envelope.corrupt") & (second["event_id"] == sentinel)
    parsed = rows.withColumn("envelope", prevent_inlining(envelope))
    return parsed.withColumn("object", prevent_inlining(when(is_valid, first))).drop(
        "envelope"
    )


def write_batch_files(lines: DataFrame, path: str) -> None:
    """Write captured lines in the original feed format: gzipped JSON-lines files partitioned by `batch_id`."""
    writer = lines.select("batch_id", "json_line").write.option(
        "maxRecordsPerFile", LINES_PER_FILE
    )
    writer.mode("append").partitionBy("batch_id").text(path, compression="gzip")
