"""DataFrame helpers shared by the operators."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, pmod, struct, xxhash64
from pyspark.sql.types import NumericType, StringType

from millwright.checkpoint import CheckpointedFrame

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def named(name: str) -> Column:
    """Return a column by its literal name, which may contain dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def nest_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct alongside `temp_columns` to avoid name collisions."""
    return rows.select(struct("*").alias("row"), *alias_columns(temp_columns))


def unnest_row(rows: DataFrame, **added: Column) -> DataFrame:
    """Restore the columns nested by `nest_row` and append the `added` columns, replacing any with the same name."""
    retained_names = [
        name for name in rows.schema["row"].dataType.names if name.lower() not in added
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *alias_columns(added),
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Hash the string and numeric columns for a pseudo-random order that is stable across runs and partitionings."""
    column_names = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    return xxhash64(lit(seed), *map(named, column_names))


def hash_128(*columns: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash as two longs, `high` and `low`. A 64-bit hash would collide among a trillion values."""
    return {"high": xxhash64(lit(0), *columns), "low": xxhash64(lit(1), *columns)}


def bounded_sample(rows: CheckpointedFrame, hash_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash in `hash_col`. Each task pre-filters its rows before the sort."""
    modulus = max(1, rows.rows // (2 * max_rows))
    return (
        rows.frame.where(pmod(hash_col, lit(modulus)) == 0)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array column that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB (Spark defaults to 64 MB) unless already set. Return `df` unchanged."""
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    return df
