"""Helpers for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from millwright.checkpoint import CheckpointedFrame
from millwright.sieve import semi_join

BUSY_ROWS = 100_000
MOST_BUSY_KEYS = 10_000


def find_hot_keys(rows: DataFrame, key: str) -> dict[str, int]:
    """Return the values of `key` that have too many rows for one task, with their row counts.

    Hot keys affect only partitioning, never query results. At most `MOST_BUSY_KEYS` are returned; any key excluded
    by that limit accounts for less than 0.01% of the rows.
    """
    counts = (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(col("count") > BUSY_ROWS)
    )
    return dict(counts.orderBy(desc("count")).limit(MOST_BUSY_KEYS).collect())


def skew_aware_semi_join(
    rows: DataFrame, filter_keys: CheckpointedFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to `filter_keys`. If the latter is too large to broadcast, AQE splits skewed partitions."""
    return semi_join(rows, filter_keys, on)


def aggregate_matching_keys(
    rows: DataFrame,
    filter_keys: CheckpointedFrame,
    on: Sequence[str],
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows whose join keys `on` occur in `filter_keys`, then aggregate by `on` and `by`."""
    return skew_aware_semi_join(rows, filter_keys, on).groupBy(*on, *by).agg(*measures)
