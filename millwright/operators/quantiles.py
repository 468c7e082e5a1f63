"""Exact quantiles of groups too large for one task. Spark's built-in exact aggregates hold a whole group in memory."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    median,
    struct,
    when,
)

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.operators import skew

# Maps a group's size to a 1-based position within the group.
Position = Callable[[Column], Column]

_BINS_PER_DOUBLING = 1024
_EXPONENT_LOWER_BOUND = -1100
_PARTS = 4096


def nearest_rank(percentile: int) -> Position:
    """Return a function that maps a group's size to the nearest-rank position, ceil(size * percentile / 100)."""
    return lambda size: call_function("div", size * percentile + 99, lit(100))


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return one row per group with the values at the named `positions` in ascending sort order.

    The first pass builds a histogram with logarithmic bins, each 0.07% wide, and finds the bin of every position.
    Further passes narrow each range to a single value: directly if one task can sort the range, otherwise by
    splitting it into equal-width sub-bins. Values must be finite and keys must not be null.
    """
    value = col(value_column)
    low = col("_low")
    high = col("_high")
    magnitude = floor((log2(F.abs(value)) - _EXPONENT_LOWER_BOUND) * _BINS_PER_DOUBLING)
    signed_bin = when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    binned = df.select(*keys, value_column, signed_bin.alias("_bin"))
    bin_aggs = [
        count("*").alias("_count"),
        F.min(value_column).alias("_low"),
        F.max(value_column).alias("_high"),
    ]

    bins = binned.groupBy(*keys, "_bin").agg(*bin_aggs)
    bins = bins.withColumn("_size", F.sum("_count").over(Window.partitionBy(*keys)))
    target_positions = [
        struct(lit(name).alias("_name"), position(col("_size")).alias("_position"))
        for name, position in positions.items()
    ]
    ranges = _find_ranges_for_positions(
        bins.select("*", inline(array(*target_positions))), keys
    )

    equal_width_bin = floor((value - low) / (high - low) * _PARTS)
    sub_bin = (
        when((col("_count") > skew.BUSY_ROWS) & (low < high), equal_width_bin)
        .otherwise(value)
        .alias("_part")
    )
    while ranges.facts["is_open"]:
        candidates = binned.join(ranges.lookup(), [*keys, "_bin"]).where(
            value.between(low, high)
        )
        ranges = _find_ranges_for_positions(
            candidates.groupBy(*keys, "_bin", "_name", "_position", sub_bin).agg(
                *bin_aggs
            ),
            keys,
        )
    statistic_columns = [
        F.min(when(col("_name") == name, low)).alias(name) for name in positions
    ]
    return ranges.frame.groupBy(*keys).agg(*statistic_columns)


def _find_ranges_for_positions(
    ranges: DataFrame, keys: Sequence[str]
) -> CheckpointedFrame:
    """Select the range containing each position and make the position relative to the start of that range."""
    preceding_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_name").orderBy("_low")
    ) - col("_count")
    with_relative_position = ranges.withColumn(
        "_position", col("_position") - preceding_count
    )
    return checkpoint_with_metrics(
        with_relative_position.where("_position BETWEEN 1 AND _count"),
        is_open=expr("bool_or(_low < _high)"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the exact `median` of each group, averaging the two middle values for an even count.

    Groups whose first key is a hot key use `compute_order_statistics`; the rest use Spark's built-in aggregate.
    If there are too many hot keys to list, all groups use `compute_order_statistics`.
    """
    hot_keys = skew.find_hot_keys(df, keys[0])
    is_hot_key = (
        col(keys[0]).isin(*hot_keys)
        if len(hot_keys) < skew.MOST_BUSY_KEYS
        else lit(True)
    )
    regular_medians = (
        df.where(~is_hot_key).groupBy(*keys).agg(median(value_column).alias("median"))
    )
    if not hot_keys:
        return regular_medians
    middle_positions = {
        "lower": nearest_rank(50),
        "upper": lambda size: nearest_rank(50)(size + 1),
    }
    hot_key_stats = compute_order_statistics(
        df.where(is_hot_key), keys, value_column, middle_positions
    )
    return regular_medians.unionByName(
        hot_key_stats.select(
            *keys, (col("lower") / 2 + col("upper") / 2).alias("median")
        )
    )
