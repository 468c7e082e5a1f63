"""Skew-resistant running aggregates over time series.

A plain window sends all rows for a key to one task. Here, hot keys are split into time slices instead: each slice is
pre-aggregated, the partial results are accumulated, and each slice is seeded with the aggregate of those before it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_set,
    desc_nulls_first,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.functions.time import DAY, floor_time
from millwright.operators.skew import find_hot_keys

# Approximate number of cut points sampled from the largest series. Slices with more than a few are split further.
_CUT_POINTS = 1024
_SMALL_CUT_POINT_COUNT = 8


class RunningAggregate(NamedTuple):
    """A running aggregate over the preceding rows of a series, or the following rows if `later` is set.

    `combine` must be an aggregate that can be applied to its own partial results: sum, min or max.
    """

    combine: Callable[[Column | str], Column]
    later: bool = False

    def over(
        self,
        column: str,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *,
        inclusive: bool
    ) -> Column:
        """Return the running aggregate partitioned by `keys`. Nulls in `order_cols` sort first in both directions."""
        direction = desc_nulls_first if self.later else asc_nulls_first
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_cols))
        start = Window.unboundedPreceding
        return self.combine(column).over(
            window.rangeBetween(start, 0)
            if inclusive
            else window.rowsBetween(start, -1)
        )


@dataclass(frozen=True)
class Timeline:
    """A partitioning scheme for time series. It affects only how work is distributed, never the result.

    Attributes:
        keys: Columns that identify a series.
        time: Timestamp column that orders a series.
        busy: Hot values of the first key, whose series are split into slices of `width`.
        tie: Tiebreaker column, for series that can have many rows with the same timestamp.
        cuts: The (time, tiebreaker) boundaries at which each oversized slice is split further.
    """

    keys: tuple[str, ...]
    time: str
    busy: tuple[str, ...]
    width: timedelta
    tie: str | None = None
    cuts: CheckpointedFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, tie: str | None = None
    ) -> "Timeline":
        """Build a timeline for `df` with sqrt(n) slices per day, where n is the row count of the largest series.

        This keeps both the slice size and the number of partial aggregates far below the series length. With `tie`,
        oversized slices caused by a burst or a stuck clock are also split.
        """
        hot_keys = find_hot_keys(df, keys[0])
        max_rows = max(hot_keys.values(), default=1)
        timeline = cls(
            tuple(keys), time_col, tuple(hot_keys), DAY / math.isqrt(max_rows), tie
        )
        return (
            timeline._with_cuts(df, max(max_rows // _CUT_POINTS, 1))
            if hot_keys and tie
            else timeline
        )

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, "_slice") if self.busy else self.keys

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add a `_slice` column that sorts chronologically and is null for series that are not split."""
        if not self.busy:
            return df.withColumn("_slice", lit(None).cast("timestamp_ntz"))
        time_sliced = df.withColumn(
            "_slice", when(self._is_busy(), floor_time(self.time, self.width))
        )
        if not self.cuts:
            return time_sliced
        subslice = when(
            isnotnull("_cuts"), _bisect_right("_cuts", struct(self.time, self.tie))
        )
        with_cuts = time_sliced.join(self.cuts.lookup(), list(self.slice_keys), "left")
        return with_cuts.select(
            *df.columns,
            when(self._is_busy(), struct("_slice", subslice)).alias("_slice")
        )

    def distinct_times(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys and timestamps. If no series is split, `accumulate` can reuse the same shuffle."""
        times = df.select(*self.keys, self.time)
        return (times if self.busy else times.repartition(*self.keys)).distinct()

    def accumulate(
        self,
        df: DataFrame,
        measures: Mapping[str, RunningAggregate],
        *,
        inclusive: bool = True
    ) -> DataFrame:
        """Replace each column in `measures` with its running aggregate. Both directions share one shuffle.

        Args:
            inclusive: Whether to include rows at the current row's timestamp. With `tie`, only those that it orders
                first are guaranteed to be included. If False, timestamps must be unique within each series.
        """
        sliced = self.sliced(df)
        order_cols = [self.time, self.tie] if self.cuts else [self.time]
        if self.busy:
            sliced = sliced.unionByName(
                self._carried_in(sliced, measures), allowMissingColumns=True
            )
        running_exprs = {
            name: agg.over(name, self.slice_keys, order_cols, inclusive=inclusive)
            for name, agg in measures.items()
        }
        return (
            sliced.withColumns(running_exprs)
            .where(col(self.time).isNotNull())
            .drop("_slice")
        )

    def _carried_in(
        self, sliced: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one seed row per hot-key slice, with no timestamp, aggregating the prior slices in window order."""
        partial_aggs = [agg.combine(name).alias(name) for name, agg in measures.items()]
        seed_exprs = {
            name: agg.over(name, self.keys, ["_slice"], inclusive=False)
            for name, agg in measures.items()
        }
        return (
            sliced.where(self._is_busy())
            .groupBy(*self.slice_keys)
            .agg(*partial_aggs)
            .withColumns(seed_exprs)
        )

    def _with_cuts(self, df: DataFrame, rows_per_cut: int) -> "Timeline":
        sampled = self.sliced(df).where(
            self._is_busy() & (xxhash64(self.time, self.tie) % rows_per_cut == 0)
        )
        cut_points = sort_array(collect_set(struct(self.time, self.tie))).alias("_cuts")
        cuts = checkpoint_with_metrics(
            sampled.groupBy(*self.slice_keys)
            .agg(cut_points)
            .where(size("_cuts") > _SMALL_CUT_POINT_COUNT)
        )
        return replace(self, cuts=cuts) if cuts.rows else self

    def _is_busy(self) -> Column:
        return col(self.keys[0]).isin(*self.busy)


def _bisect_right(cuts_col: str, position: Column) -> Column:
    """Count the sorted cut points at or before `position` using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(cuts_col, count + step - 1) <= position, count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(_CUT_POINTS.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def add_global_running_aggregates(
    df: DataFrame, time_col: str, measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute running aggregates over all rows as a single series, split into daily slices."""
    global_timeline = Timeline(("_series",), time_col, busy=("all",), width=DAY)
    return global_timeline.accumulate(
        df.withColumn("_series", lit("all")), measures
    ).drop("_series")
