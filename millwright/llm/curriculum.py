"""Curriculum-based data mixing with source weights that vary over training.

Integrating a source's weight schedule gives its cumulative demand: the amount consumed by each point in training. Its
documents are concatenated in random order, repeated for each epoch, and each is scheduled when the demand reaches its
midpoint. The total demand of all sources at that point is the document's position in the training order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    shiftright,
    sqrt,
    transform,
    try_divide,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.llm.frames import (
    constant_array,
    unnest_row,
    row_hash,
    nest_row,
    get_shuffle_partitions,
)
from millwright.llm.words import word_count

# Weights at evenly spaced points from the start to the end of training, linearly interpolated in between.
Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule]
ScheduleRule = Callable[[list[str | None]], Schedules]

MOST_SOURCES = 100_000
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much of each source is sampled, and when in training.

    Attributes:
        schedules: Per-source weights, or a callable that builds them from the sources (code point order, null last).
        volume: Total budget as a multiple of the corpus size, split among sources by the integrals of their schedules.
        max_epochs: Maximum number of passes over a source, and so the maximum number of uses of a document.
        seed: Random seed for the document order within each source.
    """

    schedules: Schedules | ScheduleRule
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def round_robin_schedules(*schedules: Schedule) -> ScheduleRule:
    """Return a rule that assigns the schedules to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(schedules)))


def allocate_by_weight(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return shares


def plan_mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return all rows with their `size`, their source's `source_size` and `target`, and their training `positions`.

    Documents are never split, so a source misses its target by at most half a document. A null `source` is treated as
    a regular source. Sources without a schedule are not sampled, nor are rows with a null or zero size, such as those
    with null or empty text. Duplicate rows count as separate documents, and `doc_id` may be null. Ordering is based on
    a row hash, so it is deterministic regardless of partitioning. Empty input produces empty output.

    Args:
        size: Document size expression, such as a token count. Defaults to the word count of `text`.

    Raises:
        ValueError: If a weight is negative or there are more than `MOST_SOURCES` sources.
    """
    added_cols = ("size", "source_size", "target", "positions")
    return unnest_row(
        _build_mix_plan(docs, curriculum, size),
        **{name: col(name) for name in added_cols},
    )


def mix_sources(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return each row unchanged, once per `plan_mix` position, range-sorted by position and then by row hash."""
    samples_df = _build_mix_plan(docs, curriculum, size).select(
        "row", "draw", explode("positions").alias("position")
    )
    return unnest_row(samples_df.orderBy("position", "draw"))


def _build_mix_plan(
    docs: DataFrame, curriculum: Curriculum, size: Column | None
) -> DataFrame:
    doc_size = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    # The prefix reserves the empty string for a null source, so the join and the window can share one shuffle.
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    slice_bits = (_SLICES_PER_TASK * get_shuffle_partitions(docs) - 1).bit_length()
    keyed_df = nest_row(
        docs, source=source_key, size=doc_size, draw=row_hash(docs, curriculum.seed)
    )
    keyed_df = keyed_df.withColumn("slice", shiftright("draw", 64 - slice_bits))

    # Compute prefix sums per hash slice so that no single task has to process all of a large source.
    slices = keyed_df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    slices = checkpoint_with_metrics(
        slices.withColumn("before", _preceding_size_sum(["source"], "slice"))
    )
    source_sizes = (
        slices.frame.groupBy("source").sum("size").limit(MOST_SOURCES + 1).collect()
    )
    if len(source_sizes) > MOST_SOURCES:
        raise ValueError(
            f"A curriculum takes at most {MOST_SOURCES} sources; group them first."
        )
    demand_table, total_rates = _compute_source_demand(dict(source_sizes), curriculum)

    plan_df = keyed_df.join(
        slices.lookup("source", "slice", "before"), ["source", "slice"]
    )
    plan_df = plan_df.withColumn(
        "middle",
        col("before")
        + _preceding_size_sum(["source", "slice"], "draw")
        + col("size") / 2,
    )
    plan_df = plan_df.join(
        broadcast(docs.sparkSession.createDataFrame(demand_table)), "source"
    )
    midpoints = array(
        *(
            col("middle") + epoch * col("source_size")
            for epoch in range(curriculum.max_epochs)
        )
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return plan_df.withColumn(
        "positions",
        transform(sampled_midpoints, lambda midpoint: _position(midpoint, total_rates)),
    )


def _preceding_size_sum(partition_cols: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - col("size")


def _compute_source_demand(
    source_sizes: Mapping[str, int], curriculum: Curriculum
) -> tuple[pa.Table, np.ndarray]:
    """Return each source's target, `rates` and cumulative `demand` on a shared time grid, plus the summed rates."""
    keys = sorted(source_sizes, key=lambda key: (not key, key))
    sources = [key[1:] if key else None for key in keys]
    schedules_by_source = (
        curriculum.schedules(sources)
        if callable(curriculum.schedules)
        else curriculum.schedules
    )
    schedules = [schedules_by_source.get(source, [0]) for source in sources]
    time_grid = np.linspace(
        0, 1, 1 + math.lcm(*(max(len(schedule) - 1, 1) for schedule in schedules))
    )
    weights = np.array(
        [
            np.interp(time_grid, np.linspace(0, 1, len(schedule)), schedule)
            for schedule in schedules
        ]
    )
    weights = weights.reshape(len(keys), len(time_grid))
    if not (weights >= 0).all():
        raise ValueError("Weights cannot be negative.")

    sizes = np.array([source_sizes[key] for key in keys], np.int64)
    integrals = _cumulative_trapezoid(weights)[:, -1]
    targets = allocate_by_weight(
        curriculum.volume * sizes.sum(), integrals, curriculum.max_epochs * sizes
    )
    rates = weights * (targets / np.where(integrals > 0, integrals, 1))[:, None]
    curves = {"rates": rates, "demand": _cumulative_trapezoid(rates)}
    columns = {
        "source": pa.array(keys, pa.string()),
        "source_size": sizes,
        "target": targets,
    }
    columns |= {
        name: pa.array(list(curve), pa.list_(pa.float64()))
        for name, curve in curves.items()
    }
    return pa.table(columns), rates.sum(axis=0)


def _cumulative_trapezoid(rates: np.ndarray) -> np.ndarray:
    """Cumulatively integrate `rates` using the trapezoidal rule with unit spacing."""
    return np.cumsum(rates, axis=-1) - (rates + rates[..., :1]) / 2


def _position(source_offset: Column, total_rates: np.ndarray) -> Column:
    """Return the total demand of all sources at the point where this row's source demand reaches `source_offset`."""
    interior_demand = F.slice("demand", 2, len(total_rates) - 2)
    step = F.size(F.filter(interior_demand, lambda demand: demand <= source_offset))
    remaining = source_offset - col("demand")[step]
    rate = col("rates")[step]
    next_rate = col("rates")[step + 1]
    # Solve remaining = rate * x + (next_rate - rate) * x² / 2 for x, in a form that also holds for equal rates.
    rate_at_offset = sqrt(
        greatest(rate * rate + 2 * (next_rate - rate) * remaining, lit(0.0))
    )
    elapsed = coalesce(try_divide(2 * remaining, rate + rate_at_offset), lit(0.0))

    rates = constant_array(total_rates, "double")
    demand = constant_array(_cumulative_trapezoid(total_rates), "double")
    return demand[step] + elapsed * (
        rates[step] + (rates[step + 1] - rates[step]) * elapsed / 2
    )
