"""Sorting rows into shards of equal size by a histogram sort, with built-in functions only.

Sampling, as a range partitioning does it, balances rows and only roughly. Here the exact bytes below thousands of
probe keys are counted, and the probes are refined where a boundary is still off, before any row moves (Kalé and
Krishnan, "A comparison based parallel sorting algorithm", ICPP 1993).
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.llm.frames import (
    constant_array,
    unnest_row,
    row_hash,
    nest_row,
    get_shuffle_partitions,
)

PROBES = 4096
# The parts of a shard only balance tasks. Below a half, neighbouring boundaries cannot pass each other.
_PART_TOLERANCE = 0.25
_LEAST_KEY = -(2**63)
_MEMBER_BITS = 20


class ShardBoundary(NamedTuple):
    """A boundary, with the exact bytes and rows whose keys are below it."""

    key: int
    bytes_below: int
    rows_below: int


class BoundaryTarget(NamedTuple):
    """The bytes that should lie below a boundary, and by how many it may miss them."""

    bytes_below: float
    slack: float


def make_shard_key(group: Column, member: Column) -> Column:
    """A key that scatters groups at random and keeps each together, but lets a boundary divide one by its members."""
    low_bits = 2**_MEMBER_BITS - 1
    return (
        xxhash64(group)
        .bitwiseAND(~low_bits)
        .bitwiseOR(xxhash64(member).bitwiseAND(low_bits))
    )


def shard_by_bytes(
    rows: DataFrame, shards: int, *, key: Column, size: Column, tolerance: float = 0.001
) -> DataFrame:
    """All rows, plus their `shard` and their `slot` in it, counted from 0 in the order of the bigint `key`.

    Each boundary is within `tolerance` times a shard's bytes of its ideal place. Rows with equal keys stay together,
    ordered by a hash of their texts and numbers, so that a repeated task gives them the same slots. Where they, or one
    very large row, make the tolerance impossible, the boundary is the nearest possible one, and shards may be empty.
    A null key sorts first and a null size counts as 0. No rows give no rows.

    Each shard is divided further, so that the one exchange has as many tasks as any shuffle of the session.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    order = coalesce(key.cast("long"), lit(_LEAST_KEY))
    weight = greatest(size.cast("long"), lit(0))
    keyed = nest_row(rows, key=order, size=weight, tie=row_hash(rows))
    sizes = checkpoint_with_metrics(
        keyed.select("key", "size"),
        least=F.min("key"),
        most=F.max("key"),
        total=F.sum("size"),
    )

    parts_per_shard = math.ceil(get_shuffle_partitions(rows) / shards)
    parts = shards * parts_per_shard
    part_bytes = (sizes.facts["total"] or 0) / parts
    slack = [min(tolerance * parts_per_shard, _PART_TOLERANCE)] + [_PART_TOLERANCE] * (
        parts_per_shard - 1
    )
    goals = [
        BoundaryTarget(part * part_bytes, slack[part % parts_per_shard] * part_bytes)
        for part in range(1, parts)
    ]
    splitters = find_shard_boundaries(sizes, goals) if sizes.rows else []

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        below - rows_below[part - part % parts_per_shard]
        for part, below in enumerate(rows_below)
    ]
    reachable = [
        splitter.key for splitter in splitters if splitter.key <= sizes.facts["most"]
    ]
    dealt = keyed.withColumn(
        "part", _bisect_right(reachable, col("key"))
    ).repartitionById(parts, "part")
    number = row_number().over(Window.partitionBy("part").orderBy("key", "tie"))
    slot = constant_array(first_slots, "bigint")[col("part")] + number - 1
    return unnest_row(
        dealt, shard=floor(col("part") / parts_per_shard).cast("int"), slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet folder for each shard, whose files hold its rows in slot order when sorted by name."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_shard_boundaries(
    sizes: CheckpointedFrame, goals: Sequence[BoundaryTarget]
) -> list[ShardBoundary]:
    """A boundary for each goal. Each pass counts finer stretches of the keys, only around the goals not yet met."""
    least, most, total = (sizes.facts[name] for name in ("least", "most", "total"))
    everything = (
        ShardBoundary(least, 0, 0),
        ShardBoundary(most + 1, total, sizes.rows),
    )
    stretches, found, shift = dict.fromkeys(goals, everything), {}, None
    while True:
        for goal, (start, end) in list(stretches.items()):
            found[goal] = min(
                start, end, key=lambda edge: abs(edge.bytes_below - goal.bytes_below)
            )
            if (
                abs(found[goal].bytes_below - goal.bytes_below) <= goal.slack
                or end.key - start.key == 1
            ):
                del stretches[goal]
        if not stretches:
            return sorted(found[goal] for goal in goals)

        distinct = set(stretches.values())
        probe_bits = (max(PROBES, 8 * len(stretches)) // len(distinct)).bit_length() - 1
        finer = max(
            0,
            max(end.key - 1 - start.key for start, end in distinct).bit_length()
            - probe_bits,
        )
        starts = {
            0 if shift is None else start.key >> shift: start for start, _ in distinct
        }
        histogram, shift = (
            _build_key_histogram(sizes.frame, starts, shift, finer),
            finer,
        )
        bytes_below = [start.bytes_below for start, _ in histogram]
        stretches = {
            goal: histogram[bisect_right(bytes_below, goal.bytes_below) - 1]
            for goal in stretches
        }


def _build_key_histogram(
    sizes: DataFrame, starts: Mapping[int, ShardBoundary], shift: int | None, finer: int
) -> list[tuple[ShardBoundary, ShardBoundary]]:
    """The edges of the occupied stretches `key >> finer`, within those stretches `key >> shift` that have `starts`."""
    outer = lit(0) if shift is None else shiftright("key", shift)
    chosen = sizes.withColumn("stretch", outer).where(
        f"stretch IN ({', '.join(map(str, starts))})"
    )
    counts = chosen.groupBy("stretch", shiftright("key", finer))
    counts = counts.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    reached, edges = dict(starts), []
    for stretch, _, least, most, size, count in sorted(counts.collect()):
        start = reached[stretch]._replace(key=least)
        reached[stretch] = ShardBoundary(
            most + 1, start.bytes_below + size, start.rows_below + count
        )
        edges.append((start, reached[stretch]))
    return edges


def _bisect_right(boundaries: Sequence[int], key: Column) -> Column:
    """How many of the sorted boundaries are at most `key`, by binary search."""
    table = constant_array(boundaries, "bigint")
    steps = constant_array(
        [2**power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advanced(passed: Column, step: Column) -> Column:
        return when(get(table, passed + step - 1) <= key, passed + step).otherwise(
            passed
        )

    return aggregate(steps, lit(0), advanced)
