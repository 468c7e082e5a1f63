"""Bloom filter joins that avoid shuffling non-matching rows when the join keys are too large to broadcast.

A Bloom filter of the keys is broadcast instead. It has no false negatives and a false positive rate of about 1%, and
an exact join resolves the candidate rows. The filter only affects how many rows are shuffled, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    shiftrightunsigned,
    when,
    xxhash64,
)

from millwright.checkpoint import CheckpointedFrame
from millwright.functions.values import is_true
from millwright.session import fits_broadcast

# The filter hits this size limit at about 22 million keys; beyond that, more false positives reach the exact join.
MOST_FILTER_BYTES = 32 * 2**20

_BYTES_PER_KEY = 1.5
_WORDS_PER_BLOCK = 16


def semi_join(rows: DataFrame, keys: CheckpointedFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key `on` occurs in `keys`."""
    if _needs_bloom_filter(rows, keys, on):
        rows = (
            _probe_bloom_filter(rows, keys, on).where("_may_match").drop("_may_match")
        )
    return rows.join(keys.lookup(*on), list(on), "left_semi")


def split_anti_join(
    rows: DataFrame, keys: CheckpointedFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with no match in `keys` as a pair of DataFrames: (unshuffled, shuffled)."""

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(keys.lookup(*on), list(on), "left_anti").select(*rows.columns)

    if _needs_bloom_filter(rows, keys, on):
        probed = _probe_bloom_filter(rows, keys, on)
        return probed.where("NOT _may_match").drop("_may_match"), anti_join(
            probed.where("_may_match")
        )
    return (
        (anti_join(rows), rows.limit(0))
        if keys.is_small(*on)
        else (rows.limit(0), anti_join(rows))
    )


def left_join(
    rows: DataFrame, right: CheckpointedFrame, on: Sequence[str]
) -> DataFrame:
    """Left join `rows` with `right`, avoiding a shuffle of rows that cannot match where possible."""
    if right.is_small() or not _can_use_bloom_filter(rows, right, on):
        return rows.join(right.lookup(), list(on), "left")
    probed = _probe_bloom_filter(rows, right, on)
    joined = probed.where("_may_match").join(right.frame, list(on), "left")
    return joined.unionByName(
        probed.where("NOT _may_match"), allowMissingColumns=True
    ).drop("_may_match")


def _needs_bloom_filter(
    rows: DataFrame, keys: CheckpointedFrame, on: Sequence[str]
) -> bool:
    return _can_use_bloom_filter(rows, keys, on) and not keys.is_small(*on)


def _can_use_bloom_filter(
    rows: DataFrame, keys: CheckpointedFrame, on: Sequence[str]
) -> bool:
    """Check that broadcasts are enabled and key types match, since equal values of different types hash differently."""
    return (
        fits_broadcast(rows.sparkSession, 0)
        and rows.select(*on).dtypes == keys.frame.select(*on).dtypes
    )


def _probe_bloom_filter(
    rows: DataFrame, keys: CheckpointedFrame, on: Sequence[str]
) -> DataFrame:
    """Add `_may_match` from a Bloom filter of `keys`. Each hash selects a block, a word in it, and four of its bits."""
    num_blocks = math.ceil(
        min(keys.rows * _BYTES_PER_KEY, MOST_FILTER_BYTES) / (8 * _WORDS_PER_BLOCK)
    )
    block = shiftrightunsigned("_hash", 28) % num_blocks
    word = shiftrightunsigned("_hash", 24) % _WORDS_PER_BLOCK
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in range(0, 24, 6)
        )
    )

    words = array(
        *(
            bit_or(when(word == index, mask).otherwise(0))
            for index in range(_WORDS_PER_BLOCK)
        )
    )
    hashes = keys.frame.select(xxhash64(*on).alias("_hash"))
    bloom = hashes.groupBy(block.alias("_block")).agg(words.alias("_words"))
    joined = rows.withColumn("_hash", xxhash64(*on)).join(
        broadcast(bloom), block == col("_block"), "left"
    )
    all_bits_set = get("_words", word.cast("int")).bitwiseAND(mask) == mask
    return joined.withColumn("_may_match", is_true(all_bits_set)).drop(
        "_hash", "_block", "_words"
    )
