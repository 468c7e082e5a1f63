"""Clustering of similar rows into connected components without materialising every matching pair.

Candidate rows are grouped into buckets. Each task compares the rows in a bucket and emits only a spanning forest of the
matches, so a cluster of n near-duplicates produces O(n) edges. Joins then merge the forests across all buckets.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.llm.batches import (
    offsets_to_segment_ids,
    iter_slices_by_size,
    expand_ranges,
)
from millwright.llm.frames import get_shuffle_partitions
from millwright.operators.traversal import label_components


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], min_slice_rows: int, max_slice_rows: int
) -> DataFrame:
    """Split skewed buckets so that each pair of rows in a bucket, identified by `node`, is compared in one `tile` only.

    Each bucket is hash-partitioned into slices. A tile contains either one slice, with `side` 0, or two slices to
    compare with each other, with sides -1 and 1. Within the given bounds, the slice size is chosen so that a tile
    covers one task's share of all comparisons.
    """
    bucket_sizes = df.groupBy(*bucket_cols).count().where(col("count") > min_slice_rows)
    bucket_sizes = checkpoint_with_metrics(
        bucket_sizes, largest=F.max("count"), pairs=F.sum(F.pow("count", 2) / 2)
    )
    slice_rows = min(
        max(
            math.sqrt((bucket_sizes.facts["pairs"] or 0) / get_shuffle_partitions(df)),
            min_slice_rows,
        ),
        max_slice_rows,
    )
    if (bucket_sizes.facts["largest"] or 0) <= slice_rows:
        return df.withColumns({"tile": lit(0).cast("long"), "side": lit(0)})

    skewed_buckets = checkpoint_with_metrics(
        bucket_sizes.frame.select(
            *bucket_cols, ceil(col("count") / slice_rows).alias("slices")
        ).where("slices > 1")
    )
    n_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("node"), n_slices)
    other_slice_id = col("other")
    replicated_df = df.join(skewed_buckets.lookup(), list(bucket_cols), "left")
    replicated_df = replicated_df.withColumn(
        "other", explode(sequence(lit(0), n_slices - 1))
    )
    tile_id = least(slice_id, other_slice_id) * n_slices + greatest(
        slice_id, other_slice_id
    )
    return replicated_df.select(
        *df.columns,
        tile_id.alias("tile"),
        signum(slice_id - other_slice_id).cast("int").alias("side"),
    )


def partition_by_tile(tiles_df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each tile's rows are contiguous within one partition, ordered by `side`."""
    return tiles_df.repartition(*bucket_cols, "tile").sortWithinPartitions(
        *bucket_cols, "tile", "side"
    )


def iter_tile_pairs(
    offsets: np.ndarray, sides: np.ndarray, max_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row indices to compare within sorted tiles, in chunks of about `max_pairs`."""
    row_indices = np.arange(len(sides))
    tile_ids = offsets_to_segment_ids(offsets)
    ends = offsets[1:][tile_ids]
    right_side_starts = (
        offsets[:-1] + np.add.reduceat(sides < 0, offsets[:-1], dtype=np.int64)
    )[tile_ids]
    starts = np.select(
        [sides == 0, sides < 0], [row_indices + 1, right_side_starts], ends
    )
    pair_counts = ends - starts
    for chunk in iter_slices_by_size(pair_counts, max_pairs):
        yield np.repeat(row_indices[chunk], pair_counts[chunk]), expand_ranges(
            starts[chunk], pair_counts[chunk]
        )


def merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into the union-find `roots` and return the minimum row index in each row's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `least_id` in each node's connected component, given a two-column edge list."""
    labels = label_components(edges_df)
    labelled_df = nodes_df.join(
        labels.lookup(col("node_id").alias("node"), "label"), "node"
    )
    component_ids = checkpoint_with_metrics(
        labelled_df.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    node_components_df = labels.frame.join(component_ids.lookup(), "label").select(
        col("node_id").alias("node"), "component_id"
    )
    return nodes_df.join(node_components_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "least_id")
    )
