"""Exact top-k inner product search using columnar branch and bound.

Vectors are split into blocks of dimensions. Scores are accumulated one block at a time, and a candidate is pruned as
soon as the upper bound from its remaining dimensions rules it out of the top k (de Vries, Mamoulis, Nes and
Kersten, "Efficient k-NN search on vertically decomposed data", SIGMOD 2002).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.llm.vectors import is_finite_vector, vectors_to_matrix

# Number of vector components held per task, for candidates and queries respectively.
SHARD_VALUES = 2**22
QUERY_BLOCK_VALUES = 2**20
# Small tables are split further to use every core, but pruning is ineffective in shards with fewer rows than this.
LEAST_SHARD_ROWS = 4096
DIMENSION_BLOCKS = 8

_QUERIES_PER_STEP = 64
_CANDIDATES_PER_STEP = 1024
# Above this fraction of active pairs, dense block multiplication is faster than gathering the active pairs.
_COMPACT_BELOW = 1 / 16
_ROUNDING_MARGIN = 1e-6


class Vertical(NamedTuple):
    """Vectors stored as one matrix per dimension block. `remains` holds their residual norms after each block."""

    ids: np.ndarray
    blocks: list[np.ndarray]
    remains: np.ndarray

    def rows(self, start: int, stop: int) -> "Vertical":
        """Return a zero-copy view of the vectors in the range [`start`, `stop`)."""
        return Vertical(
            self.ids[start:stop],
            [block[start:stop] for block in self.blocks],
            self.remains[:, start:stop],
        )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, *, skip_own_id: bool = True
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller `vec_id`. Scores are
    doubles, so they are exact up to 2**53 for integer vectors. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Shorter vectors are zero-padded. Duplicate candidates are ranked separately,
    while queries are deduplicated by id, keeping the minimum vector. If either input is empty, so is the result.

    Nothing is broadcast: query blocks are cogrouped with candidate shards, and only each group's top `k` is merged.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    max_dimensions = F.max(size("embedding"))
    valid_queries = checkpoint_with_metrics(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding")),
        width=max_dimensions,
    )
    valid_candidates = checkpoint_with_metrics(
        _filter_valid_vectors(candidates), width=max_dimensions
    )
    dimensions = max(
        valid_queries.facts["width"] or 1, valid_candidates.facts["width"] or 1
    )
    num_blocks = max(
        1, math.ceil(valid_queries.rows * max(dimensions, k) / QUERY_BLOCK_VALUES)
    )
    min_shards = min(
        queries.sparkSession.sparkContext.defaultParallelism // num_blocks,
        valid_candidates.rows // LEAST_SHARD_ROWS,
    )
    num_shards = max(
        1, math.ceil(valid_candidates.rows * dimensions / SHARD_VALUES), min_shards
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), dimensions, k, skip_own_id)

    grouped_queries = _assign_and_replicate_groups(
        valid_queries.frame, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped_candidates = _assign_and_replicate_groups(
        valid_candidates.frame, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    local_top_k = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def to_vertical_layout(
    ids: np.ndarray, vectors: np.ndarray, dimension_order: np.ndarray
) -> Vertical:
    """Split vectors into dimension blocks following `dimension_order`, and compute their residual norms."""
    blocks = [
        np.ascontiguousarray(vectors[:, block_dims])
        for block_dims in np.array_split(dimension_order, DIMENSION_BLOCKS)
    ]
    squared_norms = [np.einsum("ij,ij->i", block, block) for block in blocks] + [
        np.zeros(len(ids))
    ]
    suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
    return Vertical(ids, blocks, suffix_norms[1:] + _ROUNDING_MARGIN * suffix_norms[0])


def prune_candidates(
    queries: Vertical, candidates: Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune pairs whose score upper bound falls below the query's threshold.

    Returns the query indices, candidate indices and full scores of the remaining pairs.
    """
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remains, candidates.remains
    )
    scores = np.zeros((len(queries.ids), len(candidates.ids)))
    for (
        query_block,
        candidate_block,
        query_residuals,
        candidate_residuals,
    ) in block_iter:
        scores += query_block @ candidate_block.T
        is_active = (
            scores + np.outer(query_residuals, candidate_residuals)
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_active) <= _COMPACT_BELOW * is_active.size:
            break

    query_idx, candidate_idx = np.nonzero(is_active)
    scores = scores[query_idx, candidate_idx]
    for (
        query_block,
        candidate_block,
        query_residuals,
        candidate_residuals,
    ) in block_iter:
        scores += np.einsum(
            "ij,ij->i", query_block[query_idx], candidate_block[candidate_idx]
        )
        is_active = (
            scores + query_residuals[query_idx] * candidate_residuals[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(col("vec_id").cast("long"), "embedding")
    return vectors.where(isnotnull("vec_id") & is_finite_vector("embedding"))


def _assign_and_replicate_groups(
    rows: DataFrame,
    group_col: str,
    num_groups: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each checkpointed row to a group, and replicate it for every group on the other side of the cogroup.

    Rows are hashed by their position in the checkpoint, which is stable across task retries and avoids skew from
    duplicate ids.
    """
    group_id = pmod(xxhash64(monotonically_increasing_id()), lit(num_groups)).cast(
        "int"
    )
    return rows.withColumn(group_col, group_id).withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, dimensions: int, k: int, skip_own_id: bool
) -> pa.Table:
    query_matrix, candidate_matrix = (
        vectors_to_matrix(table["embedding"], dimensions) for table in (block, shard)
    )
    dims_by_energy = np.argsort(
        -np.einsum("ij,ij->j", query_matrix, query_matrix)
        * np.einsum("ij,ij->j", candidate_matrix, candidate_matrix)
    )
    queries = to_vertical_layout(
        block["vec_id"].to_numpy(), query_matrix, dims_by_energy
    )
    candidates = to_vertical_layout(
        shard["vec_id"].to_numpy(), candidate_matrix, dims_by_energy
    )

    shape = (len(query_matrix), min(k, len(candidate_matrix)))
    scores = np.full(shape, -np.inf)
    ids = np.zeros(shape, np.int64)
    for start in range(0, len(query_matrix), _QUERIES_PER_STEP):
        stop = start + _QUERIES_PER_STEP
        _update_top_k(
            queries.rows(start, stop),
            candidates,
            scores[start:stop],
            ids[start:stop],
            skip_own_id,
        )
    query_idx, rank_idx = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": ids[query_idx, rank_idx],
            "score": scores[query_idx, rank_idx],
        }
    )


def _update_top_k(
    queries: Vertical,
    candidates: Vertical,
    top_scores: np.ndarray,
    ids: np.ndarray,
    skip_own_id: bool,
) -> None:
    """Update `top_scores` and `ids` in place with each query's top k candidates.

    Candidates are sorted by id, so a later one must strictly exceed the current k-th score. Batches start small to
    raise that pruning threshold early.
    """
    (num_queries, k), start = top_scores.shape, 0
    while start < len(candidates.ids):
        stop = start + min(start + 2 * k, _CANDIDATES_PER_STEP)
        batch, start = candidates.rows(start, stop), stop
        query_idx, candidate_idx, scores = prune_candidates(
            queries, batch, top_scores[:, -1]
        )
        is_eligible = (scores > top_scores[query_idx, -1]) & ~(
            skip_own_id & (batch.ids[candidate_idx] == queries.ids[query_idx])
        )

        all_query_idx = np.concatenate(
            [np.repeat(np.arange(num_queries), k), query_idx[is_eligible]]
        )
        all_scores = np.concatenate([top_scores.ravel(), scores[is_eligible]])
        all_ids = np.concatenate([ids.ravel(), batch.ids[candidate_idx[is_eligible]]])
        order = np.lexsort((-all_scores, all_query_idx))
        top_idx = order[
            np.searchsorted(all_query_idx[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        top_scores[:], ids[:] = all_scores[top_idx], all_ids[top_idx]
