"""Tests for top-k search, checked against brute-force inner products."""

import math

import numpy as np
import pytest

from millwright.llm import queries, search
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_sql,
    make_vectors_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(3, 1), (40, 50)], ids=["many ties", "few ties"]
)
def test_ranking_matches_brute_force_across_blocks_and_shards(
    spark, monkeypatch, dimensions, largest
):
    monkeypatch.setattr(search, "SHARD_VALUES", 400 * dimensions)
    monkeypatch.setattr(search, "QUERY_BLOCK_VALUES", 70 * dimensions)
    vectors = np.random.default_rng(0).integers(
        -largest, largest + 1, (1200, dimensions)
    )
    vectors[::3] = vectors[0]
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, len(vectors), 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, float(-score))
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert_rows(search.top_inner_products(df.where("vec_id % 10 = 0"), df, 7), expected)


def test_prunes_candidates_early_when_upper_bound_is_below_threshold():
    vectors = np.random.default_rng(1).standard_normal((500, 64)) * 0.7 ** np.arange(64)
    layout = search.to_vertical_layout(np.arange(500), vectors, np.arange(64))
    scores = vectors @ vectors[0]
    threshold = np.sort(scores)[-5] - 1e-9
    for block in layout.blocks[2:]:
        block[scores < threshold - 0.01] = 1e30 * np.sign(block[0])
    query = search.to_vertical_layout(np.arange(1), vectors[:1], np.arange(64))
    assert (
        search.prune_candidates(query, layout, np.array([threshold]))[1].tolist()
        == np.flatnonzero(scores >= threshold).tolist()
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [9, 9]),
        (1, [3]),
        (2, [1, 1, 5]),
        (2, [1, 1, 5]),
        (3, []),
        (4, [0, -1]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(make_vectors_df(spark, valid_rows + invalid_rows))
    actual = search.top_inner_products(df.where("vec_id = 0 OR vec_id > 4"), df, 20)
    assert_rows(
        actual,
        [
            (0, 1, 1, 3.0),
            (0, 2, 2, 3.0),
            (0, 3, 2, 3.0),
            (0, 4, 3, 0.0),
            (0, 5, 4, -2.0),
        ],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = make_vectors_df(spark, [(0, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        search.top_inner_products(single_df, empty_df, 3).collect()
        == search.top_inner_products(empty_df, single_df, 3).collect()
        == []
    )


def test_corpus_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus),
        corpus,
        "embeddings",
        queries.NEAREST_VECTORS_SQL,
    )
