"""Tests for near-duplicate vector detection, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from millwright.llm import embedding_dedup
from millwright.llm.embedding_dedup import find_near_duplicate_vectors
from millwright.llm.quantiser import fit_quantiser, learn_rotation
from millwright.llm.vectors import normalise_rows
from tests.compare import assert_rows
from tests.llm.corpus import make_vectors_df, with_conflicting_columns
from tests.llm.graphs import reference_components


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_reduces_quantisation_error():
    vectors = np.random.default_rng(0).standard_normal((2000, 16)) * 0.8 ** np.arange(
        16
    )
    untrained, trained = (
        learn_rotation(vectors, np.random.default_rng(1), iterations)
        for iterations in (0, 25)
    )
    assert trained @ trained.T == pytest.approx(np.eye(16))
    assert np.abs(vectors @ trained).sum() > 1.02 * np.abs(vectors @ untrained).sum()
    assert np.abs((vectors @ trained > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize("rows", [10**3, 10**10])
@pytest.mark.parametrize(
    ("dimensions", "shift"), [(64, 0), (64, 1), (64, 30), (8, 0), (3, 0), (300, 0)]
)
def test_retrieves_pairs_at_similarity_threshold(rows, dimensions, shift):
    rng = np.random.default_rng(dimensions)
    vectors = normalise_rows(rng.standard_normal((1500, dimensions)) + shift)
    quantiser = fit_quantiser(vectors[:500], rows, threshold=0.98, recall=0.999)
    originals = vectors[500:]
    near_duplicates = rotate_to_cosine(vectors[500:], 0.98, rng)
    differences = quantiser.encode(originals) ^ quantiser.encode(near_duplicates)
    is_close = np.bitwise_count(differences).sum(axis=1) <= quantiser.radius
    is_close &= (
        np.bitwise_count(
            quantiser.sketch(originals) ^ quantiser.sketch(near_duplicates)
        )
        <= quantiser.sketch_radius
    )
    assert np.mean((differences == 0).any(axis=1) & is_close) > 0.97


def test_fetches_full_codes_only_for_close_sketches_and_oversized_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "LEAST_SLICE_ROWS", 3)
    sketches = [0b0, 0b11, -1, 0b111000, 2**40 - 1]
    buckets = {
        (0, "a"): [0, 1, 2],
        (0, "b"): [3],
        (1, "a"): [0, 3],
        (1, "b"): [1],
        (2, "a"): [1, 2, 3, 4],
    }
    entries = [
        (node, sketches[node], "", *bucket)
        for bucket, nodes in buckets.items()
        for node in nodes
    ]
    entries_df = spark.createDataFrame(
        entries, "node long, sketch long, scope string, table int, key string"
    )
    actual = embedding_dedup._find_candidate_tables(
        entries_df, sketch_radius=2
    ).collect()
    assert {node: sorted(tables) for node, tables in actual} == {
        0: [0],
        1: [0, 2],
        2: [2],
        3: [2],
        4: [2],
    }


@pytest.mark.usefixtures("at_scale")
def test_links_approximate_brute_force_for_pairs_chains_and_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "MOST_SLICE_ROWS", 40)
    rng = np.random.default_rng(2)
    base_vectors = normalise_rows(rng.standard_normal((300, 64)))
    chain = [base_vectors[:40]]
    for cosine in (0.981, 0.985, 0.979):
        chain.append(rotate_to_cosine(chain[-1], cosine, rng))
    dense_cluster = rotate_to_cosine(base_vectors[[-1] * 200], 0.99, rng)
    vectors = np.vstack(
        [base_vectors, *chain[1:], dense_cluster, dense_cluster[[0] * 50]]
    )
    labels = rng.choice(2, len(vectors), p=[0.9, 0.1])
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)

    df = make_vectors_df(spark, zip(range(len(vectors)), vectors.tolist(), labels))
    actual = sorted(find_near_duplicate_vectors(df, within="label").collect())
    n_links = np.array([row.n_links for row in actual])
    expected_links = adjacency.sum(axis=1) - 1
    assert (n_links <= expected_links).all()
    assert n_links.sum() >= 0.99 * expected_links.sum()
    assert (
        np.mean(
            np.equal(
                [row.component_id for row in actual],
                reference_components(adjacency, range(len(vectors))),
            )
        )
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


@pytest.mark.usefixtures("tiny_batches")
def test_handles_edge_case_vectors(spark):
    linked = [
        (3, [1, 2], 0),
        (3, [1, 2], 0),
        (2, [2e300, 4e300, 0], 0),
        (None, [1e-300, 2.1e-300], 0),
    ]
    singletons = [
        ([1, 2], 1),
        *2
        * [
            ([1, 2], None),
            (None, 0),
            ([], 0),
            ([0, 0], 0),
            ([1, None], 0),
            ([math.nan, 1], 0),
        ],
    ]
    df = make_vectors_df(
        spark, linked + [(vec_id, *row) for vec_id, row in enumerate(singletons, 10)]
    )
    expected = [(vec_id, 3, 2, vec_id == 2) for vec_id, *_ in linked]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))
    ]
    assert_rows(
        find_near_duplicate_vectors(with_conflicting_columns(df), within="label"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
