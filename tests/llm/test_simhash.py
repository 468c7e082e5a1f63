"""Tests for SimHash grouping, checked against bit-by-bit reference fingerprints and an all-pairs comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millwright.llm import gray_index, queries, simhash
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.graphs import reference_components

NEAR_DUPLICATES = [
    (100 + number, f"{generate_text(99, 400)} {generate_text(number, 1 + number // 8)}")
    for number in range(120)
]


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(codes, max_distance):
    codes = np.array(codes, np.uint64)
    return np.bitwise_count(codes[:, None] ^ codes) <= max_distance


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_components(within_hamming_distance(fingerprints, 4), ids),
        )
    )


def test_gray_rank_inverts_the_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    assert (gray_index.gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_index_components_match_brute_force(monkeypatch, distance):
    monkeypatch.setattr(gray_index, "_VISITS_PER_STEP", 500)
    rng = np.random.default_rng(distance)
    bit_flips = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (1500, 3), np.uint64) // 3 * 3, axis=1
    )
    codes = np.unique(
        rng.choice(rng.integers(0, 2**64, 20, np.uint64), 1500) ^ bit_flips
    )
    tree_ids = np.arange(len(codes)) % 3
    forest = np.eye(len(codes), dtype=bool)
    forest[
        tuple(
            np.searchsorted(
                codes, gray_index.build_spanning_forest(codes, tree_ids, distance)
            )
        )
    ] = True
    expected = within_hamming_distance(codes, distance) & (
        tree_ids[:, None] == tree_ids
    )
    assert reference_components(
        forest | forest.T, range(len(codes))
    ) == reference_components(expected, range(len(codes)))
    assert forest.sum() < 2 * len(codes)


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**5, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_at_hamming_distance_four_match_under_at_least_one_mask(
    fingerprints, tables
):
    masks = np.array(simhash.choose_block_masks(fingerprints, 4)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(0, 64, 3)], 4)],
        np.uint64,
    )
    assert len(masks) == tables
    assert (differences[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.usefixtures("at_scale", "tiny_batches")
def test_groups_match_reference_for_edge_cases_and_near_duplicate_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 20)
    rows = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    actual = simhash.find_simhash_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows(
        actual,
        [
            (doc_id, code - (code >> 63 << 64), component_id)
            for doc_id, code, component_id in reference_groups(rows)
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    deduplicated = simhash.drop_near_duplicates(docs)
    input_rows = docs.collect()
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated, [input_rows[i] for i in (0, 3, 4, 5, 6, 8, 9, 12)])


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_simhash_groups(make_documents_df(spark, [])).collect() == []


def test_corpus_groups_match_reference(spark, corpus):
    expected = reference_groups(
        queries.read_table(spark, corpus, "documents").collect()
    )
    assert len({component_id for *_, component_id in expected}) < len(
        {code for _, code, _ in expected}
    )
    assert_rows(
        queries.simhash_components(spark, corpus),
        [(row[0], f"{row[1]:016x}", row[2]) for row in expected],
    )
