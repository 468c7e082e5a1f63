"""Tests for tokenising and packing, checked against the tokenizer and a naive sum-of-squares implementation."""

import os
import zlib
from collections import Counter, defaultdict
from operator import length_hint
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwright.llm import queries, tokens
from millwright.llm.packing import (
    OpenWindows,
    Piece,
    fill_windows,
    pack_documents,
    explode_pieces,
)
from millwright.llm.tokens import TOKEN, Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aAzÉéßÿİΣ'.,1 \n\x1c\x85\xa0\u0301漢",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN
    )


def make_piece(doc_id, size):
    return Piece(doc_id, 0, size, 0, bytes(TOKEN.itemsize * size))


def assert_contiguous(pieces, capacity):
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "MOST_CACHED_WORDS", 10)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.goes_by_word == by_word

    @given(TEXTS)
    @settings(deadline=None, database=None)
    def assert_token_ids_match(texts):
        actual = [
            np.frombuffer(ids, TOKEN).tolist()
            for ids in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_each_placement_minimises_sum_of_squares():
    rng, windows = Random(0), OpenWindows(20)
    for size in rng.choices(range(1, 21), k=2000):
        candidate_costs = []
        for level in (
            level for level in range(21 - size) if level == 0 or windows.counts[level]
        ):
            counts = windows.counts.copy()
            counts[level] -= 1
            counts[level + size] += 1
            candidate_costs.append((counts[1:20] ** 2).sum())
        windows.place(make_piece(0, size))
        assert (windows.counts**2).sum() == min(candidate_costs)


@pytest.mark.parametrize(
    ("least_gap", "sequences", "pieces"), [(10, 100, 100), (1, 60, 140)]
)
def test_pieces_over_half_capacity_split_only_if_allowed_and_open_windows_stay_bounded(
    least_gap, sequences, pieces
):
    stream = iter([make_piece(doc_id, 6) for doc_id in range(100)])
    windows = fill_windows(stream, capacity=10, most_open=5, least_gap=least_gap)
    packed = [next(windows)]
    assert length_hint(stream) == 95
    packed += windows
    assert (len(packed), sum(map(len, packed))) == (sequences, pieces)


@pytest.mark.usefixtures("tiny_batches")
def test_packs_every_token_of_edge_case_documents_exactly_once(spark, ids_of, plan_of):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    packed = explode_pieces(
        pack_documents(
            docs, queries.get_tokenizer_path(), end_id=2, capacity=100, least_gap=4
        )
    )
    pieces = packed.collect()
    actual = Counter(
        (row.doc_id, row.doc_tokens, *indexed_token)
        for row in pieces
        for indexed_token in enumerate(np.frombuffer(row.token_ids, TOKEN), row.start)
    )
    tokenised = [(doc_id, ids_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenised
        for indexed_token in enumerate(ids)
    )
    assert_contiguous(pieces, 100)
    assert "Exchange" not in plan_of(packed)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.get_tokenizer_path(), end_id=2
        ).collect()
        == []
    )


def test_packs_entire_corpus_with_little_padding(spark, corpus, ids_of):
    pieces = queries.packed_pieces(spark, corpus).collect()
    pieces_by_doc_id = defaultdict(list)
    for row in sorted(pieces):
        pieces_by_doc_id[row.doc_id].append(row)
    for doc_id, text in (
        queries.read_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids, doc_pieces = ids_of(text), pieces_by_doc_id[doc_id]
        expected = np.split(ids, [row.start for row in doc_pieces[1:]])
        assert [row[2:5] for row in doc_pieces] == [
            (len(part), zlib.crc32(part), len(ids)) for part in expected
        ]
    sequence_lengths = assert_contiguous(pieces, 4096)
    assert sequence_lengths.total() >= 0.99 * 4096 * len(sequence_lengths)
