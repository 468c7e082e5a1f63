"""Token ids for many texts, from a tokenizer file of the `tokenizers` library."""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millwright.llm.batches import get_string_buffers
from millwright.llm.words import NON_WHITESPACE, WHITESPACE, split_words

TOKEN = np.dtype("<u4")
MOST_CACHED_WORDS = 400_000

# The letters of ASCII and Latin-1, whose case and composition never depend on their neighbours.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_STOPS = ".,"
_PROBE = f"Two words{WHITESPACE}It's 12, (so)... " + " ".join(
    f"{letter}n. a{letter}, {letter}" for letter in _LETTERS
)
_TEXTS_PER_CALL = 256


class WordCache:
    """The ids of the words seen so far, as two columns. A full one keeps its older half, which has the common words."""

    def __init__(self):
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Each word's ids, with `encode` called for the new ones."""
        if len(self._words) > MOST_CACHED_WORDS:
            self._words, self._ids = (
                self._words[: MOST_CACHED_WORDS // 2],
                self._ids[: MOST_CACHED_WORDS // 2],
            )
        known = len(self._words)
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = pa.array(
            encode(numbered.dictionary[known:].to_pylist()), pa.large_binary()
        )
        self._words, self._ids = numbered.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return self._ids.take(numbered.indices[known:])


class Encoder:
    """Gives exactly the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that marks word ends and ignores case and white space encodes each word on its own. For such a one,
    which a probe recognises, only the distinct words are encoded, which is several times faster.
    """

    def __init__(self, definition: str):
        # A task has one core, and each further thread would hold a heap and a cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [number for token, number in vocabulary.items() if token.endswith(suffix)],
            TOKEN,
        )
        self._stems = WordCache()
        self._rests = WordCache()
        self.goes_by_word = bool(suffix) and self._by_word(
            pa.array([_PROBE])
        ) == self._one_by_one([_PROBE])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers. A null text has none."""
        return (
            self._by_word(texts)
            if self.goes_by_word
            else self._one_by_one(texts.fill_null("").to_pylist())
        )

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts, NON_WHITESPACE)
        numbered = words.values.dictionary_encode()
        distinct = numbered.dictionary
        is_plain = pc.match_substring_regex(distinct, f"^[{_LETTERS}]+[{_STOPS}]?$")
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.utf8_rtrim(distinct, _STOPS)), "")
        rests = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), distinct)
        stem_ids = self._stems.ids_of(stems, self._in_sentences)
        rest_ids = self._rests.ids_of(rests, self._one_by_one)
        word_ids = pc.binary_join_element_wise(
            stem_ids, rest_ids, pa.scalar(b"", pa.large_binary())
        )
        data, offsets = get_string_buffers(word_ids.take(numbered.indices))
        return [
            data[start:stop].tobytes()
            for start, stop in pairwise(offsets[words.offsets])
        ]

    def _one_by_one(self, texts: Sequence[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        encodings = chain.from_iterable(
            encode(some, add_special_tokens=False) for some in _chunk_texts(texts)
        )
        return [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings]

    def _in_sentences(self, stems: Sequence[str]) -> list[bytes]:
        """Many stems per call, told apart again by the tokens that end a word."""
        ids = b"".join(
            self._one_by_one([" ".join(some) for some in _chunk_texts(stems)])
        )
        ends = TOKEN.itemsize * (
            1 + np.flatnonzero(np.isin(np.frombuffer(ids, TOKEN), self._word_ends))
        )
        if len(ends) != len(stems):
            return self._one_by_one(stems)
        return [ids[start:stop] for start, stop in pairwise([0, *ends.tolist()])]


def _chunk_texts(texts: Sequence[str]) -> list[Sequence[str]]:
    return [
        texts[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    ]
