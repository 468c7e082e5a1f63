"""Vectorised word splitting for batches of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from millwright.llm.batches import get_string_buffers, build_string_array

WHITESPACE = " \t\n\v\f\r"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
# Matches ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


class Words(NamedTuple):
    """The words of a batch of texts as a flat array. Text `i` maps to `values[offsets[i] : offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, char_class: str) -> Words:
    """Split texts into maximal runs of `char_class`, which must treat all non-ASCII alike. Nulls yield no words."""
    translation_table = bytes(
        bool(re.match(char_class, chr(byte))) for byte in range(256)
    )
    data, offsets = get_string_buffers(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(translation_table), bool)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = data[is_word_byte]
    values = build_string_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text_col, lit("")), lit(f"{NON_WHITESPACE}+")).cast(
        "long"
    )
