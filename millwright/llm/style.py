"""Vocabulary-independent style features: ratios of uppercase letters, symbols and consecutively repeated words."""

import string
from itertools import product

import numpy as np
import pyarrow as pa

from millwright.llm.batches import get_string_buffers

_STYLE_METRICS = ("capitals", "symbols", "repeats")
_THRESHOLDS = (0.05, 0.1, 0.2, 0.4)
# Punctuation that is rare in ordinary prose.
_SYMBOLS = "!#$%&*+<=>@\\^_`{|}~"

# A feature is set when its metric, a fraction of the text's bytes or words, exceeds the threshold.
# Feature names cannot collide with words.
STYLE_FEATURES = tuple(
    f"{metric}>{threshold}"
    for metric, threshold in product(_STYLE_METRICS, _THRESHOLDS)
)


def extract_style_features(
    texts: pa.Array, word_ids: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of `STYLE_FEATURES` with one row per text. Null or empty texts have no features set.

    Args:
        word_ids: The flattened words of all texts, encoded so that equal words have equal ids.
        word_offsets: Each text's start offset in `word_ids`, followed by the end offset of the last text.
    """
    data, byte_offsets = get_string_buffers(texts)
    is_repeat = np.diff(word_ids, prepend=-1) == 0
    is_repeat[word_offsets[word_offsets < len(word_ids)]] = False
    ratios = [
        _fraction_per_segment(_character_mask(data, characters), byte_offsets)
        for characters in (string.ascii_uppercase, _SYMBOLS)
    ]
    ratios.append(_fraction_per_segment(is_repeat, word_offsets))
    return np.column_stack(
        [ratio > threshold for ratio, threshold in product(ratios, _THRESHOLDS)]
    )


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _fraction_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets)) / np.maximum(
        np.diff(offsets), 1
    )
