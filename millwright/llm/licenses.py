"""Licence notice detection using a positional inverted index of each template's rarest words.

Only the words with the highest inverse document frequency (IDF) in each template are indexed, so most of a text is
skipped. Each hit implies a start position for its template. Where enough hits agree on a position, the key phrases are
verified and the rest of the template is scored. The corpus is read twice, once to compute IDF, and no text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log

from millwright.llm.batches import (
    build_struct_list_array,
    offsets_to_segment_ids,
    expand_ranges,
    iter_text_slices,
)
from millwright.llm.frames import limit_arrow_batch_size, unnest_row, nest_row
from millwright.llm.license_templates import TEMPLATES, LicenseTemplate
from millwright.llm.words import ALPHANUMERIC, split_words

_FINDINGS_SCHEMA = "n_words long, notices array<struct<label string, template int, start long, score double>>"
# The fraction of a template's weight that is indexed beyond what a notice may omit, and therefore must be matched.
_MIN_HIT_FRACTION = 0.25
_POSITIONS_PER_STEP = 2048
_ROUNDING_TOLERANCE = 1e-6


class EncodedTemplate(NamedTuple):
    """A template encoded as word IDs, with normalised word weights and the positions of its indexed words."""

    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    key_phrases: list[slice]


class NoticeIndex:
    """An inverted index from rare words to template positions. Any notice reaching `min_score` has at least one hit."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: np.ndarray,
        min_score: float,
        drift: int,
    ):
        self.vocabulary = build_vocabulary(templates)
        self.labels = pa.array([template.label for template in templates])
        self.min_score = min_score - _ROUNDING_TOLERANCE
        self.drift = drift
        self.wordings = [self._wording(template, idf) for template in templates]
        postings = sorted(
            (encoded_template.words[position], template_id, position)
            for template_id, encoded_template in enumerate(self.wordings)
            for position in encoded_template.anchors
        )
        word_ids, self.posted_template, self.posted_place = np.array(postings).T
        self.first_posting = np.searchsorted(
            word_ids, np.arange(len(self.vocabulary) + 2)
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and detected notices for each text."""
        word_ids, offsets = _encode_words(texts, self.vocabulary)
        posting_counts = np.diff(self.first_posting)
        hits = np.flatnonzero((posting_counts > 0)[word_ids])
        postings = expand_ranges(
            self.first_posting[word_ids[hits]], posting_counts[word_ids[hits]]
        )
        hits = np.repeat(hits, posting_counts[word_ids[hits]])
        hit_template_ids = self.posted_template[postings]

        best_scores: dict[tuple[int, int], float] = {}
        for template_id in np.unique(hit_template_ids).tolist():
            template = self.wordings[template_id]
            hit_mask = hit_template_ids == template_id
            candidates = self._agreed_places(
                template, hits[hit_mask], self.posted_place[postings[hit_mask]], offsets
            )
            for chunk_start in range(0, len(candidates), _POSITIONS_PER_STEP):
                for start, score in self._verified(
                    template,
                    candidates[chunk_start : chunk_start + _POSITIONS_PER_STEP],
                    word_ids,
                    offsets,
                ):
                    best_scores[start, template_id] = max(
                        score, best_scores.get((start, template_id), 0)
                    )

        matches = sorted(best_scores)
        starts, template_ids = np.array(matches, np.int64).reshape(-1, 2).T
        notice_offsets = np.searchsorted(starts, offsets)
        notices = build_struct_list_array(
            notice_offsets,
            label=self.labels.take(template_ids),
            template=template_ids.astype(np.int32),
            start=starts - offsets[offsets_to_segment_ids(notice_offsets)],
            score=np.array([best_scores[match] for match in matches], float),
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), notices], ["n_words", "notices"]
        )

    def _wording(self, template: LicenseTemplate, idf: np.ndarray) -> EncodedTemplate:
        word_ids, offsets = _encode_words(
            pa.array(re.split("[{}]", template.text)), self.vocabulary
        )
        key_phrases = [
            slice(start, stop)
            for start, stop in zip(offsets[1::2], offsets[2::2])
            if start < stop
        ]
        if not key_phrases:
            raise ValueError(f"A template for {template.label} has no key phrase.")
        weights = idf[word_ids] / idf[word_ids].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        n_anchors = 1 + np.searchsorted(
            np.cumsum(weights[rarest_first]), 1 - self.min_score + _MIN_HIT_FRACTION
        )
        return EncodedTemplate(word_ids, weights, rarest_first[:n_anchors], key_phrases)

    def _agreed_places(
        self,
        template: EncodedTemplate,
        hits: np.ndarray,
        anchor_positions: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return (start, text index) candidates where the hits implying a start within `drift` have enough weight."""
        order = np.argsort(hits - anchor_positions)
        starts = (hits - anchor_positions)[order]
        cumulative_weights = np.append(
            0, np.cumsum(template.weights[anchor_positions[order]])
        )
        window_starts = np.searchsorted(starts, starts - self.drift)
        window_ends = np.searchsorted(starts, starts + self.drift + 1)
        min_weight = template.weights[template.anchors].sum() - (1 - self.min_score)
        is_candidate = (
            cumulative_weights[window_ends] - cumulative_weights[window_starts]
            >= min_weight
        )
        text_indices = (
            np.searchsorted(offsets, hits[order][is_candidate], side="right") - 1
        )
        return np.unique(np.column_stack([starts[is_candidate], text_indices]), axis=0)

    def _verified(
        self,
        template: EncodedTemplate,
        candidates: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[int, float]]:
        """Return (first key phrase start, score) for candidates that contain all key phrases and reach `min_score`."""
        starts, text_indices = candidates.T
        window_positions = starts[:, None] + np.arange(
            -self.drift, len(template.words) + self.drift
        )
        in_bounds = (window_positions >= offsets[text_indices, None]) & (
            window_positions < offsets[text_indices + 1, None]
        )
        window = np.where(in_bounds, word_ids.take(window_positions, mode="clip"), -1)
        shifts = np.array(sorted(range(-self.drift, self.drift + 1), key=abs))
        word_matches = (
            sliding_window_view(window, len(template.words), axis=1) == template.words
        )[:, shifts + self.drift]

        phrase_matches = np.array(
            [word_matches[:, :, phrase].all(axis=2) for phrase in template.key_phrases]
        )
        scores = 1 - ~word_matches.any(axis=1) @ template.weights
        is_notice = phrase_matches.any(axis=2).all(axis=0) & (scores >= self.min_score)
        first_phrase_starts = (
            starts
            + shifts[phrase_matches[0].argmax(axis=1)]
            + template.key_phrases[0].start
        )
        return zip(first_phrase_starts[is_notice].tolist(), scores[is_notice].tolist())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_score: float = 0.7,
    drift: int = 4,
) -> DataFrame:
    """Scan each row's `text` and add its word count, `n_words`, and its licence `notices`, ordered by position.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased. Each notice has the
    `label` and index of its `template`, the zero-based word position of its first key phrase, and a `score`: the
    fraction of the template's words, weighted by their IDF in `docs`, found within `drift` words of their expected
    position. A notice must contain all key phrases and reach `min_score`. Overlapping notices are all reported.

    Texts are never truncated. A null or empty text has no words and no notices. No other column is read, duplicate
    rows are scanned and counted separately, and empty input produces empty output.
    """
    index = NoticeIndex(
        templates, compute_idf(docs, build_vocabulary(templates)), min_score, drift
    )

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.scan(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    scanned_df = nest_row(docs, found=scan_texts("text"))
    return unnest_row(
        scanned_df, n_words=col("found.n_words"), notices=col("found.notices")
    )


def build_vocabulary(templates: Sequence[LicenseTemplate]) -> pa.Array:
    """Return the distinct lower-cased words in the templates."""
    texts = pa.array([template.text for template in templates])
    return pc.ascii_lower(split_words(texts, ALPHANUMERIC).values).unique()


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all rows. Each task emits one partial count per word."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_frequencies = np.zeros(vocab_size, np.int64)
        n_docs = 0
        for (texts,) in (batch.columns for batch in batches):
            n_docs += len(texts)
            for chunk in iter_text_slices(texts):
                word_ids, offsets = _encode_words(texts[chunk], vocabulary)
                in_vocab = word_ids < vocab_size
                doc_frequencies += np.bincount(
                    np.unique(
                        offsets_to_segment_ids(offsets)[in_vocab] * vocab_size
                        + word_ids[in_vocab]
                    )
                    % vocab_size,
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {
                "word": np.arange(vocab_size),
                "holders": doc_frequencies,
                "rows": np.full(vocab_size, n_docs),
            }
        )

    counts_df = (
        limit_arrow_batch_size(docs)
        .select("text")
        .mapInArrow(count_doc_frequencies, "word long, holders long, rows long")
    )
    idf = 1 + log((1 + F.sum("rows")) / (1 + F.sum("holders")))
    idf_by_word_id = dict(counts_df.groupBy("word").agg(idf).collect())
    return np.array([idf_by_word_id.get(word_id, 1.0) for word_id in range(vocab_size)])


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs and each text's offset into them. Out-of-vocabulary words get the ID `len(vocabulary)`."""
    words = split_words(texts, ALPHANUMERIC)
    return (
        pc.index_in(pc.ascii_lower(words.values), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy(),
        words.offsets,
    )
