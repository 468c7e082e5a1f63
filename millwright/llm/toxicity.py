"""Score documents for toxicity with a classifier chain.

Each category has a linear model over words, `style` features and the predicted probabilities of the preceding
categories (Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification", ECML 2009). Later
models are trained on out-of-fold probabilities, so their weights reflect how the earlier ones perform on unseen
texts. The chain is fitted on a bounded sample and then applied within each partition, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import any_of
from millwright.llm.batches import offsets_to_segment_ids, iter_text_slices
from millwright.llm.frames import (
    bounded_sample,
    limit_arrow_batch_size,
    named,
    unnest_row,
    nest_row,
)
from millwright.llm.logistic import Entries, fit_logistic, sigmoid
from millwright.llm.style import STYLE_FEATURES, extract_style_features
from millwright.llm.words import ALPHANUMERIC, split_words

# Word prefixes of these lengths are also terms, so the model generalises to inflections missing from the labelled data.
STEM_LENGTHS = (4, 6)
# Minimum G statistic for a term to be selected as a feature (p = 0.01).
LEAST_EVIDENCE = 6.6
# Above this word count only relative frequency matters; otherwise benign words would add up to flag any long text.
LONG_TEXT_WORDS = 2000
TERM_PENALTY = 0.01
# Set high so that a few examples no term explains cannot inflate the score of every text in an earlier category.
CHAIN_PENALTY = 10.0
BIAS_PENALTY = 0.01


class CategoryClassifier(NamedTuple):
    """Logistic model for one category: term weights, weights for the earlier categories' probabilities, and a bias."""

    terms: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(
        self, parts: Sequence[Entries], earlier: np.ndarray
    ) -> np.ndarray:
        """Return the probability of this category for each row of `earlier`."""
        return sigmoid(
            sum(part.times(self.terms, len(earlier)) for part in parts)
            + earlier @ self.earlier
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. The vocabulary comes from the training sample, so the sample limits bound its size."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        encoded, offsets = _encode_words(texts)
        terms = [
            pc.index_in(form, self.vocabulary).fill_null(-1).to_numpy()
            for form in _get_words_and_stems(encoded.dictionary)
        ]
        style_ids = (
            pc.index_in(pa.array(STYLE_FEATURES, self.vocabulary.type), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        parts = [
            _build_term_entries(encoded, offsets, terms, 0),
            _build_style_entries(texts, encoded, offsets, style_ids, 0),
        ]
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            probabilities = np.column_stack(
                [probabilities, model.probabilities(parts, probabilities)]
            )
        return probabilities


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 4,
    sample_rows: int = 12_000,
    sample_bytes: int = 2**25,
) -> ClassifierChain:
    """Fit a chain for the binary `categories` columns of `labels`, in that order, joining to `docs` on `doc_id`.

    Labelled texts are sampled by hash, up to `sample_rows` rows and `sample_bytes` in total. Texts are never truncated,
    so any larger than a quarter of `sample_bytes` is skipped. Identical texts are deduplicated, and conflicting labels
    resolve to 1. A null label is ignored for its category, and a row with a null `doc_id` or text is dropped. A category
    with no positive examples is never predicted.
    """
    return fit_chain(
        *_collect_labelled_sample(docs, labels, categories, sample_rows, sample_bytes),
        categories,
        folds,
    )


def fit_chain(
    texts: pa.Array, label_matrix: np.ndarray, categories: Sequence[str], folds: int
) -> ClassifierChain:
    """Fit a chain on randomly ordered texts. `label_matrix` has one column of 0, 1 or NaN per category."""
    vocabulary, parts = _build_sample_entries(texts)
    fold_ids = np.arange(len(texts)) % folds
    earlier = np.empty((len(texts), 0))
    models = []
    for labels in label_matrix.T:
        is_labelled = ~np.isnan(labels)
        is_positive = labels == 1
        models.append(
            _fit_link(parts, len(vocabulary), earlier, is_positive, is_labelled)
        )
        if len(models) < len(categories):
            out_of_fold = np.zeros(len(texts))
            for fold in range(folds):
                model = _fit_link(
                    parts,
                    len(vocabulary),
                    earlier,
                    is_positive,
                    is_labelled & (fold_ids != fold),
                )
                out_of_fold[fold_ids == fold] = model.probabilities(parts, earlier)[
                    fold_ids == fold
                ]
            earlier = np.column_stack([earlier, out_of_fold])
    active_terms = np.flatnonzero(np.any([model.terms for model in models], axis=0))
    pruned_models = tuple(
        model._replace(terms=model.terms[active_terms]) for model in models
    )
    return ClassifierChain(
        tuple(categories), vocabulary.take(active_terms), pruned_models
    )


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add a `probabilities` struct with one field per category and an `is_toxic` flag to every row.

    A row is toxic if any of the `rejected` categories (all by default) exceeds `threshold`. Texts are never truncated.
    A null or empty text is scored like a text with no discriminative terms. Scores depend only on the `text` column,
    so identical texts get identical scores. Empty input returns an empty DataFrame.
    """
    scored = _with_probabilities(docs, chain)
    return unnest_row(
        scored,
        probabilities=col("probabilities"),
        is_toxic=_is_toxic(chain, rejected, threshold),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that `score_toxicity` flags as toxic, leaving all columns unchanged."""
    return unnest_row(
        _with_probabilities(docs, chain).where(~_is_toxic(chain, rejected, threshold))
    )


def _collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int,
    sample_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    label_cols = [f"flag_{index}" for index in range(len(categories))]
    boolean_labels = labels.select(
        "doc_id", *(named(name).cast("boolean") for name in categories)
    ).toDF("doc_id", *label_cols)
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    doc_labels = (
        boolean_labels.dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    sampled_labels = bounded_sample(
        checkpoint_with_metrics(doc_labels.withColumn("draw", xxhash64("doc_id"))),
        "draw",
        sample_rows,
    )

    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    eligible = labelled.where(octet_length("text") <= sample_bytes // 4)
    examples = eligible.groupBy(make_valid_utf8("text").alias("text")).agg(*label_aggs)
    examples = checkpoint_with_metrics(
        examples.withColumn("draw", xxhash64("text"))
    ).frame
    sizes = (
        examples.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(sample_rows)
        .collect()
    )
    sample_count = np.searchsorted(
        np.cumsum([size for _, size in sizes]), sample_bytes, side="right"
    )
    sample = examples.where(
        col("draw") <= sizes[sample_count - 1].draw if sample_count else lit(False)
    ).toArrow()

    sample = sample.sort_by("draw")
    label_matrix = np.column_stack(
        [sample[name].cast(pa.float64()).to_numpy() for name in label_cols]
    )
    return sample["text"].combine_chunks(), label_matrix


def _with_probabilities(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    @arrow_udf(", ".join(f"`{name}` double" for name in chain.categories))
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [chain.predict(texts[batch]) for batch in iter_text_slices(texts)]
        )
        return pa.StructArray.from_arrays(list(probabilities.T), chain.categories)

    return nest_row(
        limit_arrow_batch_size(docs),
        probabilities=predict_probabilities(make_valid_utf8("text")),
    )


def _is_toxic(
    chain: ClassifierChain, rejected: Sequence[str], threshold: float
) -> Column:
    return any_of(
        col("probabilities")[name] > threshold for name in rejected or chain.categories
    )


def _encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return words.values.dictionary_encode(), words.offsets


def _get_words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length. A stem ends in a hyphen, or is null if the word is too short."""
    stems = {
        length: pc.utf8_replace_slice(words, length, 2**31, "-")
        for length in STEM_LENGTHS
    }
    lengths = pc.utf8_length(words)
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, length), stem, None)
            for length, stem in stems.items()
        ),
    ]


def _build_term_entries(
    words: pa.Array, offsets: np.ndarray, terms: Sequence[np.ndarray], row_offset: int
) -> Entries:
    """Return sparse term counts divided by sqrt(word count). `terms` maps distinct words to term ids (-1 if absent)."""
    rows = offsets_to_segment_ids(offsets)
    coordinates = []
    for word_to_term in terms:
        term_ids = word_to_term[words.indices.to_numpy()]
        coordinates.append(rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    coordinates, counts = np.unique(np.concatenate(coordinates), return_counts=True)
    row = (coordinates >> 32).astype(np.int32)
    lengths = np.diff(offsets)
    values = counts / np.sqrt(lengths * np.maximum(lengths / LONG_TEXT_WORDS, 1))[row]
    return Entries(
        row_offset + row, coordinates.astype(np.int32), values.astype(np.float32)
    )


def _build_style_entries(
    texts: pa.Array,
    words: pa.Array,
    offsets: np.ndarray,
    terms: np.ndarray,
    row_offset: int,
) -> Entries:
    """Return sparse binary style features. `terms` maps each style feature to its term id (-1 if absent)."""
    row, feature = np.nonzero(
        extract_style_features(texts, words.indices.to_numpy(), offsets) & (terms >= 0)
    )
    return Entries(
        (row_offset + row).astype(np.int32),
        terms[feature],
        np.ones(len(row), np.float32),
    )


def _build_sample_entries(texts: pa.Array) -> tuple[pa.Array, list[Entries]]:
    """Return the vocabulary and the sparse entries of each batch of texts. Batches stay separate to keep copies small."""
    batches = list(iter_text_slices(texts)) or [slice(0, 0)]
    encoded, offsets = zip(*(_encode_words(texts[batch]) for batch in batches))
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    words = encoded[0].dictionary
    all_terms = pa.concat_arrays(_get_words_and_stems(words)).dictionary_encode()
    terms = (
        all_terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(words))
    )
    parts = [
        _build_term_entries(*arrays, terms, batch.start)
        for *arrays, batch in zip(encoded, offsets, batches)
    ]
    style_ids = len(all_terms.dictionary) + np.arange(
        len(STYLE_FEATURES), dtype=np.int32
    )
    parts += [
        _build_style_entries(texts[batch], *arrays, style_ids, batch.start)
        for *arrays, batch in zip(encoded, offsets, batches)
    ]
    return (
        pa.concat_arrays([all_terms.dictionary, pa.array(STYLE_FEATURES, words.type)]),
        parts,
    )


def _fit_link(
    parts: list[Entries],
    term_count: int,
    earlier: np.ndarray,
    flags: np.ndarray,
    used: np.ndarray,
) -> CategoryClassifier:
    weights = np.zeros(term_count)
    if not (flags & used).any():
        return CategoryClassifier(weights, np.zeros(earlier.shape[1]), -np.inf)
    selected_terms, log_ratios = _select_discriminative_terms(
        parts, term_count, flags & used, ~flags & used
    )
    term_to_column = np.full(term_count, -1, np.int32)
    term_to_column[selected_terms] = np.arange(len(selected_terms))
    row, term, value = Entries.joined(
        part.where((term_to_column >= 0)[part.column]) for part in parts
    )
    term_features = Entries(
        row, term_to_column[term], value * log_ratios[term_to_column[term]]
    )

    dense_features = np.column_stack([earlier, np.ones(len(flags))])
    row, column = np.nonzero(dense_features)
    features = Entries.joined(
        [
            term_features,
            Entries(row, len(selected_terms) + column, dense_features[row, column]),
        ]
    )
    penalties = np.repeat(
        [TERM_PENALTY, CHAIN_PENALTY, BIAS_PENALTY],
        [len(selected_terms), earlier.shape[1], 1],
    )
    # Balance the class weights; otherwise a model with few examples would under-predict a rare category.
    positive_weight = max((~flags & used).sum() / (flags & used).sum(), 1)
    coefficients = fit_logistic(
        features, flags, used * np.where(flags, positive_weight, 1), penalties
    )
    weights[selected_terms] = coefficients[: len(selected_terms)] * log_ratios
    return CategoryClassifier(
        weights, coefficients[len(selected_terms) : -1], coefficients[-1]
    )


def _select_discriminative_terms(
    parts: list[Entries], term_count: int, *class_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that are significantly more frequent in the first of two classes, and their log-count ratios.

    Scaling by this ratio regularises informative terms less (Wang and Manning, "Baselines and bigrams", ACL
    2012), which keeps common words from outweighing rare ones in long texts.
    """
    doc_freqs = np.zeros((len(class_masks), term_count), np.int64)
    for (counts, mask), part in product(zip(doc_freqs, class_masks), parts):
        np.add.at(counts, part.column[mask[part.row]], 1)
    totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    terms = np.flatnonzero(
        (doc_freqs[0] > 1) & (doc_freqs[0] * totals[1] > doc_freqs[1] * totals[0])
    )
    doc_freqs = doc_freqs[:, terms]
    expected = doc_freqs.sum(axis=0) * totals / totals.sum()
    g_statistic = 2 * (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
        axis=0
    )
    is_significant = g_statistic >= LEAST_EVIDENCE
    rates = doc_freqs[:, is_significant] / totals + 1 / totals[0]
    return terms[is_significant], np.log(rates[0] / rates[1])
