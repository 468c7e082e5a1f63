"""Tests for the toxicity classifier chain on held-out texts. The small corpora use made-up abusive words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from millwright.llm import queries, toxicity
from millwright.llm.logistic import Entries, fit_logistic, sigmoid
from millwright.llm.style import STYLE_FEATURES, extract_style_features
from millwright.llm.toxicity import (
    drop_toxic,
    fit_chain,
    score_toxicity,
    train_classifier_chain,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_toxic_texts(seeds):
    """Generate texts with insult and threat labels. A threat requires both an insult and a weapon word."""
    texts, labels = [], []
    for seed in seeds:
        rng = Random(seed)
        has_insult = rng.random() < 0.3
        has_weapon = rng.random() < 0.3
        texts.append(
            " ".join(
                [
                    generate_text(seed, 30),
                    *["Grubwyx"] * 2 * has_insult,
                    *["cudgzry"] * 2 * has_weapon,
                ]
            )
        )
        labels.append([has_insult, has_insult and has_weapon])
    return pa.array(texts), np.array(labels, float)


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((500, 4))
    sample_weights = rng.integers(0, 3, 500)
    labels = rng.random(500) < sigmoid(features @ [2, -1, 0, 0.5])
    weights = fit_logistic(
        Entries(*np.nonzero(features), features.ravel()),
        labels,
        sample_weights,
        np.ones(4),
    )
    assert (
        np.abs(
            features.T @ (sample_weights * (sigmoid(features @ weights) - labels))
            + weights
        ).max()
        < 0.05
    )


def test_downstream_classifier_uses_upstream_predictions():
    chain = fit_chain(*make_toxic_texts(range(600)), ["insult", "threat"], folds=4)
    texts, labels = make_toxic_texts(range(1000, 1500))
    assert ((chain.predict(texts) > 0.5) == labels).mean(axis=0).min() >= 0.98
    assert chain.links[1].earlier[0] > 0


def test_downstream_classifier_trains_on_out_of_fold_predictions(monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_EVIDENCE", 0)
    texts = pa.array([generate_text(seed, 200) for seed in range(300)])
    random_labels = np.random.default_rng(0).integers(0, 2, 300)
    fit_link, captured_scores = toxicity._fit_link, []

    def spy_fit_link(entries, term_count, upstream_scores, labels, train_mask):
        captured_scores.append(upstream_scores)
        return fit_link(entries, term_count, upstream_scores, labels, train_mask)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    chain = fit_chain(
        texts,
        np.column_stack([random_labels, random_labels]).astype(float),
        ["first", "second"],
        folds=4,
    )
    assert ((chain.predict(texts)[:, 0] > 0.5) == random_labels).mean() > 0.9
    assert ((captured_scores[-1][:, 0] > 0.5) == random_labels).mean() < 0.6


def test_style_features_use_per_text_ratios():
    texts = pa.array([None, "so so so", "so", "", "Abcdefghij", "a###", ""])
    features = extract_style_features(
        texts, np.array([0, 0, 0, 0, 1, 2]), np.array([0, 0, 3, 4, 4, 5, 6, 6])
    )
    repeats, symbols = (
        [name for name in STYLE_FEATURES if name.startswith(prefix)]
        for prefix in ("repeats", "symbols")
    )
    assert [np.array(STYLE_FEATURES)[row].tolist() for row in features] == [
        [],
        repeats,
        [],
        [],
        ["capitals>0.05"],
        symbols,
        [],
    ]


def test_learns_category_from_style_features_alone():
    texts = pa.array(
        [
            generate_text(seed).upper() if seed % 5 == 0 else generate_text(seed)
            for seed in range(400)
        ]
    )
    labels = (np.arange(400) % 5 == 0)[:, None]
    chain = fit_chain(texts[:200], labels[:200].astype(float), ["shouting"], folds=4)
    assert ((chain.predict(texts[200:]) > 0.5) == labels[200:]).all()


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_chain", lambda texts, *_: texts)
    docs = make_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(500)]
    )
    labels = docs.select("doc_id", lit(1).alias("toxic"))
    assert len(train_classifier_chain(docs, labels, ["toxic"], sample_rows=30)) == 30
    assert len(train_classifier_chain(docs, labels, ["toxic"], sample_bytes=205)) == 20


@pytest.mark.usefixtures("tiny_batches")
def test_keeps_edge_cases_and_drops_toxic_documents_of_any_length(spark):
    texts, label_matrix = make_toxic_texts(range(200))
    labels = [(100 + i, int(label)) for i, label in enumerate(label_matrix[:, 0])]
    labels = spark.createDataFrame(
        [*labels, *labels[:9], (None, 1), (1, 1), (4, None), (2, 0)],
        "doc_id long, row int",
    )
    chain = train_classifier_chain(
        make_documents_df(
            spark, [*enumerate(texts.to_pylist(), 100), *EDGE_CASE_DOCUMENTS]
        ),
        labels,
        ["row"],
    )
    toxic_rows = [
        (None, "GRUBWYX!"),
        (20, "such grubwyxes"),
        (21, f"{generate_text(0, 20_000)} {'grubwyx ' * 200}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + toxic_rows)
    )
    assert [row.is_toxic for row in score_toxicity(docs, chain).collect()] == [
        False
    ] * len(EDGE_CASE_DOCUMENTS) + [True] * 3
    assert_rows(drop_toxic(docs, chain), docs.collect()[:-3])


def test_empty_labels_flag_nothing_and_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    chain = train_classifier_chain(
        docs, spark.createDataFrame([], "doc_id long, a int, b int"), ["a", "b"]
    )
    assert drop_toxic(docs, chain).count() == len(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(make_documents_df(spark, []), chain).collect() == []


def test_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_snapshot, tmp_path
):
    labels = queries.read_table(spark, large_snapshot, "labels")
    labels.where("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_snapshot}/documents.parquet")
    held_out_df = queries.toxicity_scores(spark, str(tmp_path)).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    scores = held_out_df.toPandas()
    # Some junk documents are labelled toxic despite having no toxic words, so measure recall on readable texts only.
    assert scores.query("toxic == 1 and quality == 1").is_toxic.mean() >= 0.99
    assert scores.query("toxic == 0").is_toxic.mean() <= 0.005
    assert (scores.query("quality == 0").junk_probability > 0.5).mean() >= 0.97
    assert (scores.query("quality == 1").junk_probability > 0.5).mean() <= 0.005


def test_concatenated_non_toxic_texts_stay_non_toxic(spark, corpus):
    docs, labels = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    non_toxic_texts = (
        docs.join(labels.where("toxic = 0"), "doc_id")
        .toPandas()
        .groupby("lang")
        .text.agg("\n".join)
    )
    long_texts = pa.array(
        [text * (1 + 5_000_000 // len(text)) for text in non_toxic_texts]
    )
    assert (
        queries.train_toxicity_chain(spark, corpus).predict(long_texts)[:, 1].max()
        < 0.25
    )
