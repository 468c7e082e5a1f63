"""Tests for licence notice detection, checked against a brute-force scan. Text around the notices is synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm import queries
from millwright.llm.license_templates import TEMPLATES, LicenseTemplate
from millwright.llm.licenses import (
    NoticeIndex,
    compute_idf,
    scan_licenses,
    build_vocabulary,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_findings(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan(*texts):
    index = NoticeIndex(
        TEMPLATES, np.ones(len(build_vocabulary(TEMPLATES))), min_score=0.7, drift=4
    )
    return [
        {notice["label"]: notice["score"] for notice in row["notices"]}
        for row in index.scan(pa.array(texts)).to_pylist()
    ]


def test_detects_every_template_verbatim():
    actual = scan(
        *(
            f"{generate_text(1)} {template.text} {generate_text(2)}"
            for template in TEMPLATES
        )
    )
    assert actual == [{template.label: 1.0} for template in TEMPLATES]


def test_fuzzy_match_requires_key_phrases_within_one_document():
    prefix = "Redistribution and use in source and binary forms, "
    suffix = "provided that all following terms are met"
    reworded, negated, low_overlap, *split_across_docs = scan(
        f"{prefix} with or without any further changes, are permitted {suffix}",
        f"{prefix} with or without modification, are not permitted {suffix}",
        f"{prefix} {generate_text(1, 4)} are permitted {generate_text(2)}",
        "Released under the",
        "MIT License",
    )
    assert reworded == {"bsd": pytest.approx(18 / 21)}
    assert [negated, low_overlap, *split_across_docs] == [{}] * 4


def test_only_the_rarest_words_are_indexed(spark):
    templates = [LicenseTemplate("own", "{the quiet} zebra licence")]
    docs = make_documents_df(
        spark,
        enumerate(
            ["the quiet licence", "The the licence", "the", "licence zebra", None]
        ),
    )
    idf = compute_idf(docs, build_vocabulary(templates))
    assert idf == pytest.approx(1 + np.log(6 / np.array([4, 2, 2, 4])))
    assert NoticeIndex(templates, idf, min_score=0.7, drift=4).wordings[
        0
    ].anchors.tolist() == [1, 2]
    with pytest.raises(ValueError, match="key phrase"):
        NoticeIndex([LicenseTemplate("own", "the quiet")], idf, min_score=0.7, drift=4)


@pytest.mark.usefixtures("tiny_batches")
def test_finds_all_occurrences_in_edge_case_texts_and_scrambled_phrases(
    spark, tmp_path
):
    rng = Random(0)
    fragments = [
        "under the",
        "MIT",
        "License",
        "Apache License,",
        "Version",
        "2.0",
        "20",
        "CC",
        "by",
        "NC",
        "é",
        "ﬁ",
        "_",
    ]
    scrambled = [
        rng.choice(" -\n").join(rng.choices(fragments, k=300)) for _ in range(100)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(scrambled),
        (0, "cc by nc " * 5000),
        (0, f"{generate_text(0, 9000)} CC_BY_NC"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.license_findings(spark, str(tmp_path)).drop("labels", "score")
    assert_rows(actual, [reference_findings(*row[:2]) for row in rows])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, [(None, "See CC BY-SA.")]))
    notice = ("cc-by-sa", TEMPLATES.index(("cc-by-sa", "{CC BY-SA}")), 1, 1.0)
    assert_rows(scan_licenses(docs), [(*docs.drop("n_words").first(), 4, [notice])])
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_corpus_findings_include_base_and_additional_labels(spark, corpus):
    actual = queries.license_findings(spark, corpus).collect()
    expected = [
        reference_findings(*row[:2])
        for row in queries.read_table(spark, corpus, "documents").collect()
    ]
    assert sorted(row[:6] for row in actual) == sorted(expected)
    assert all(
        row.base_labels in row.labels and (0.7 <= row.score <= 1) == bool(row.labels)
        for row in actual
    )
    assert {row.labels for row in actual} >= {
        "",
        "mit",
        "apache-2",
        "cc-by-nc",
        "gpl-3",
        "all-rights-reserved",
    }
