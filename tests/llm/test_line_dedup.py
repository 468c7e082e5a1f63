"""Tests for line deduplication, checked against hand-computed results."""

import pytest

from millwright.llm import queries
from millwright.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    with_conflicting_columns,
)

FOOTER = "Ten chärs."


def assert_cleaned_text(spark, cases, **options):
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    expected = with_conflicting_columns(
        make_documents_df(spark, [(case[0], case[-1]) for case in cases])
    )
    cleaned = drop_repeated_lines(docs, **options)
    assert cleaned.dtypes == docs.dtypes
    assert_rows(cleaned, expected.collect())


@pytest.mark.usefixtures("at_scale")
def test_duplicate_line_meeting_min_length_is_kept_only_in_first_document(spark):
    cases = [
        (1, f"{FOOTER}\n{FOOTER}\nnine chär"),
        (2, f"a\n\t{FOOTER.lower()} \v\r\nb\n\nnine chär\n", "a\nb\n\nnine chär\n"),
        (3, f"{FOOTER.upper()}\n\xa0{FOOTER}"),
        *[(4, f"only under one id\n{FOOTER}", "only under one id")] * 2,
        (4, f"{FOOTER}\nonly under one id", "only under one id"),
        (5, FOOTER, ""),
        (6, None),
        (7, ""),
        *[(None, f"without any id\n{FOOTER}", "without any id")] * 2,
    ]
    assert_cleaned_text(spark, cases)


def test_keep_first_false_drops_all_occurrences_of_lines_meeting_min_documents(spark):
    cases = [(1, "x\ny\ny", "y\ny"), (2, "y\nx", "y"), (None, "X", "")]
    assert_cleaned_text(spark, cases, min_documents=3, min_length=1, keep_first=False)


def test_long_document_is_rebuilt_without_python_udfs(spark, plan_of):
    lines = [f"line number {number}" for number in range(60_000)]
    cleaned = drop_repeated_lines(
        make_documents_df(spark, enumerate(map("\n".join, [lines[::2], lines]))),
        counted=True,
    )
    second_doc = cleaned.where("doc_id = 1").select("text", "n_lines", "n_dropped")
    assert_rows(second_doc, [("\n".join(lines[1::2]), 60_000, 30_000)])
    assert "Python" not in plan_of(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert_cleaned_text(spark, [])


def test_corpus_query_matches_reference_sql(spark, corpus):
    actual = queries.repeated_line_losses(spark, corpus)
    assert_matches_sql(actual, corpus, "documents", queries.REPEATED_LINE_LOSSES_SQL)
