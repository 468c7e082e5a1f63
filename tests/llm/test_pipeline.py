"""End-to-end pipeline tests: stages before packing preserve the schema, and their effects reach the final output."""

from collections import Counter

import pytest

import corpus_pipeline
from millwright.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)


def run_stages_separately(spark, docs, corpus, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(f"{output_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{output_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes or name == "packing"
        results[name] = docs.orderBy(
            "_metadata.file_name", "_metadata.row_index"
        ).collect()
    return results


@pytest.mark.usefixtures("unmerged_tasks")
def test_every_stage_takes_effect(spark, corpus, tmp_path):
    docs, labels = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    non_toxic, cleaned, deduplicated, mixed, pieces = run_stages_separately(
        spark, docs, corpus, tmp_path
    ).values()

    retained_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (row.toxic, row.doc_id in retained_ids) for row in labels.collect()
    )
    assert (
        outcomes[1, True] <= 0.05 * outcomes[1, False]
        and outcomes[0, False] <= 0.01 * outcomes[0, True]
    )

    assert {row.doc_id for row in cleaned} == retained_ids
    assert all(row.n_chars == len(row.text) for row in cleaned)
    docs_per_line = Counter(
        line
        for row in cleaned
        for line in set(row.text.split("\n"))
        if len(line.strip()) >= 10
    )
    assert max(docs_per_line.values()) == 1

    assert set(deduplicated) < set(cleaned)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.85 * len(cleaned)
    )
    assert set(mixed) < set(deduplicated)
    assert set(Counter(mixed).values()) == {1, 2}

    packed_doc_ids = [
        row.doc_id
        for row in sorted(pieces, key=lambda row: row.position)
        if row.start == 0
    ]
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)
    half = len(mixed) // 2
    assert (
        Counter(packed_doc_ids[:half]) & Counter(row.doc_id for row in mixed[:half])
    ).total() > 0.9 * half


def test_every_stage_handles_edge_case_documents(spark, corpus, tmp_path):
    results = run_stages_separately(
        spark,
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        corpus,
        tmp_path,
    )
    assert [
        len(results[name]) for name in ("toxicity", "line_dedup", "simhash_near_dedup")
    ] == [13, 13, 8]
    assert {row.doc_id for row in results["packing"]} == {4, 5, 6, 7, -8, None}


def test_empty_corpus_returns_no_pieces(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
