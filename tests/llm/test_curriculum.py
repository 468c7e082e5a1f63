"""Tests for source mixing: targets against hand-computed values, and training order against the schedules."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from millwright.llm import curriculum, queries
from millwright.llm.curriculum import (
    Curriculum,
    round_robin_schedules,
    mix_sources,
    plan_mix,
    allocate_by_weight,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("total", "shares"),
    [
        (8, [5, 2, 1, 0]),
        (40, [10, 20, 10, 0]),
        (100, [10, 30, 60, 0]),
        (999, [10, 30, 90, 0]),
    ],
)
def test_source_shortfall_is_redistributed_by_weight(total, shares):
    assert allocate_by_weight(
        total, np.array([5, 2, 1, 0]), np.array([10, 30, 90, 50])
    ) == pytest.approx(shares)


def test_training_order_follows_source_schedules(spark):
    schedules = {
        "early": (1, 0, 0),
        "middle": (0, 1, 0),
        "late": (0, 0, 1),
        "steady": (1,),
    }
    docs = make_documents_df(
        spark,
        [
            (doc_id, "word", [*schedules, "unwanted"][doc_id % 5])
            for doc_id in range(10_000)
        ],
    )
    config = Curriculum(schedules, volume=0.4)
    source_order = [row.source for row in mix_sources(docs, config).collect()]
    quarter_counts = [
        [source_order[start : start + 1000].count(source) for source in schedules]
        for start in range(0, 4000, 1000)
    ]
    expected = [
        [375, 125, 0, 500],
        [125, 375, 0, 500],
        [0, 375, 125, 500],
        [0, 125, 375, 500],
    ]
    assert len(source_order) == 4000
    assert np.abs(np.subtract(quarter_counts, expected)).max() <= 2

    positions = sorted(
        position
        for row in plan_mix(docs, config).collect()
        for position in row.positions
    )
    assert np.abs(positions - np.arange(4000)).max() <= 3


@pytest.mark.usefixtures("at_scale", "unmerged_tasks")
def test_skewed_source_is_split_across_partitions_with_deterministic_results(
    spark, monkeypatch
):
    docs = make_documents_df(spark, [(doc_id, "a b", "hot") for doc_id in range(4000)])
    config = Curriculum({"hot": (1, 2)}, volume=1.5, max_epochs=2)
    first_run = (
        plan_mix(docs, config)
        .select("doc_id", "positions", spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_id for *_, partition_id in first_run).values()) < 1200
    assert Counter(len(row.positions) for row in first_run) == {1: 2000, 2: 2000}
    monkeypatch.setattr(curriculum, "_SLICES_PER_TASK", 1)
    assert_rows(
        plan_mix(docs.repartition(3), config).select("doc_id", "positions"),
        [row[:2] for row in first_run],
    )


def test_non_blank_edge_case_documents_repeat_unchanged_up_to_max_epochs(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    mixed = mix_sources(
        docs, Curriculum(round_robin_schedules((1, 3)), volume=9, max_epochs=2)
    )
    assert mixed.dtypes == docs.dtypes
    assert_rows(mixed, 2 * docs.collect()[3:])


def test_schedule_function_receives_sources_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark,
        [(0, "w " * 100, source) for source in (None, "😀", "\uffff", "a", "B", "")],
    )
    plan = plan_mix(
        docs,
        Curriculum(
            round_robin_schedules(*([weight] for weight in range(1, 7))),
            volume=21 / 600,
        ),
    )
    assert_rows(
        plan.select("source", "target"),
        zip(("", "B", "a", "\uffff", "😀", None), map(float, range(1, 7))),
    )


def test_empty_input_returns_no_rows_and_negative_weight_is_rejected(spark):
    assert mix_sources(make_documents_df(spark, []), queries.CURRICULUM).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            make_documents_df(spark, [(1, "a", "web")]), Curriculum({"web": (1, -1)})
        )


def test_each_corpus_source_is_within_half_a_document_of_its_target(spark, corpus):
    docs = queries.read_table(spark, corpus, "documents").toPandas().set_index("doc_id")
    mix = queries.curriculum_mix(spark, corpus).toPandas().join(docs, "doc_id")
    assert (mix["size"] == mix.text.map(lambda text: len(text.encode().split()))).all()
    assert set(mix.taken / mix["size"]) == {0, 1, 2}

    source_stats = mix.groupby("source").agg(
        {"target": "max", "source_size": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    weights = np.resize([5, 2, 1], len(source_stats))
    expected = np.minimum(
        weights * (source_stats.target / weights).max(), 2 * source_stats.source_size
    )
    assert source_stats.target.tolist() == pytest.approx(expected.tolist())
