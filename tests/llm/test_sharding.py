"""Tests for sharding, checked against a global sort."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, octet_length, spark_partition_id

from millwright.llm import queries, sharding
from millwright.llm.sharding import make_shard_key, shard_by_bytes, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)

KEYS = {
    "dense": "id - 7000",
    "clustered": "if(id % 3 = 0, id, if(id % 3 = 1, xxhash64(id), 9223372036854775807 - id + 2))",
}


def assert_slots_are_contiguous(rows):
    row_counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }


@pytest.mark.parametrize("shards", [1, 3, 16])
@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_shards_are_sorted_with_boundaries_within_tolerance(
    spark, monkeypatch, key, shards
):
    monkeypatch.setattr(sharding, "PROBES", 256)
    df = spark.range(20_000).selectExpr(
        f"{key} AS k", "1 + id % 7 * (id DIV 5000) AS bytes"
    )
    actual = sorted(
        shard_by_bytes(
            df, shards, key=col("k"), size=col("bytes"), tolerance=0.002
        ).collect()
    )
    assert actual == sorted(actual, key=lambda row: (row.shard, row.slot))
    assert_slots_are_contiguous(actual)
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row.bytes for row in actual]
    )
    assert (
        np.abs(
            np.cumsum(shard_sizes) / shard_sizes.mean() - np.arange(1, shards + 1)
        ).max()
        <= 0.002
    )


def test_shuffles_once_without_python_udfs_and_splits_skewed_group(spark, plan_of):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 6) AS kind")
    sharded = shard_by_bytes(
        df, 4, key=make_shard_key(col("kind"), col("id")), size=lit(1)
    )
    plan = plan_of(sharded)
    assert (plan.count("Exchange"), "Python" in plan, "Arrow" in plan) == (
        1,
        False,
        False,
    )
    actual = sharded.withColumn("task", spark_partition_id()).toPandas()
    assert actual.shard.value_counts().between(7485, 7515).all()
    assert actual.task.nunique() == 8
    assert (actual.groupby("kind").shard.nunique() > 1).sum() <= 3


def test_edge_case_rows_keep_their_columns_and_are_written_in_slot_order(
    spark, tmp_path
):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    sharded = shard_by_bytes(docs, 4, key=col("doc_id"), size=octet_length("text"))
    assert_rows(sharded.drop("shard", "slot"), docs.drop("shard").collect())
    assert_slots_are_contiguous(sharded.collect())
    write_shards(sharded, str(tmp_path / "shards"))
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_slots_for_duplicate_keys_are_independent_of_input_order(spark):
    ascending_df = spark.range(200)
    descending_df = spark.range(199, -1, -1, 3)
    first, second = (
        shard_by_bytes(df, 2, key=col("id") % 4, size=lit(1))
        for df in (ascending_df, descending_df)
    )
    assert_rows(first, second.collect())


@pytest.mark.parametrize("rows", [0, 5])
def test_handles_empty_input_and_null_keys_and_sizes(spark, rows):
    actual = shard_by_bytes(
        spark.range(rows), 16, key=lit(None), size=lit(None)
    ).collect()
    assert len(actual) == rows
    assert_slots_are_contiguous(actual)


def test_corpus_shard_sizes_are_within_one_document_of_the_mean(spark, corpus):
    actual = queries.document_shards(spark, corpus).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, corpus, "documents").collect()
    }
    assert {row.doc_id: row[1:3] for row in actual} == {
        doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()
    }
    assert_slots_are_contiguous(actual)
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row.size for row in actual], 16
    )
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(
        row.size for row in actual
    )
