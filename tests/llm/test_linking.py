"""Tests for tiling skewed cells, surviving executor loss and serialising task code by value."""

import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import spark_partition_id

from millwright.llm.batches import rebatch_by_group
from millwright.llm.linking import (
    assign_tiles,
    iter_tile_pairs,
    merged,
    partition_by_tile,
    with_component_id,
)
from tests.compare import assert_rows


@pytest.mark.usefixtures("unmerged_tasks")
def test_skewed_cell_pairs_are_generated_exactly_once_across_tasks(spark):
    members = spark.range(330).selectExpr(
        "id AS node", "if(id < 300, 0, id DIV 3) AS cell"
    )
    tiles = partition_by_tile(
        assign_tiles(members, ["cell"], 4, 1000), ["cell"]
    ).withColumn("task", spark_partition_id())
    pairs, pairs_per_task = [], Counter()
    for batch, offsets in rebatch_by_group(
        tiles.toArrow().to_batches(100), ["cell", "tile"]
    ):
        nodes, sides, tasks = (
            batch[name].to_numpy() for name in ("node", "side", "task")
        )
        for left, right in iter_tile_pairs(offsets, sides, 500):
            pairs += np.sort([nodes[left], nodes[right]], axis=0).T.tolist()
            pairs_per_task.update(tasks[left])
    cells = [range(300), *(range(start, start + 3) for start in range(300, 330, 3))]
    assert sorted(pairs) == [
        list(pair) for cell in cells for pair in combinations(cell, 2)
    ]
    assert max(pairs_per_task.values()) < len(pairs) / 2


def test_chain_components_survive_loss_of_shuffle_output(spark):
    nodes = spark.range(40).selectExpr(
        "id AS node", "if(id = 29, NULL, 100 - id) AS least_id"
    )
    actual = with_component_id(
        nodes, spark.range(29).selectExpr("id", "id + 1")
    ).select("node", "component_id")
    expected = [(node, 72 if node < 30 else 100 - node) for node in range(40)]
    assert_rows(actual, expected)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(actual, expected)


def test_pickled_task_code_runs_without_importing_package():
    script = """import pickle, sys, numpy
sys.modules["millwright"] = None
print(pickle.load(sys.stdin.buffer)(numpy.arange(3), numpy.array([2]), numpy.array([1])))"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(merged),
        capture_output=True,
    )
    assert result.stdout == b"[0 1 1]\n"
