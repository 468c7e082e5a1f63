"""Scalability tests for query plans, skew handling, and checkpointing to shared storage."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from millwright.checkpoint import (
    checkpoint_with_metrics,
    make_scratch_path,
    get_checkpoint_dir,
)
from millwright.functions.time import timestamp_ntz_lit
from millwright.operators import hourly, metadata, quantiles, skew
from millwright.operators.dedup import deduplicate_by_ingestion_time
from millwright.operators.edges import derive_edges
from millwright.operators.events import filter_since
from millwright.operators.machines import get_top_machines
from millwright.operators.time_joins import as_of_lookup
from millwright.operators.timeline import RunningAggregate, Timeline
from millwright.operators.traversal import compute_reachability
from millwright.sources.snapshot import read_table
from tests.compare import assert_rows
from tests.rows import at, make_events_df, frame, signal


@pytest.fixture
def table(spark, store):
    """Return an event table in which one event has been corrected by an upsert."""
    store.raw_events.append(
        make_events_df(spark, signal("2025-03-01 08:00", event_id="a"), signal("08:00"))
    )
    store.raw_events.upsert(make_events_df(spark, signal("09:00", event_id="a")))
    return store.raw_events


def test_filters_and_column_pruning_are_pushed_down(table, plan_of):
    plan = plan_of(get_top_machines(table.read(), now=at("12:00")), "formatted")
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-03-29", plan)
    assert (
        plan.count("EqualTo(metric,vibration)")
        == plan.count("GreaterThanOrEqual(event_ts,")
        == 1
    )
    assert "sensor_id" not in plan
    assert "TakeOrderedAndProject" in plan


def test_ingestion_time_filter_skips_old_signals_at_scan(spark, store):
    store.raw_events.append(
        make_events_df(
            spark, signal("08:00"), *(signal("2025-03-01 08:00") for _ in range(9))
        )
    )
    recent_df = filter_since(
        store.raw_events.read(), timestamp_ntz_lit(at("06:00")), "ingestion_ts"
    )
    assert len(recent_df.collect()) == 1
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_small_batch_is_matched_without_shuffling_table(spark, table, plan_of):
    plan = plan_of(table.match(make_events_df(spark, signal("10:00"))))
    assert (
        "Exchange"
        not in plan[
            re.search("BroadcastHashJoin.*LeftSemi", plan).end() : plan.index(
                "FileScan"
            )
        ]
    )
    assert "Join" not in plan_of(table.read())


@pytest.mark.usefixtures("at_scale")
def test_only_dirty_buckets_are_aggregated_even_without_broadcast(table, plan_of):
    plan = plan_of(
        hourly.recompute_buckets(table.read(), hourly.find_dirty_buckets(table.read()))
    )
    assert plan.rindex("partial_avg") < plan.index("LeftSemi") < plan.index("FileScan")
    assert "Broadcast" not in plan


def test_derive_edges_uses_one_scan_and_one_shuffle(spark, small_snapshot, plan_of):
    plan = plan_of(derive_edges(read_table(spark, small_snapshot, "raw_events")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "report", [metadata.signals_in_context, metadata.line_tag_mismatches]
)
def test_metadata_enrichment_uses_one_scan_and_no_sort(
    spark, small_snapshot, plan_of, report
):
    plan = plan_of(report(read_table(spark, small_snapshot, "raw_events")))
    assert (plan.count("FileScan"), plan.count("Sort")) == (1, 0)


@pytest.mark.usefixtures("at_scale", "unmerged_tasks")
def test_as_of_lookup_distributes_skewed_key_across_tasks(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id)) AS key",
        "TIMESTAMP_NTZ '2025-03-30' + id * INTERVAL 1 SECOND AS time",
    )
    result_df = as_of_lookup(
        skewed_df,
        skewed_df.where("id % 10 = 0").withColumnRenamed("id", "fact"),
        "key",
        "time",
    )
    is_correct = expr("fact <=> if(key = 'hot', id - id % 10, NULL)")
    task_counts = (
        result_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(is_correct))
        .collect()
    )
    assert sum(count for _, count in task_counts) == 40_000
    assert max(count for _, count in task_counts) < 8_000


def test_rows_are_partially_deduplicated_before_shuffle(spark, small_snapshot, plan_of):
    plan = plan_of(
        deduplicate_by_ingestion_time(read_table(spark, small_snapshot, "raw_events"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("unmerged_tasks")
@pytest.mark.parametrize("seconds_apart", [1, 0], ids=["running clock", "stuck clock"])
def test_running_aggregate_distributes_skewed_key_across_tasks(spark, seconds_apart):
    row_count = 4 * skew.BUSY_ROWS
    skewed_df = spark.range(row_count).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 1000)) AS key",
        f"TIMESTAMP_NTZ '2025-03-30' + id * INTERVAL {seconds_apart} SECOND AS time",
        "1 AS position",
    )
    numbered_df = Timeline.of(skewed_df, ["key"], "time", tie="id").accumulate(
        skewed_df, {"position": RunningAggregate(F.sum)}
    )
    is_correct = expr("position = id DIV if(key = 'hot', 2, 1000) + 1")
    task_counts = (
        numbered_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(is_correct))
        .collect()
    )
    assert sum(count for _, count in task_counts) == row_count
    assert max(count for _, count in task_counts) < 0.2 * row_count


@pytest.mark.usefixtures("at_scale")
def test_binned_quantiles_match_full_sort(spark):
    rng = Random(3)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)
        ],
        "narrow": [1e9 + rng.randrange(50) for _ in range(1000)],
        "single": [-5e-324],
    }
    df = frame(
        spark,
        {"key": "string", "x": "double"},
        [{"key": key, "x": x} for key in groups for x in groups[key]],
    )
    percentiles = (1, 50, 99, 100)
    result_df = quantiles.compute_order_statistics(
        df, ["key"], "x", {f"p{p}": quantiles.nearest_rank(p) for p in percentiles}
    )
    assert_rows(
        result_df,
        [
            (key, *(sorted(values)[(p * len(values) - 1) // 100] for p in percentiles))
            for key, values in groups.items()
        ],
    )


def test_broadcast_eligibility_uses_measured_size(spark):
    assert checkpoint_with_metrics(
        spark.range(1000).selectExpr("string(id) AS text")
    ).is_small()
    assert not checkpoint_with_metrics(
        spark.range(1000).selectExpr("repeat('x', 20000) AS text")
    ).is_small()
    assert not checkpoint_with_metrics(
        spark.range(1000).selectExpr("array(repeat('x', 20000)) AS texts")
    ).is_small()
    assert checkpoint_with_metrics(
        spark.range(1000).selectExpr("id", "repeat('x', 20000) AS text")
    ).is_small("id")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed = checkpoint_with_metrics(spark.range(5), highest=F.max("id"))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert (checkpointed.rows, checkpointed.facts) == (5, {"highest": 4})
    assert Path(make_scratch_path(spark, "test")).parent == checkpoint_dir


def test_iterative_result_survives_loss_of_shuffle_output_and_cache(
    spark, awkward_snapshot
):
    pairs_df = compute_reachability(
        read_table(spark, awkward_snapshot, "context_edges")
    )
    expected = pairs_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_rows(pairs_df.select("*"), expected)


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
