"""Loads with too many keys to broadcast: incoming rows may be shuffled, but the stored table must not be."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    make_dt_interval,
    md5,
    struct,
    to_json,
)

from millwright import schemas, session, sieve
from millwright.checkpoint import checkpoint_with_metrics
from millwright.operators import hourly
from millwright.operators.table_quality import count_row_changes
from millwright.plans.ingest import ingest, upsert_events
from millwright.plans.rollup import load_with_rollup
from millwright.sources import jsonl
from millwright.sources.layouts import RAW_EVENTS
from millwright.sources.snapshot import import_tables, table_path
from millwright.streaming.feed import ingest_job
from tests.compare import assert_rows
from tests.rows import list_data_files

STORED_ROW_COUNT = 60_000
# IDs are hashes, which do not compress: a single ID column of the stored table is more than twice this size.
SMALL_BYTE_LIMIT = 12 * STORED_ROW_COUNT


@pytest.fixture(autouse=True)
def no_keys_are_small(spark):
    """Force large-scale query plans. Spark only builds a runtime filter from the stored rows if they are under 10 MB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def generate_signals(spark, start, end, value):
    """Generate synthetic signals, one per machine. A higher value gives a later ingestion timestamp."""
    column_exprs = {
        "event_id": "md5(string(id))",
        "source": "'machine_signal'",
        "machine_id": "md5(string(-1 - id))",
        "event_ts": "'2025-03-01 08:00:00'",
        "ingestion_ts": f"'2025-03-01 09:00:0{value}'",
        "metric": "'vibration'",
        "value": value,
    }
    fields = [
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in schemas.EVENT.items()
    ]
    return spark.range(start, end, 1, 1).selectExpr(*fields)


def test_semi_and_anti_joins_are_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_FILTER_BYTES", 200)
    df = spark.range(3000).selectExpr("nullif(id % 1500, 3) AS key", "id")
    keys = checkpoint_with_metrics(
        spark.range(0, 3000, 3).selectExpr("nullif(id % 1500, 3) AS key")
    )
    matching_ids = {row_id for row_id in range(0, 3000, 3) if row_id % 1500 != 3}
    unshuffled_df, shuffled_df = sieve.split_anti_join(df, keys, ["key"])
    assert_rows(sieve.semi_join(df, keys, ["key"]).select("id"), zip(matching_ids))
    assert_rows(
        sieve.semi_join(df.selectExpr("int(key) AS key", "id"), keys, ["key"]).select(
            "id"
        ),
        zip(matching_ids),
    )
    assert_rows(
        unshuffled_df.union(shuffled_df).select("id"),
        zip(set(range(3000)) - matching_ids),
    )
    assert 100 < shuffled_df.count() < 1900


def test_table_diff_does_not_shuffle_row_content(spark, bytes_shuffled_by):
    text = "array_join(transform(sequence(1, 30), part -> md5(concat(id, '-', part))), '') AS text"
    before_df = spark.range(2000).selectExpr(
        "id", text, "'x' AS a", "string(NULL) AS b", "0D AS c"
    )
    after_df = spark.range(1, 2002).selectExpr(
        "id", text, "if(id = 7, NULL, 'x') a", "if(id = 7, 'x', NULL) b", "-0D c"
    )
    changes_df = count_row_changes(before_df, after_df, ["id"], ["text", "a", "b", "c"])
    assert (
        bytes_shuffled_by(lambda: assert_rows(changes_df, [(2001, 2, 1, 1)])) < 200_000
    )


@pytest.fixture
def table(spark, store):
    store.raw_events.append(generate_signals(spark, 0, STORED_ROW_COUNT, 1))
    return store.raw_events


@pytest.fixture
def batch(spark):
    """Return a batch that updates 100 stored signals and inserts 200 new ones."""
    return generate_signals(spark, STORED_ROW_COUNT - 100, STORED_ROW_COUNT + 200, 2)


def assert_batch_upserted(table):
    counts_df = (
        table.read().groupBy("value").agg(count("*"), count_distinct("event_id"))
    )
    assert_rows(
        counts_df,
        [(1.0, STORED_ROW_COUNT - 100, STORED_ROW_COUNT - 100), (2.0, 300, 300)],
    )


def test_upsert_is_idempotent_and_does_not_shuffle_table(
    table, batch, bytes_shuffled_by
):
    for _ in range(2):
        assert bytes_shuffled_by(lambda: table.upsert(batch)) < SMALL_BYTE_LIMIT
        assert_batch_upserted(table)


def test_upsert_ignores_stale_updates_without_shuffling_table(
    store, table, batch, bytes_shuffled_by
):
    updates_df = batch.union(generate_signals(store.spark, 0, 50, 0))
    assert (
        bytes_shuffled_by(lambda: upsert_events(store, updates_df, newest_wins=True))
        < SMALL_BYTE_LIMIT
    )
    assert_batch_upserted(table)


def test_signals_in_unaffected_buckets_are_not_shuffled(
    table, batch, bytes_shuffled_by
):
    buckets_df = hourly.recompute_buckets(
        table.read(), hourly.get_affected_buckets(batch)
    ).select("sample_count", "avg_value")
    assert (
        bytes_shuffled_by(lambda: assert_rows(buckets_df, [(1, 1.0)] * 100))
        < SMALL_BYTE_LIMIT
    )


def test_load_refreshes_affected_buckets_without_shuffling_table(
    store, table, batch, bytes_shuffled_by
):
    assert bytes_shuffled_by(lambda: load_with_rollup(store, batch)) < SMALL_BYTE_LIMIT
    assert_rows(
        store.hourly.read().select("sample_count", "avg_value"), [(1, 2.0)] * 300
    )
    assert_batch_upserted(table)


def test_rewrite_limits_input_partitions_to_sortable_size(spark, store, monkeypatch):
    monkeypatch.setattr(session, "SORTABLE_BYTES", 2**20)
    original_value = spark.conf.get("spark.sql.files.maxPartitionBytes")
    num_files = 3 * spark.sparkContext.defaultParallelism
    partition_path = f"{store.root}/raw_events/event_date=2025-03-01"
    generate_signals(spark, 0, 10 * num_files, 1).write.option(
        "maxRecordsPerFile", 10
    ).parquet(partition_path)
    store.raw_events.delete_where(col("event_id") == md5(lit("0")))
    assert (store.raw_events.read().count(), len(list_data_files(partition_path))) == (
        10 * num_files - 1,
        num_files,
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_value


def test_overlapping_writes_restore_session_config(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    first = session.small_scans(spark)
    second = session.small_scans(spark)
    original_value = spark.conf.get(conf_key)
    first.__enter__()
    with pytest.raises(ConnectionError), second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == str(session.SORTABLE_BYTES)
        raise ConnectionError
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("files", [1, 6])
def test_import_shuffles_only_to_compact_small_files(
    spark, store, tmp_path, bytes_shuffled_by, files
):
    generate_signals(spark, 0, STORED_ROW_COUNT, 1).repartition(files).write.parquet(
        table_path(str(tmp_path), "raw_events")
    )
    shuffle_bytes = bytes_shuffled_by(
        lambda: import_tables(store, str(tmp_path), RAW_EVENTS)
    )
    assert files > 1 or shuffle_bytes < SMALL_BYTE_LIMIT
    assert (
        store.raw_events.read().count(),
        len(list_data_files(store.raw_events.path)),
    ) == (STORED_ROW_COUNT, 1)


def test_streaming_ingest_does_not_shuffle_table(
    spark, store, table, batch, tmp_path, bytes_shuffled_by
):
    feed_df = batch.withColumns(
        {name: col(name).cast("string") for name in schemas.EVENT_TIMESTAMP_COLUMNS}
    )
    feed_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    job = ingest_job(store, spark.readStream.schema(feed_df.schema).parquet(input_dir))
    assert bytes_shuffled_by(job.catch_up) < SMALL_BYTE_LIMIT
    assert_batch_upserted(table)


def test_jsonl_lines_round_trip_through_line_limited_gzip_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jsonl, "LINES_PER_FILE", 40)
    lines = [f' {{"event_id": "é{number}"}}' for number in range(99)] + [""]
    lines_df = spark.createDataFrame(
        [(7, line) for line in lines], schemas.to_ddl(schemas.LINE_FEED)
    ).coalesce(1)
    jsonl.write_batch_files(lines_df, str(tmp_path))
    file_contents = [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in sorted(tmp_path.glob("*=7/*.gz"))
    ]
    assert file_contents == [lines[:40], lines[40:80], lines[80:]]
    assert_rows(
        jsonl.read_feed(spark, str(tmp_path)).select("batch_id", "event_id"),
        [(7, f"é{n}") for n in range(99)],
    )


def test_file_ingest_does_not_shuffle_table(
    spark, store, table, batch, tmp_path, bytes_shuffled_by
):
    lines_df = batch.select(
        lit(1).alias("batch_id"), to_json(struct("*")).alias("json_line")
    )
    jsonl.write_batch_files(lines_df, input_dir := str(tmp_path / "inbox"))
    assert (
        bytes_shuffled_by(lambda: ingest(store, jsonl.read_feed(spark, input_dir)))
        < SMALL_BYTE_LIMIT
    )
    assert_batch_upserted(table)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_prefiltered_left_join_preserves_null_and_duplicate_keys(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(sieve, "MOST_FILTER_BYTES", 200)
    left_df = spark.range(3000).selectExpr(
        f"{key_type}(nullif(id % 1500, 3)) AS key", "id"
    )
    right = checkpoint_with_metrics(
        spark.range(0, 3000, 3).selectExpr("nullif(id % 1500, 3) AS key", "id AS other")
    )
    joined_df = sieve.left_join(left_df, right, ["key"])
    expected_df = left_df.join(right.frame, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert_rows(joined_df, expected_df.collect())


@pytest.fixture
def wide_batch(spark, monkeypatch):
    """Return 100 updates plus enough inserts for each task to fill a file, padded with long synthetic unit strings."""
    monkeypatch.setattr("millwright.sources.table.LEAST_FILE_ROWS", 200)
    unit = expr(
        "array_join(transform(sequence(1, 20), part -> md5(concat(event_id, part))), '')"
    )
    return generate_signals(
        spark, STORED_ROW_COUNT - 100, STORED_ROW_COUNT + 4000, 2
    ).withColumn("unit", unit)


def test_streaming_ingest_shuffles_large_batch_only_once(
    spark, store, table, wide_batch, tmp_path, bytes_shuffled_by
):
    feed_df = wide_batch.withColumns(
        {name: col(name).cast("string") for name in schemas.EVENT_TIMESTAMP_COLUMNS}
    )
    feed_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    single_shuffle_bytes = bytes_shuffled_by(feed_df.repartition("event_id").collect)
    job = ingest_job(store, spark.readStream.schema(feed_df.schema).parquet(input_dir))
    assert bytes_shuffled_by(job.catch_up) < 1.5 * single_shuffle_bytes
    assert_rows(
        table.read().groupBy("value").count(),
        [(1.0, STORED_ROW_COUNT - 100), (2.0, 4100)],
    )


def test_upsert_appends_new_keys_and_shuffles_only_small_partitions(
    table, wide_batch, bytes_shuffled_by
):
    is_late = col("event_id").startswith("00")
    new_df = wide_batch.withColumn("event_id", md5("event_id")).repartition(4)
    new_df = checkpoint_with_metrics(
        new_df.withColumn(
            "event_ts", col("event_ts") - make_dt_interval(is_late.cast("int"))
        )
    ).frame
    single_shuffle_bytes = bytes_shuffled_by(new_df.repartition("event_id").collect)
    existing_files = list_data_files(table.path)
    assert bytes_shuffled_by(lambda: table.upsert(new_df)) < single_shuffle_bytes / 2
    partition_dirs = sorted(
        name.split("/")[0] for name in list_data_files(table.path) - existing_files
    )
    assert partition_dirs == ["event_date=2025-02-28"] + ["event_date=2025-03-01"] * 4
    assert_rows(
        table.read().groupBy("value").count(), [(1.0, STORED_ROW_COUNT), (2.0, 4100)]
    )


def test_rewritten_partitions_use_zstd_compression(table, batch):
    table.upsert(batch)
    footers = [
        pq.read_metadata(f"{table.path.removeprefix('file:')}/{name}")
        for name in list_data_files(table.path)
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_import_with_few_outlier_dates_does_not_shuffle_table(
    spark, store, tmp_path, bytes_shuffled_by
):
    generate_signals(spark, 0, STORED_ROW_COUNT, 1).write.parquet(
        path := table_path(str(tmp_path), "raw_events")
    )
    for row_id, ts in enumerate(
        ["2000-01-01", "2000-01-01", "2000-01-02", None], STORED_ROW_COUNT
    ):
        outlier_df = generate_signals(spark, row_id, row_id + 1, 1).withColumn(
            "event_ts", lit(ts).cast("timestamp_ntz")
        )
        outlier_df.write.mode("append").parquet(path)
    assert (
        bytes_shuffled_by(lambda: import_tables(store, str(tmp_path), RAW_EVENTS))
        < SMALL_BYTE_LIMIT
    )
    daily_counts_df = (
        store.raw_events.read().groupBy(col("event_date").cast("string")).count()
    )
    assert_rows(
        daily_counts_df,
        [
            ("2025-03-01", STORED_ROW_COUNT),
            ("2000-01-01", 2),
            ("2000-01-02", 1),
            (None, 1),
        ],
    )
    assert len(list_data_files(store.raw_events.path)) == 4


def test_file_ingest_shuffles_large_feed_only_once(
    spark, store, table, wide_batch, tmp_path, bytes_shuffled_by
):
    lines_df = wide_batch.select(
        lit(1).alias("batch_id"), to_json(struct("*")).alias("json_line")
    )
    jsonl.write_batch_files(lines_df, input_dir := str(tmp_path / "inbox"))
    single_shuffle_bytes = bytes_shuffled_by(wide_batch.repartition("event_id").collect)
    assert (
        bytes_shuffled_by(lambda: ingest(store, jsonl.read_feed(spark, input_dir)))
        < 1.5 * single_shuffle_bytes
    )
    assert_rows(
        table.read().groupBy("value").count(),
        [(1.0, STORED_ROW_COUNT - 100), (2.0, 4100)],
    )
