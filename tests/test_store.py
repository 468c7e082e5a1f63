"""Tests for tables and stores: upserts, range replacement, and failure recovery."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from millwright import schemas
from millwright.sources.keyed import KeyedTable, stored
from millwright.sources.store import Store
from tests.compare import assert_rows
from tests.rows import list_data_files, make_events_df, frame, make_work_order, signal


def make_signal_on_day(day, event_id, value=1.0, **fields):
    return signal(datetime(2025, 3, day), value, event_id=event_id, **fields)


def assert_stored_events(table, **expected):
    """Assert that both the catalog table and the Parquet files under the store root hold exactly these events."""
    root = Path(table.path.removeprefix("file:")).parent
    assert_rows(
        table.spark.table(table.name).select("event_id", "value"), expected.items()
    )
    rows_on_disk = [
        row
        for name in list_data_files(str(root))
        for row in pq.ParquetFile(root / name).read().to_pylist()
    ]
    assert sorted(
        (row["event_id"], row["value"]) for row in rows_on_disk if "value" in row
    ) == sorted(expected.items())


def list_day_partitions(table):
    return sorted(
        path.name[-2:]
        for path in Path(table.path.removeprefix("file:")).glob("event_date=*")
    )


@pytest.fixture
def table(spark, store) -> KeyedTable:
    store.raw_events.append(
        make_events_df(
            spark,
            make_signal_on_day(1, "a", unit="mm/s"),
            make_signal_on_day(2, "b"),
            make_signal_on_day(3, "c"),
        )
    )
    return store.raw_events


def test_upsert_replaces_whole_rows_and_updates_created_at(spark, table):
    original_created_at = dict(table.read().select("event_id", "created_at").collect())
    assert (
        table.upsert(
            make_events_df(
                spark, make_signal_on_day(1, "a", 2.0), make_signal_on_day(1, "d", 3.0)
            )
        )
        == 2
    )
    assert_stored_events(table, a=2.0, b=1.0, c=1.0, d=3.0)
    rows_by_id = {row.event_id: row for row in table.read().collect()}
    assert rows_by_id["a"].unit is None
    assert rows_by_id["a"].created_at > original_created_at["a"]
    assert rows_by_id["b"].created_at == original_created_at["b"]


def test_inserts_and_skipped_updates_do_not_rewrite_files(spark, table):
    files_before = list_data_files(table.path)
    table.upsert(
        make_events_df(spark, make_signal_on_day(1, "d"), make_signal_on_day(4, "e"))
    )
    assert (
        table.upsert(
            make_events_df(spark, make_signal_on_day(1, "a", 0.5)),
            when=col("value") > stored("value"),
        )
        == 0
    )
    assert len(list_data_files(table.path) - files_before) == 2
    assert files_before < list_data_files(table.path)
    assert_stored_events(table, a=1.0, b=1.0, c=1.0, d=1.0, e=1.0)


def test_conditional_update_changes_only_specified_columns(spark, table):
    batch_df = make_events_df(
        spark,
        make_signal_on_day(9, "a", 5.0),
        make_signal_on_day(9, "b", 0.5),
        make_signal_on_day(9, "d", 0.5),
    )
    new_value = col("value")
    stored_value = stored("value")
    assert (
        table.upsert(
            batch_df,
            when=new_value > stored_value,
            update={"value": new_value + stored_value},
        )
        == 2
    )
    assert_stored_events(table, a=6.0, b=1.0, c=1.0, d=0.5)
    assert_rows(
        table.read().where("event_id = 'a'").select("unit", "event_date"),
        [("mm/s", date(2025, 3, 1))],
    )


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.put])
def test_empty_batch_is_noop_and_missing_key_column_raises(spark, store, table, write):
    files_before = list_data_files(store.root)
    assert write(table, make_events_df(spark)) == 0
    with pytest.raises(ValueError, match="event_id"):
        write(table, make_events_df(spark, make_signal_on_day(1, "a")).drop("event_id"))
    assert list_data_files(store.root) == files_before


def test_append_cannot_bypass_key_uniqueness(spark, table):
    with pytest.raises(ValueError, match="upsert"):
        table.append(make_events_df(spark, make_signal_on_day(1, "a")))


def test_upsert_conforms_batch_to_table_schema(spark, table):
    table.upsert(
        make_events_df(spark, make_signal_on_day(1, "a"))
        .withColumns({"value": lit(7), "unknown": lit(True)})
        .drop("unit")
    )
    assert dict(table.rows().dtypes) == schemas.EVENT
    assert_stored_events(table, a=7.0, b=1.0, c=1.0)


def test_upsert_across_partitions_drops_empty_partitions_and_preserves_other_files(
    spark, table
):
    unaffected_files = {
        name for name in list_data_files(table.path) if "2025-03-01" not in name
    }
    table.upsert(
        make_events_df(
            spark, make_signal_on_day(2, "a", 2.0), make_signal_on_day(4, "d")
        )
    )
    assert list_day_partitions(table) == ["02", "03", "04"]
    assert unaffected_files <= list_data_files(table.path)
    assert_rows(
        spark.read.parquet(table.path).select("event_id", "value"),
        dict(a=2.0, b=1.0, c=1.0, d=1.0).items(),
    )


@pytest.mark.parametrize("only_higher", [False, True])
def test_interrupted_upsert_recovers_on_retry(spark, table, monkeypatch, only_higher):
    batch_df = make_events_df(
        spark, make_signal_on_day(2, "a", 2.0), make_signal_on_day(4, "d")
    )
    original_rewrite = table._rewrite
    condition = col("value") > stored("value") if only_higher else None

    def rewrite_and_fail(*args):
        original_rewrite(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_rewrite", rewrite_and_fail)
        table.upsert(batch_df, when=condition)
    for _ in range(2):
        table.upsert(batch_df, when=condition)
        assert_stored_events(table, a=2.0, b=1.0, c=1.0, d=1.0)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_expr = when(col("event_id") == "b", raise_error("broken")).otherwise(9.0)
    with pytest.raises(SparkRuntimeException, match="broken"):
        table.put(
            make_events_df(
                spark, make_signal_on_day(1, "a"), make_signal_on_day(2, "b")
            )
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert_stored_events(table, a=1.0, b=1.0, c=1.0)


def test_retried_tasks_write_and_count_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    batch_df = make_events_df(
        spark, make_signal_on_day(1, "a", 2.0), make_signal_on_day(4, "d")
    ).repartition(2)
    assert table.put(batch_df.mapInArrow(fail_first_attempt, batch_df.schema)) == 2
    assert_stored_events(table, a=2.0, b=1.0, c=1.0, d=1.0)


@pytest.mark.parametrize("broadcast", [True, False])
def test_random_writes_match_reference_dict(spark, store, request, broadcast):
    if not broadcast:
        request.getfixturevalue("at_scale")
    rng, table, expected = Random(broadcast), store.raw_events, {}
    for step in range(8):
        values = {
            key: float(rng.randrange(-3, 9)) for key in rng.sample("abcdefghij", 6)
        }
        batch_df = make_events_df(
            spark,
            *(make_signal_on_day(rng.randint(1, 4), *item) for item in values.items()),
        )
        if step % 2:
            table.put(batch_df, delete=col("value") < 0)
            expected = {
                key: value
                for key, value in (expected | values).items()
                if values.get(key, 0) >= 0
            }
        else:
            table.upsert(batch_df, when=col("value") > stored("value"))
            expected |= {
                key: max(value, expected.get(key, value))
                for key, value in values.items()
            }
        assert_stored_events(table, **expected)


def test_replace_and_delete_keep_rows_where_predicate_is_null(spark, table):
    table.upsert(
        make_events_df(
            spark, make_signal_on_day(3, "d", 5.0), make_signal_on_day(3, "e", None)
        )
    )
    assert (
        table.replace_where(
            col("value") > 2, make_events_df(spark, make_signal_on_day(7, "f", 3.0))
        )
        == 1
    )
    assert_stored_events(table, a=1.0, b=1.0, c=1.0, e=None, f=3.0)
    table.delete_where(col("value") < 2)
    assert_stored_events(table, e=None, f=3.0)
    table.delete_where(lit(True))
    assert_stored_events(table)
    assert list_day_partitions(table) == []


def test_store_reopens_from_directory_without_catalog_entries(spark, store, table):
    table.upsert(make_events_df(spark, make_signal_on_day(1, "a", 2.0)))
    store.dead_letters.append(
        frame(spark, {"load_id": "string"}, [{"load_id": "007/a b=c"}])
    )
    for name in (table.name, store.dead_letters.name):
        spark.sql(f"DROP TABLE {name}")

    reopened = Store(spark, store.root)
    assert_stored_events(reopened.raw_events, a=2.0, b=1.0, c=1.0)
    assert_rows(reopened.dead_letters.read().select("load_id"), [("007/a b=c",)])


def test_sql_reads_upserted_rows_and_binds_parameters(spark, store, table):
    table.upsert(
        make_events_df(
            spark,
            make_work_order("08:00", "W-1", event_id="a", machine_id="' OR '' = '"),
        )
    )
    statement = "SELECT event_id FROM {raw_events} WHERE machine_id = :machine"
    assert_rows(store.sql(statement, {"machine": "' OR '' = '"}), [("a",)])
    assert_rows(store.sql(statement, {"machine": "M-1"}), [("b",), ("c",)])
