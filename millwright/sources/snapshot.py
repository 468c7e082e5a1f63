"""A snapshot: a read-only folder with one `<table>.parquet` for each feed and stored table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwright import schemas
from millwright.checkpoint import make_scratch_path
from millwright.session import run_concurrently
from millwright.sources.layouts import CORE_TABLES, DEAD_LETTERS, TableSpec
from millwright.sources.store import Store

TABLES = {
    "feed_events": schemas.BROKER_FEED,
    "feed_lines": schemas.LINE_FEED,
    **{spec.name: {**spec.columns, **schemas.AUDIT_COLUMNS} for spec in CORE_TABLES},
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a snapshot table, which is a Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(folder, name)
    )


def import_tables(store: Store, folder: str, *specs: TableSpec) -> None:
    """Copy snapshot tables into a new store, preserving their `created_at` timestamps."""

    def copy_table(spec: TableSpec) -> None:
        rows = read_table(store.spark, folder, spec.name)
        store.table(spec).copy_in(
            rows.withColumn("load_id", lit("imported"))
            if spec is DEAD_LETTERS
            else rows
        )

    run_concurrently(store.spark, *(partial(copy_table, spec) for spec in specs))


def create_working_copy(spark: SparkSession, folder: str, *specs: TableSpec) -> Store:
    """Create a store in the shared scratch folder with copies of the given snapshot tables."""
    store = Store(spark, make_scratch_path(spark, "store"))
    import_tables(store, folder, *specs)
    return store
