"""A Parquet table that is written by appending or by overwriting whole partitions."""

import math
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, spark_partition_id, when

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import utc_now
from millwright.functions.values import is_true
from millwright.schemas import to_ddl
from millwright.session import small_scans
from millwright.sources import files
from millwright.sources.layouts import TableSpec

# Rebalance a partition if most of its rows would otherwise be written to files with fewer rows than this.
LEAST_FILE_ROWS = 50_000


class Table:
    """A store table, registered in the Spark catalog by `create`. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, layout: TableSpec, database: str, root: str
    ):
        self.spark = spark
        self.layout = layout
        self.name = f"`{database}`.`{layout.name}`"
        self.path = f"{root}/{layout.name}"

    def create(self) -> None:
        """Register the table in the catalog if it does not exist, preserving any existing data files."""
        files.make_folder(self.spark, self.path)
        self.spark.sql(self._declaration(), args={"path": self.path})
        if self._partitions():
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Read the table, including its metadata columns. The DataFrame is valid until the next write."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def rows(self) -> DataFrame:
        """Read the table without its metadata columns."""
        return self.read().select(*self.layout.columns)

    def append(self, df: DataFrame) -> int:
        """Append rows without reading the table and return the row count. Preserves `created_at` if `df` has it."""
        return self._insert(self._typed(df), overwrite=False)

    def copy_in(self, df: DataFrame) -> int:
        """Append rows read directly from files, shuffling only the partitions that would produce small files."""
        bulk_df, fragmented_df = self._bulk_and_scattered(self._typed(df))
        return self._insert(
            bulk_df.union(self._spread(fragmented_df)), overwrite=False, spread=False
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df`, or the whole table if unpartitioned. Return the written row count."""
        return self._insert(self._typed(df.drop("created_at")), overwrite=True)

    def replace_where(self, condition: Column, df: DataFrame) -> int:
        """Replace the rows matching `condition` with `df` and return its row count. All rows in `df` must match too."""
        incoming = checkpoint_with_metrics(
            self._typed(df.drop("created_at")),
            partitions=collect_set(self._partition_name()),
        )
        existing_df = self.read()
        partitions = self._partitions_of(existing_df.where(condition)) | set(
            incoming.facts["partitions"]
        )
        self._rewrite(
            partitions,
            existing_df.where(~is_true(condition)).union(self._spread(incoming.frame)),
        )
        return incoming.rows

    def delete_where(self, condition: Column) -> None:
        """Delete the rows matching `condition`, rewriting only the affected partitions."""
        existing_df = self.read()
        self._rewrite(
            self._partitions_of(existing_df.where(condition)),
            existing_df.where(~is_true(condition)),
        )

    def _declaration(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({self.layout.partition})" if self.layout.partition else ""
        )
        return f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.layout.stored_columns)})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')
            LOCATION :path {partition_clause}"""

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast and reorder columns to match the table schema. Missing columns are derived where possible, else null."""
        layout = self.layout
        if missing_keys := [name for name in layout.key if name not in df.columns]:
            raise ValueError(
                f"A batch for {layout.name} lacks the key column(s) {', '.join(missing_keys)}."
            )
        expressions = dict.fromkeys(layout.stored_columns, "NULL")
        expressions["created_at"] = f"'{utc_now():%Y-%m-%d %H:%M:%S.%f}'"
        expressions |= {name: name for name in df.columns}
        expressions |= {
            name: column.expression for name, column in layout.derived.items()
        }
        casts = [
            f"CAST({expressions[name]} AS {data_type}) AS {name}"
            for name, data_type in layout.stored_columns.items()
        ]
        return df.selectExpr(*casts, *extra_columns)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that a write produces fewer, larger files."""
        return (
            df.hint("rebalance", self.layout.partition) if self.layout.partition else df
        )

    def _bulk_and_scattered(
        self, df: DataFrame, most_rows: float = math.inf
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that can be written without a shuffle and rows to rebalance with `_spread`.

        A partition skips the shuffle if at least half of its rows would be written to large files, so a few rows in
        other tasks or partitions never force a shuffle of the bulk of the data.
        """
        if most_rows < LEAST_FILE_ROWS or not self.layout.partition:
            return df.limit(0), df
        task_counts_df = (
            df.withColumn("_task", spark_partition_id())
            .groupBy("_task", self.layout.partition)
            .count()
        )
        large_file_share = F.sum(
            when(col("count") >= LEAST_FILE_ROWS, col("count"))
        ) / F.sum("count")
        shares_df = task_counts_df.groupBy(self.layout.partition).agg(
            large_file_share.alias("_share")
        )
        with small_scans(self.spark):
            bulk_partitions = self._partitions_of(shares_df.where("_share >= 0.5")) - {
                None
            }
        if not bulk_partitions:
            return df.limit(0), df
        is_bulk = is_true(self._is_in(bulk_partitions))
        return df.where(is_bulk), df.where(~is_bulk)

    def _write(self, df: DataFrame, *, overwrite: bool) -> None:
        sort_columns = self.layout.sort or self.layout.key
        sorted_df = (
            df.sortWithinPartitions(self.layout.partition, *sort_columns)
            if sort_columns
            else df
        )
        with small_scans(self.spark):
            sorted_df.write.insertInto(self.name, overwrite)
        # Streaming queries write through a cloned session, which would leave this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _insert(
        self, typed_df: DataFrame, *, overwrite: bool, spread: bool = True
    ) -> int:
        df = self._spread(typed_df) if spread else typed_df
        observation = Observation()
        self._write(
            df.observe(observation, expr("count(*) AS rows")), overwrite=overwrite
        )
        return observation.get["rows"]

    def _rewrite(self, partitions: set[str], df: DataFrame) -> None:
        """Overwrite the given partitions with their rows from `df`. Spark commits them after the last task finishes."""
        if not partitions:
            return
        partition_column = self.layout.partition
        observation = Observation()
        filtered_df = df.where(self._is_in(partitions))
        observed_df = filtered_df.observe(
            observation,
            collect_set(partition_column).cast("array<string>").alias("names"),
        )
        self._write(observed_df, overwrite=True)

        # Dynamic partition overwrite skips partitions with no remaining rows, so clear those with a static overwrite.
        null_values = ", ".join(
            "NULL" for name in self.layout.stored_columns if name != partition_column
        )
        for value in sorted(partitions - set(observation.get["names"])):
            partition_spec = f"PARTITION ({partition_column} = :value)"
            args = {"value": value}
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {null_values} WHERE false",
                args=args,
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}", args=args
            )

    def _partition_name(self) -> Column:
        return col(self.layout.partition).cast("string")

    def _is_in(self, partitions: Iterable[str]) -> Column:
        return self._partition_name().isin(sorted(partitions))

    def _partitions_of(self, df: DataFrame) -> set[str]:
        partitions_df = (
            df.select(self.layout.partition).distinct().select(self._partition_name())
        )
        return {name for (name,) in partitions_df.collect()}

    def _partitions(self) -> set[str]:
        prefix = f"{self.layout.partition}="
        names = files.list_folder(self.spark, self.path)
        return {
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        }
