"""A store: one folder of Parquet tables, registered as one database in Spark's catalog."""

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from millwright.sources import files, layouts
from millwright.sources.keyed import KeyedTable
from millwright.sources.layouts import TableSpec
from millwright.sources.table import Table


class Store:
    """Open or create the store at `root`. Only the folder is needed to reopen it from a new session."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = (
            f"millwright_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :root",
            args={"root": self.root},
        )
        self._tables: dict[str, Table] = {}
        self._opening = threading.Lock()

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether `root` contains any of the four core tables."""
        return any(
            files.exists(spark, f"{root}/{spec.name}") for spec in layouts.CORE_TABLES
        )

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table defined by `spec` exists."""
        return files.exists(self.spark, f"{self.root}/{spec.name}")

    def table(self, spec: TableSpec) -> Table | KeyedTable:
        """Return the table for `spec`, creating an empty one if needed. It is a `KeyedTable` if `spec` has a key."""
        with self._opening:
            if spec.name not in self._tables:
                table = (KeyedTable if spec.key else Table)(
                    self.spark, spec, self.database, self.root
                )
                table.create()
                self._tables[spec.name] = table
        return self._tables[spec.name]

    def core_tables(self) -> list[Table]:
        """Return the four tables that every load updates, creating any that are missing."""
        return [self.table(spec) for spec in layouts.CORE_TABLES]

    def sql(self, statement: str, params: dict[str, object] | None = None) -> DataFrame:
        """Run a query, resolving placeholders like `{raw_events}` to core tables and binding `:name` from `params`."""
        referenced = [
            spec for spec in layouts.CORE_TABLES if f"{{{spec.name}}}" in statement
        ]
        return self.spark.sql(
            statement,
            args=params,
            **{spec.name: self.table(spec).read() for spec in referenced},
        )

    @property
    def raw_events(self) -> KeyedTable:
        """Validated events, one row per event id."""
        return self.table(layouts.RAW_EVENTS)

    @property
    def dead_letters(self) -> Table:
        """Rejected rows with their rejection reasons."""
        return self.table(layouts.DEAD_LETTERS)

    @property
    def hourly(self) -> KeyedTable:
        """Signal statistics per machine, metric and hour."""
        return self.table(layouts.HOURLY)

    @property
    def edges(self) -> KeyedTable:
        """Edges of the plant graph."""
        return self.table(layouts.EDGES)
