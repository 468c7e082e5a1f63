"""A table with one row per key, maintained by upserts.

Parquet has no MERGE, so a write rewrites the partitions that contain a replaced key and appends to the others.
Once the write returns, any Parquet reader of the table's folder sees exactly the current rows, without duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit

from millwright.checkpoint import CheckpointedFrame, checkpoint_with_metrics
from millwright.functions.values import is_true
from millwright.sieve import semi_join, split_anti_join, left_join
from millwright.sources.table import Table


def stored(column: str) -> Column:
    """Reference a column of the existing row that matches a batch row's key; see `KeyedTable.upsert`."""
    return col(f"stored_{column}")


class KeyedTable(Table):
    """A partitioned table whose writes preserve key uniqueness. To recover from an interrupted write, retry it."""

    def upsert(
        self,
        rows: DataFrame,
        *,
        when: Column | None = None,
        update: Mapping[str, Column] | None = None,
    ) -> int:
        """Merge a batch that has one row per key, and return the number of rows inserted or updated.

        Args:
            when: Condition for a batch row to replace the `stored` row. By default it always does.
            update: Columns to set on a matched row. By default the entire row is replaced.

        Raises:
            ValueError: If the batch is missing a key column.
        """
        if (when is None and update is None) or not self._partitions():
            return self.put(rows)
        joined = self.match(rows, when)
        is_stored = col("is_stored")
        if update is not None:
            columns = [
                name
                for name in self.layout.given_columns
                if name not in self.layout.key
            ]
            joined = joined.withColumns(
                {
                    name: F.when(is_stored, update.get(name, stored(name))).otherwise(
                        col(name)
                    )
                    for name in columns
                }
            )
        return self.put(joined, stored_in=stored(self.layout.partition))

    def put(
        self,
        rows: DataFrame,
        *,
        delete: Column | None = None,
        stored_in: Column | None = None,
    ) -> int:
        """Unconditionally insert or replace rows by key, and return the number of batch rows written.

        Args:
            delete: Condition marking the rows whose keys are deleted instead.
            stored_in: Each key's current partition (null for new keys), if known from `match`. Avoids a lookup.
        """
        flagged = rows.withColumn(
            "_delete", lit(False) if delete is None else is_true(delete)
        )
        existing = self._partitions()
        if not existing:
            return self.overwrite(flagged.where("NOT _delete"))

        flagged = flagged.withColumn("_stored_in", lit(stored_in).cast("string")).drop(
            "created_at"
        )
        batch = checkpoint_with_metrics(
            self._typed(flagged, "_delete", "_stored_in"),
            named=collect_set(self._partition_name()),
            filled=collect_set(F.when(~col("_delete"), self._partition_name())),
            holding=collect_set("_stored_in"),
            written=count_if(~col("_delete")),
        )
        if not batch.rows:
            return 0
        replaced_keys, matched_partitions = self._replaced(
            batch, is_matched=stored_in is not None
        )
        target_partitions = set(batch.facts["filled"])
        upserts = batch.frame.where("NOT _delete").drop("_delete", "_stored_in")

        # Retained rows that the anti join did not shuffle need no repartitioning.
        unshuffled, shuffled = split_anti_join(
            self.read().select(*upserts.columns), replaced_keys, self.layout.key
        )
        bulk, remainder = self._bulk_and_scattered(upserts, most_rows=batch.rows)
        self._rewrite(
            matched_partitions | (target_partitions - existing),
            unshuffled.union(bulk).union(self._spread(shuffled.union(remainder))),
        )
        if append_partitions := (target_partitions & existing) - matched_partitions:
            appended = bulk.union(self._spread(remainder)).where(
                self._is_in(append_partitions)
            )
            super()._insert(appended, overwrite=False, spread=False)
        return batch.facts["written"]

    def match(self, rows: DataFrame, when: Column | None = None) -> DataFrame:
        """Return the batch rows that `upsert` would apply, with an `is_stored` flag and the `stored` columns."""
        batch = checkpoint_with_metrics(
            self._typed(rows), named=collect_set(self._partition_name())
        )
        key = list(self.layout.key)
        aliases = [
            name if name in key else f"stored_{name}" for name in self.read().columns
        ]
        if batch.is_small(*key):
            joined = batch.frame.join(
                self._stored_rows(batch).toDF(*aliases), key, "left"
            )
        else:
            # Find the matching keys first to avoid shuffling the non-key columns of unmatched rows.
            matched_keys, partitions = self._replaced(batch, is_matched=False)
            matched_rows = checkpoint_with_metrics(
                semi_join(
                    self.read().where(self._is_in(partitions)), matched_keys, key
                ).toDF(*aliases)
            )
            joined = left_join(batch.frame, matched_rows, key)
        joined = joined.withColumn(
            "is_stored", stored(self.layout.partition).isNotNull()
        )
        return joined if when is None else joined.where(~col("is_stored") | when)

    def _replaced(
        self, batch: CheckpointedFrame, *, is_matched: bool
    ) -> tuple[CheckpointedFrame, set[str]]:
        """Return the keys to remove from the table and the partitions that contain them.

        A batch that is too large to broadcast is filtered to the keys already in the table, usually far fewer.
        """
        key = self.layout.key
        if is_matched:
            replaced_keys = (
                batch
                if batch.is_small(*key)
                else checkpoint_with_metrics(
                    batch.frame.where("_stored_in IS NOT NULL").select(*key)
                )
            )
            return replaced_keys, set(batch.facts["holding"])
        matched_rows = self._stored_rows(batch)
        if batch.is_small(*key):
            return batch, self._partitions_of(matched_rows)
        replaced_keys = checkpoint_with_metrics(
            matched_rows.select(*key, self.layout.partition),
            holding=collect_set(self._partition_name()),
        )
        return replaced_keys, set(replaced_keys.facts["holding"])

    def _stored_rows(self, batch: CheckpointedFrame) -> DataFrame:
        """Return the rows matching the batch's keys, pruning to its partitions if keys cannot change partition."""
        table = self.read()
        candidates = (
            table.where(self._is_in(batch.facts["named"]))
            if self.layout.partition_follows_key
            else table
        )
        return semi_join(candidates, batch, self.layout.key)

    def _insert(self, rows: DataFrame, *, overwrite: bool, spread: bool = True) -> int:
        if self._partitions():
            raise ValueError(
                f"{self.layout.name} has rows, so only an upsert can keep its keys unique."
            )
        return super()._insert(rows, overwrite=overwrite, spread=spread)
