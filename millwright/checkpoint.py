"""Checkpointing helpers that store intermediate results in a shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from millwright.session import fits_broadcast

_BYTES_PER_FIELD = 16
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")
_NUMERIC_ARRAY_TYPES = ("array<int>", "array<bigint>", "array<float>", "array<double>")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/millwright-{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    facts: Mapping[str, Any]

    def is_small(self, *columns: str | Column) -> bool:
        """Return whether the measured size of the named columns (otherwise all) fits the broadcast threshold."""
        selects_by_name = columns and all(isinstance(column, str) for column in columns)
        size_bytes = sum(
            self.column_bytes[name]
            for name in (columns if selects_by_name else self.column_bytes)
        )
        return fits_broadcast(self.frame.sparkSession, size_bytes)

    def lookup(self, *columns: str | Column) -> DataFrame:
        """Return the DataFrame for use in a join, with a broadcast hint if it is small enough.

        Otherwise the checkpoint feeds a shuffle join directly, which lets adaptive query execution split a skewed
        key on the other side.
        """
        lookup_df = self.frame.select(*columns) if columns else self.frame
        return broadcast(lookup_df) if self.is_small(*columns) else lookup_df


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame, observing its size and the aggregates in `metrics` in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    size_exprs = {
        name: _variable_length_bytes_sql(name, dtype)
        for name, dtype in frame.dtypes
        if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    }
    size_metrics = [
        expr("count(*) AS _rows"),
        expr(f"array({', '.join([*size_exprs.values(), '0L'])}) AS _bytes"),
    ]
    observation = Observation()
    checkpointed_df = frame.observe(
        observation,
        *size_metrics,
        *(metric.alias(name) for name, metric in metrics.items()),
    ).checkpoint()
    observed = observation.get
    variable_bytes = dict(zip(size_exprs, observed["_bytes"]))
    column_bytes = {
        name: _BYTES_PER_FIELD * observed["_rows"] + variable_bytes.get(name, 0)
        for name in frame.columns
    }
    return CheckpointedFrame(
        checkpointed_df,
        observed["_rows"],
        column_bytes,
        {name: observed[name] for name in metrics},
    )


def _variable_length_bytes_sql(name: str, dtype: str) -> str:
    size_sql = (
        f"8L * array_size(`{name}`)"
        if dtype in _NUMERIC_ARRAY_TYPES
        else f"octet_length(string(`{name}`))"
    )
    return f"coalesce(sum({size_sql}), 0L)"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the `with` block. Partitions lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
