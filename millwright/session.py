"""Spark session configuration and helpers for running independent jobs concurrently in one session."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping; job results are the same in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow a shuffled hash join when a batch's shuffle partitions are small, to avoid sorting the merge target.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries and caches use cloned sessions, which would otherwise recompile all generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression takes longer than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state off the executor heap, and checkpoint only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A long-running stream checkpoints every micro-batch; this lets Spark clean up old checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Input size that a task can sort without spilling, given that rows are about 15x larger in memory than in Parquet.
SORTABLE_BYTES = 16 * 2**20

_SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
# Each session's original setting, with one entry per active `small_scans` context.
_saved_scan_bytes: dict[SparkSession, list[str]] = {}
_scan_config_lock = threading.Lock()
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `settings` overriding the library defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("millwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a measured size is within the session's broadcast threshold."""
    return size_in_bytes <= _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input partition size of file scans at `SORTABLE_BYTES`.

    The setting is session-wide. Contexts may overlap, and the last one to exit restores the original value.
    """
    with _scan_config_lock:
        saved_values = _saved_scan_bytes.setdefault(spark, [])
        saved_values.append(
            original := saved_values[0] if saved_values else spark.conf.get(_SCAN_BYTES)
        )
        spark.conf.set(_SCAN_BYTES, min(_parse_bytes(original), SORTABLE_BYTES))
    try:
        yield
    finally:
        with _scan_config_lock:
            saved_values.pop()
            if not saved_values:
                del _saved_scan_bytes[spark]
                spark.conf.set(_SCAN_BYTES, original)


def _parse_bytes(setting: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * _SIZE_UNITS[unit]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use cores that would otherwise be idle.

    Results are returned in submission order. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
