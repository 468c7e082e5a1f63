"""Replay snapshot tables as files or streams, to rebuild a job's tables or test the job on historical data."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwright.checkpoint import make_scratch_path
from millwright.functions.time import timestamp_ntz_lit
from millwright.sources import files
from millwright.sources.jsonl import STRETCH_BYTES, write_batch_files
from millwright.sources.snapshot import read_table, table_path

NUM_REPLAY_BATCHES = 3


def write_feed_files(spark: SparkSession, folder: str) -> str:
    """Write a snapshot's feed lines to a new folder as JSON-lines files, and return its path."""
    landing_path = make_scratch_path(spark, "inbox")
    write_batch_files(read_table(spark, folder, "feed_lines"), landing_path)
    return landing_path


def stretch_bytes(
    spark: SparkSession, path: str, most_bytes: int = STRETCH_BYTES
) -> int:
    """Return the micro-batch size in bytes. Small inputs still get about three batches, to exercise streaming."""
    return min(most_bytes, 1 + files.size_in_bytes(spark, path) * 2 // 5)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] = ("*",),
    most_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """Stream a snapshot table in no guaranteed order, with up to `stretch_bytes` or one larger file per micro-batch.

    A table with enough files is streamed in place. Otherwise it is first copied to a scratch path as smaller files.
    """
    path = table_path(folder, name)
    table = read_table(spark, folder, name).select(*columns)
    if len(table.inputFiles()) < NUM_REPLAY_BATCHES:
        num_files = 4 * max(
            NUM_REPLAY_BATCHES, files.size_in_bytes(spark, path) // most_bytes
        )
        path = make_scratch_path(spark, "playback")
        table.write.option(
            "maxRecordsPerFile", math.ceil(table.count() / num_files)
        ).parquet(path)
    bytes_per_trigger = stretch_bytes(spark, path, most_bytes)
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )


def split_by_ingestion_time(
    events: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split events into `num_batches` consecutive, equal-length intervals of ingestion time."""
    ingestion_ts = col("ingestion_ts")
    min_ts, max_ts = events.agg(F.min(ingestion_ts), F.max(ingestion_ts)).first()
    if min_ts == max_ts:
        return [events]
    starts = [
        min_ts + (max_ts - min_ts) * index / num_batches for index in range(num_batches)
    ]
    start_conditions = [
        *(ingestion_ts >= timestamp_ntz_lit(start) for start in starts),
        lit(False),
    ]
    return [
        events.where(since_start & ~since_end)
        for since_start, since_end in pairwise(start_conditions)
    ]
