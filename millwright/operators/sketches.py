"""Approximate statistics from mergeable sketches, whose size does not grow with the input row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from millwright.functions.values import null_to_label
from millwright.operators.events import get_date_column, filter_readings, filter_signals

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_value_percentiles(
    events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the `PERCENTILES` per machine and metric, with a relative rank error of at most `rank_error`."""
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), round(1 / rank_error)
    )
    columns = [estimates[index].alias(name) for index, name in enumerate(PERCENTILES)]
    return (
        filter_readings(events)
        .groupBy("machine_id", "metric")
        .agg(count("*").alias("sample_count"), *columns)
    )


def estimate_distinct_assets(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct sensor and machine counts per factory, for each day and for 'all' days.

    Daily HyperLogLog sketches of 2^`precision` registers are merged for the total, so the signals are scanned once.
    The standard error is 1.04 / sqrt(registers): 0.8% by default.
    """
    id_columns = {"sensors": "sensor_id", "machines": "machine_id"}

    def build_sketch(column: str) -> Column:
        # Hash the ids first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision
        )

    daily = (
        filter_signals(events)
        .groupBy(
            null_to_label("factory_id").alias("factory_id"),
            get_date_column(events).alias("day"),
        )
        .agg(
            count("*").alias("signals"),
            *(build_sketch(column).alias(name) for name, column in id_columns.items())
        )
    )
    periods = daily.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns
    ]
    return periods.groupBy("factory_id", "period").agg(
        F.sum("signals").alias("signals"), *estimates
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the machines that account for at least `min_share` of the feed's rows.

    A Misra-Gries summary yields at most 2 / `min_share` candidates, with no false negatives in any row order. Only
    the candidates are then counted, so no task needs a counter for every machine.
    """
    machine_ids = feed.where(col("machine_id") != "").select("machine_id")
    candidates = machine_ids.freqItems(["machine_id"], min_share / 2).first()[0]
    candidate_id = when(col("machine_id").isin(candidates), col("machine_id"))
    counts = machine_ids.groupBy(candidate_id.alias("machine_id")).agg(
        count("*").alias("estimated_rows")
    )
    counts_with_total = counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    is_heavy_hitter = col("estimated_rows") / col("total_rows") >= min_share
    return counts_with_total.select(inline("counts"), "total_rows").where(
        col("machine_id").isNotNull() & is_heavy_hitter
    )
