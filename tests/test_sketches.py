"""Tests that approximate statistics stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import expr

from millwright.operators import sketches
from millwright.queries import sql
from millwright.queries.machines import (
    approx_distinct_sensors,
    approx_value_percentiles,
)
from tests.compare import assert_rows, run_sql

SORTED_READINGS_SQL = f"SELECT (machine_id, metric), list(value ORDER BY value) FROM {sql.READINGS} GROUP BY ALL"
EXACT_COUNTS_SQL = f"""
    SELECT coalesce(factory_id, '(none)'), period, count(*), count(DISTINCT sensor_id), count(DISTINCT machine_id)
    FROM (SELECT *, unnest([event_ts::DATE::TEXT, 'all']) AS period FROM {sql.SIGNALS}) GROUP BY ALL"""

parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", ["large_snapshot", "awkward_snapshot"]
)


@parametrize_snapshots
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    sorted_readings = run_sql(snapshot_dir, SORTED_READINGS_SQL)
    estimates = {
        row[:2]: row for row in approx_value_percentiles(spark, snapshot_dir).collect()
    }
    assert len(estimates) == len(sorted_readings)
    for key, values in sorted_readings:
        assert estimates[key].sample_count == len(values)
        for name, quantile in sketches.PERCENTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == estimates[key][name]
            ]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


@parametrize_snapshots
def test_distinct_counts_are_within_five_percent(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    exact_counts = run_sql(snapshot_dir, EXACT_COUNTS_SQL)
    for estimate, expected in zip(
        sorted(approx_distinct_sensors(spark, snapshot_dir).collect()),
        sorted(exact_counts),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


@pytest.mark.parametrize("is_heavy", ["id < 500", "id >= 49500", "id % 100 = 7"])
def test_finds_heavy_hitter_regardless_of_row_order(spark, is_heavy):
    signals_df = spark.range(50_000).select(
        expr(f"if({is_heavy}, 'heavy', string(id)) AS machine_id")
    )
    assert_rows(sketches.find_heavy_hitters(signals_df), [("heavy", 500, 50_000)])
