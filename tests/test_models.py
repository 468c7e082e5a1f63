"""Tests for ML models: accuracy on held-out data, no leakage of future data, and robustness to edge-case rows."""

import hashlib
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, when

from millwright.functions.time import (
    DAY,
    HOUR,
    floor_datetime_to_hour,
    timestamp_ntz_lit,
)
from millwright.models import failures, forecast, peers
from millwright.operators.maintenance import extract_breakdowns
from millwright.queries import models, sql
from millwright.sources.snapshot import read_table
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.rows import make_events_df, make_work_order, make_metadata_event, signal

RISK_EXAMPLES_SQL = f"""
    SELECT machine_id, day, EXISTS (
        FROM {sql.URGENT_ORDERS} AS o WHERE o.machine_id = d.machine_id AND o.event_ts::DATE = day + 1) AS label
    FROM (SELECT DISTINCT machine_id, event_ts::DATE AS day FROM {sql.VIBRATION}) AS d
    WHERE {sql.LATEST_SIGNAL_TS}::DATE - day IN (2, 3)"""
TEST_HOURS_SQL = f"""
    SELECT machine_id, date_trunc('hour', event_ts) AS hour_start, avg(value) AS actual,
        lag(avg(value)) OVER (PARTITION BY machine_id ORDER BY hour_start) AS naive
    FROM {sql.VIBRATION} GROUP BY machine_id, hour_start
    QUALIFY naive IS NOT NULL AND date_diff('hour', hour_start, {sql.LATEST_SIGNAL_TS}) BETWEEN 1 AND 24"""
MEDIANS_SQL = f"""
    SELECT machine_id, median(value) FILTER (metric = 'vibration') AS median_vibration,
        median(value) FILTER (metric = 'temperature') AS median_temperature
    FROM {sql.READINGS} GROUP BY ALL HAVING median_vibration + median_temperature IS NOT NULL"""


def area_under_curve(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(np.subtract.outer(scores[labels], scores[~labels])) + 1) / 2
    )


def get_latest_signal_ts(snapshot_dir) -> datetime:
    return run_sql(snapshot_dir, f"SELECT {sql.LATEST_SIGNAL_TS}")[0][0]


def perturb_values_from(events_df, cutoff):
    is_at_or_after_cutoff = col("event_ts") >= timestamp_ntz_lit(cutoff)
    return events_df.withColumn(
        "value", when(is_at_or_after_cutoff, 3 * col("value")).otherwise(col("value"))
    )


def test_risk_model_ranks_failing_machines_higher(spark, large_snapshot):
    risk_df = models.failure_risk_model(spark, large_snapshot)
    assert_matches_sql(risk_df.drop("risk"), large_snapshot, RISK_EXAMPLES_SQL)
    assert (
        area_under_curve(*zip(*risk_df.select("risk", "label").collect(), strict=True))
        >= 0.65
    )


def test_risk_model_does_not_leak_future_readings(spark, awkward_snapshot):
    events_df = read_table(spark, awkward_snapshot, "raw_events")
    cutoff = (
        floor_datetime_to_hour(get_latest_signal_ts(awkward_snapshot)).replace(hour=0)
        - 2 * DAY
    )
    original_df, perturbed_df = (
        failures.predict_next_day_risk(df).where(col("day") < cutoff.date())
        for df in (events_df, perturb_values_from(events_df, cutoff))
    )
    expected = original_df.collect()
    assert len({row.risk for row in expected}) > 1
    assert all(0 <= row.risk <= 1 for row in expected)
    assert_rows(perturbed_df, expected)


def test_no_breakdowns_gives_zero_risk_and_null_time_to_failure(spark):
    healthy_df = make_events_df(
        spark, *(signal(datetime(2025, 3, day), float(day)) for day in range(1, 9))
    )
    assert_rows(
        failures.predict_next_day_risk(healthy_df).select("risk"), [(0.0,), (0.0,)]
    )
    assert_rows(
        failures.predict_hours_to_breakdown(healthy_df).select(
            "machine_id", "hours_left"
        ),
        [("M-1", None)],
    )


def test_lower_time_to_failure_predicts_earlier_breakdown(spark, large_snapshot):
    now = get_latest_signal_ts(large_snapshot) - 2 * DAY
    estimates = failures.predict_hours_to_breakdown(
        read_table(spark, large_snapshot, "raw_events"), now=now
    ).collect()
    failed_machines = run_sql(
        large_snapshot,
        f"""SELECT machine_id FROM {sql.URGENT_ORDERS} GROUP BY machine_id, work_order_id
        HAVING min(event_ts) BETWEEN '{now}' AND '{now + DAY}'""",
    )
    labels = [(row.machine_id,) in failed_machines for row in estimates]
    assert area_under_curve([-row.hours_left for row in estimates], labels) >= 0.65


def test_time_to_failure_quantiles_are_roughly_calibrated_on_last_four_days(
    spark, large_snapshot
):
    events_df = read_table(spark, large_snapshot, "raw_events")
    now = get_latest_signal_ts(large_snapshot) - 4 * DAY
    future_breakdowns = (
        extract_breakdowns(events_df)
        .where(col("opened_ts") > timestamp_ntz_lit(now))
        .groupBy("machine_id")
    )
    actual_hours = {
        machine_id: (first_ts - now) / HOUR
        for machine_id, first_ts in future_breakdowns.agg(F.min("opened_ts")).collect()
    }
    estimates = failures.predict_hours_to_breakdown(events_df, now=now).collect()
    for name, (lower_bound, upper_bound) in zip(
        failures.HOURS_LEFT_QUANTILES, [(0.04, 0.16), (0.4, 0.6), (0.7, 0.97)]
    ):
        failed_before_estimate = [
            actual_hours.get(row.machine_id, math.inf) < row[name]
            for row in estimates
            if row[name] <= 96
        ]
        assert lower_bound <= np.mean(failed_before_estimate) <= upper_bound


def test_prediction_interval_is_relative_to_now_and_has_80_percent_coverage(spark):
    rng = np.random.default_rng(1)
    start = datetime(2025, 1, 1)
    rows = []
    actual_hours = {}
    now_hour = 1000
    for i in range(400):
        machine = {"machine_id": f"M-{i}"}
        breakdown_hours = np.cumsum(rng.exponential(100, 40))
        actual_hours[machine["machine_id"]] = (
            breakdown_hours[breakdown_hours > now_hour][0] - now_hour
        )
        inactive_hours = 60 * (i % 2)
        rows += [
            make_work_order(start + hour * HOUR, f"W-{i}-{hour}", **machine)
            for hour in breakdown_hours
        ]
        rows += [
            signal(start + hour * HOUR, **machine)
            for hour in range(now_hour - 1 - inactive_hours, 0, -50)
        ]
    estimates = failures.predict_hours_to_breakdown(
        make_events_df(spark, *rows), now=start + now_hour * HOUR
    ).collect()
    for name, quantile in failures.HOURS_LEFT_QUANTILES.items():
        assert np.mean(
            [actual_hours[row.machine_id] < row[name] for row in estimates]
        ) == pytest.approx(quantile, abs=0.06)


def test_time_since_last_signal_reduces_hours_left_and_vibration_ratio_is_uncapped(
    spark,
):
    start, rows = datetime(2025, 1, 1), []
    for machine_id, last_hour in {"heard": 905, "silent": 845, "rough": 905}.items():
        rows += [
            make_work_order(
                start + hour * HOUR, f"{machine_id}-{hour}", machine_id=machine_id
            )
            for hour in range(0, 900, 100)
        ]
        rows += [
            signal(start + hour * HOUR, machine_id=machine_id)
            for hour in range(5, last_hour + 1, 10)
        ]
    rows += [
        signal(start + hour * HOUR, 9.0, machine_id="rough") for hour in (906, 907, 908)
    ]
    estimates = {
        row.machine_id: row
        for row in failures.predict_hours_to_breakdown(
            make_events_df(spark, *rows)
        ).collect()
    }
    assert 0 < estimates["silent"].hours_left < estimates["heard"].hours_left - 20
    assert estimates["rough"].vibration_ratio == pytest.approx(9)


def test_time_to_failure_quantiles_are_ordered_and_finite_on_edge_case_data(
    spark, awkward_snapshot
):
    estimates = models.time_to_failure_model(spark, awkward_snapshot).collect()
    assert [(len(estimates),)] == run_sql(
        awkward_snapshot, f"SELECT count(DISTINCT machine_id) FROM {sql.VIBRATION}"
    )
    assert all(
        0 < row.hours_left_p10 < row.hours_left < row.hours_left_p90 < math.inf
        for row in estimates
    )


def test_forecast_beats_naive_baseline(spark, large_snapshot):
    forecast_df = models.hourly_vibration_forecast(spark, large_snapshot)
    errors_df = forecast_df.agg(
        *(
            median(F.abs(col(name) - col("actual"))).alias(name)
            for name in ("forecast", "naive")
        )
    )
    assert errors_df.first().forecast <= 0.95 * errors_df.first().naive


def test_forecast_is_finite_and_does_not_leak_target_or_future_hours(
    spark, awkward_snapshot
):
    events_df = read_table(spark, awkward_snapshot, "raw_events")
    forecast_df = forecast.backtest_hourly_forecast(events_df)
    assert_matches_sql(forecast_df.drop("forecast"), awkward_snapshot, TEST_HOURS_SQL)
    assert all(math.isfinite(row.forecast) for row in forecast_df.collect())

    cutoff = floor_datetime_to_hour(get_latest_signal_ts(awkward_snapshot)) - 10 * HOUR
    expected_df, perturbed_df = (
        df.where(col("hour_start") <= timestamp_ntz_lit(cutoff)).drop("actual")
        for df in (
            forecast_df,
            forecast.backtest_hourly_forecast(perturb_values_from(events_df, cutoff)),
        )
    )
    assert_rows(perturbed_df, expected_df.collect())


def test_clusters_are_compact_and_assign_machines_to_nearest_centroid(
    spark, large_snapshot
):
    rows = np.array(
        models.machine_behaviour_clusters(spark, large_snapshot)
        .drop("machine_id")
        .collect()
    )
    points = (rows[:, :2] - rows[:, :2].mean(axis=0)) / rows[:, :2].std(axis=0)
    cluster_ids, assignments = np.unique(rows[:, 2], return_inverse=True)
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.usefixtures("at_scale")
def test_machines_are_clustered_on_exact_medians(spark, awkward_snapshot):
    clusters_df = models.machine_behaviour_clusters(spark, awkward_snapshot)
    assert_matches_sql(clusters_df.drop("cluster_id"), awkward_snapshot, MEDIANS_SQL)


def test_identical_machines_share_a_cluster(spark):
    metrics = ("vibration", "temperature")
    rows = [
        signal("08:00", machine_id=name, metric=metric)
        for name in "abc"
        for metric in metrics
    ]
    assert_rows(
        peers.cluster_machines(make_events_df(spark, *rows)).select("cluster_id"),
        [(0,)] * 3,
    )


def test_type_inference_is_accurate_on_held_out_machines(spark, large_snapshot):
    predictions = models.machine_type_inference(spark, large_snapshot).collect()
    assert all(
        row.held_out == (hashlib.md5(row.machine_id.encode()).hexdigest()[0] in "0123")
        for row in predictions
    )
    is_correct = [
        row.predicted_type == row.known_type
        for row in predictions
        if row.held_out and row.known_type
    ]
    assert len(is_correct) >= 50
    assert np.mean(is_correct) >= 0.65


def test_classifies_sixty_types_even_when_only_rare_metrics_differ(spark):
    rng, rows = np.random.default_rng(0), []
    for i in range(720):
        type_id, machine = i % 60, {"machine_id": f"M-{i}"}
        metric_means = {
            f"common-{metric}": 10.0 * (1 + min(type_id, 30)) for metric in range(16)
        }
        metric_means |= (
            {f"rare-{type_id // 2}": 5.0 + type_id % 2} if type_id >= 30 else {}
        )
        rows.append(
            make_metadata_event("07:00", machine_type=f"type-{type_id}", **machine)
        )
        rows += [
            signal("08:00", rng.normal(mean, 0.1), metric=name, **machine)
            for name, mean in metric_means.items()
        ]
    held_out = (
        peers.infer_machine_types(make_events_df(spark, *rows))
        .where("held_out")
        .collect()
    )
    assert len({row.predicted_type for row in held_out}) >= 55
    assert np.mean([row.predicted_type == row.known_type for row in held_out]) >= 0.95


def make_plant_with_free_text_types(spark, num_machines):
    """Build events where half the machines are fans or pumps, the rest have unique types, and every tenth is an outlier."""
    rng, rows = np.random.default_rng(0), []
    for i in range(num_machines):
        machine_type = (
            hashlib.sha512(bytes(i)).hexdigest()
            if i % 2
            else ("fan", "pump")[i % 4 // 2]
        )
        value = rng.normal(1000.0 * i if i % 10 == 1 else 10.0 + i % 4 // 2, 0.3)
        rows.append(
            make_metadata_event("07:00", machine_type=machine_type, machine_id=f"M-{i}")
        )
        rows.append(signal("08:00", value, machine_id=f"M-{i}"))
    return make_events_df(spark, *rows)


def test_shuffle_size_scales_with_machines_not_machines_times_types(
    spark, bytes_shuffled_by
):
    events_df = make_plant_with_free_text_types(spark, num_machines := 1000)
    assert (
        bytes_shuffled_by(lambda: peers.infer_machine_types(events_df).collect())
        < 3000 * num_machines
    )


def test_pruning_rare_types_does_not_change_predictions(spark, monkeypatch):
    events_df = make_plant_with_free_text_types(spark, 200)
    monkeypatch.setattr(peers, "_TYPES_PER_BLOCK", 7)
    predictions = peers.infer_machine_types(events_df).collect()
    assert {"fan", "pump"} < {row.predicted_type for row in predictions}
    monkeypatch.setattr(peers, "_COMMON_TYPES", 200)
    assert_rows(peers.infer_machine_types(events_df), predictions)


def test_every_machine_gets_one_of_two_known_types_on_edge_case_data(
    spark, awkward_snapshot
):
    predictions = models.machine_type_inference(spark, awkward_snapshot).collect()
    assert [(len(predictions),)] == run_sql(
        awkward_snapshot, f"SELECT count(DISTINCT machine_id) FROM {sql.SIGNALS}"
    )
    assert (
        {row.predicted_type for row in predictions}
        <= {row.known_type for row in predictions} - {None}
        == {"fan", "pump"}
    )


@pytest.mark.parametrize("known_type", [None, "fan"])
def test_prediction_is_constant_with_fewer_than_two_types(spark, known_type):
    metadata_event = make_metadata_event(
        "07:00", machine_id="b", machine_type=known_type
    )
    rows = [metadata_event, signal("08:00", machine_id="b"), signal("08:00", None)]
    assert_rows(
        peers.infer_machine_types(make_events_df(spark, *rows)).select(
            "predicted_type"
        ),
        [(known_type,)] * 2,
    )
