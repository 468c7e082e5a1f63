"""Trend analysis, anomaly detection and prediction queries."""

from pyspark.sql import DataFrame, SparkSession

from millwright.models import anomalies, failures, forecast, peers
from millwright.queries import sql
from millwright.sources.snapshot import read_table


def hourly_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored hourly averages more than three standard deviations from their series' trailing 24-hour mean."""
    return anomalies.detect_hourly_outliers(
        read_table(spark, folder, "machine_signal_hourly")
    )


HOURLY_ANOMALY_SCORES_SQL = """
    WITH finite AS (SELECT * FROM machine_signal_hourly WHERE isfinite(avg_value)),
    baselines AS (
        SELECT machine_id, metric, own.hour_start, own.avg_value, count(*) AS baseline_hours,
            avg(past.avg_value) AS baseline_avg, stddev_samp(past.avg_value) AS baseline_sd
        FROM finite AS own JOIN finite AS past USING (machine_id, metric)
        WHERE past.hour_start >= own.hour_start - INTERVAL 24 HOUR AND past.hour_start < own.hour_start GROUP BY ALL)
    SELECT *, (avg_value - baseline_avg) / nullif(baseline_sd, 0) AS z_score
    FROM baselines WHERE baseline_hours >= 6 AND baseline_sd > 0.001 AND abs(z_score) > 3"""


def multimetric_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each of the last 24 hours against the machine's baseline joint distribution of vibration and temperature."""
    return anomalies.score_joint_anomalies(read_table(spark, folder, "raw_events"))


MULTIMETRIC_ANOMALY_MODEL_SQL = f"""
    WITH points AS (
        SELECT *, hour_start >= date_trunc('hour', {sql.LATEST_SIGNAL_TS}) - INTERVAL 23 HOUR AS scored FROM (
            SELECT machine_id, date_trunc('hour', event_ts) AS hour_start,
                avg(value) FILTER (metric = 'vibration') AS x, avg(value) FILTER (metric = 'temperature') AS y
            FROM {sql.READINGS} GROUP BY ALL HAVING x IS NOT NULL AND y IS NOT NULL)),
    fits AS (
        SELECT machine_id, count(*) AS training_hours, avg(x) AS mx, avg(y) AS my,
            var_samp(x) AS xx, var_samp(y) AS yy, covar_samp(x, y) AS xy
        FROM points WHERE NOT scored GROUP BY ALL
        HAVING training_hours >= 24 AND sqrt(least(xx, yy)) > 0.001 AND abs(xy) < 0.999 * sqrt(xx * yy))
    SELECT machine_id, hour_start, x AS avg_vibration, y AS avg_temperature, training_hours,
        (yy * (x - mx) ** 2 - 2 * xy * (x - mx) * (y - my) + xx * (y - my) ** 2) / (xx * yy - xy * xy) AS score
    FROM points JOIN fits USING (machine_id) WHERE scored"""


def vibration_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear vibration trend per machine over the last three days to detect progressive wear."""
    return forecast.fit_vibration_trends(read_table(spark, folder, "raw_events"))


VIBRATION_TREND_FIT_SQL = f"""
    SELECT machine_id, count(*) AS sample_count, regr_slope(value, day) AS slope_per_day,
        regr_intercept(value, day) AS level_now
    FROM (SELECT *, (epoch_us(event_ts) - epoch_us({sql.LATEST_SIGNAL_TS})) / 86400e6 AS day FROM {sql.VIBRATION})
    WHERE day >= -3 GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT event_ts) > 1"""


def hourly_vibration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each machine's one-hour-ahead vibration forecasts for the last day against actuals and a naive baseline."""
    return forecast.backtest_hourly_forecast(read_table(spark, folder, "raw_events"))


def failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each machine's next-day risk of an urgent work order on a two-day holdout, with the actual outcomes."""
    return failures.predict_next_day_risk(read_table(spark, folder, "raw_events"))


def time_to_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the hours until each machine's next breakdown, with an 80% prediction interval."""
    return failures.predict_hours_to_breakdown(read_table(spark, folder, "raw_events"))


def machine_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster machines into six groups by vibration and temperature for peer comparison."""
    return peers.cluster_machines(read_table(spark, folder, "raw_events"))


def machine_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each machine's type from its signals to impute missing metadata and cross-check existing values."""
    return peers.infer_machine_types(read_table(spark, folder, "raw_events"))
