"""Detect hourly anomalies relative to each machine's own history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    least,
    stddev_samp,
    try_divide,
    when,
)

from millwright.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    epoch_micros,
    floor_to_hour,
)
from millwright.functions.values import is_finite
from millwright.operators.events import (
    TEMPERATURE,
    VIBRATION,
    get_reference_hour,
    filter_readings,
    filter_since,
)
from millwright.schemas import BUCKET_KEY

# Below this standard deviation a series is treated as constant, and z-scores are meaningless.
MIN_STDDEV = 0.001
MAX_CORRELATION = 0.999


def detect_hourly_outliers(
    hourly: DataFrame, threshold: float = 3.0, min_baseline_hours: int = 6
) -> DataFrame:
    """Return buckets whose average is more than `threshold` standard deviations from the trailing 24-hour baseline.

    Each series has one bucket per hour regardless of event volume, so windows stay bounded for high-volume machines.
    """
    baseline_window = (
        Window.partitionBy("machine_id", "metric")
        .orderBy("clock")
        .rangeBetween(-(DAY // MICROSECOND), -1)
    )
    baselines = (
        hourly.where(is_finite("avg_value"))
        .withColumn("clock", epoch_micros(col("hour_start")))
        .select(
            *BUCKET_KEY,
            "avg_value",
            count("*").over(baseline_window).alias("baseline_hours"),
            avg("avg_value").over(baseline_window).alias("baseline_avg"),
            stddev_samp("avg_value").over(baseline_window).alias("baseline_sd"),
        )
    )
    scored = baselines.withColumn(
        "z_score", try_divide(col("avg_value") - col("baseline_avg"), "baseline_sd")
    )
    has_baseline = (col("baseline_hours") >= min_baseline_hours) & (
        col("baseline_sd") > MIN_STDDEV
    )
    return scored.where(has_baseline & (F.abs("z_score") > threshold))


def score_joint_anomalies(
    events: DataFrame,
    *,
    now: datetime | None = None,
    scored_hours: int = 24,
    min_training_hours: int = 24,
) -> DataFrame:
    """Score each recent hour's vibration and temperature by squared Mahalanobis distance from the machine's history.

    This detects anomalous combinations even when each value is normal on its own.
    """
    scoring_start = get_reference_hour(events, now) - (scored_hours - 1) * HOUR
    vibration = col("avg_vibration")
    temperature = col("avg_temperature")
    models = (
        _build_hourly_features(events.where(col("event_ts") < scoring_start))
        .groupBy("machine_id")
        .agg(
            count("*").alias("training_hours"),
            avg(vibration).alias("vibration_mean"),
            avg(temperature).alias("temperature_mean"),
            stddev_samp(vibration).alias("vibration_sd"),
            stddev_samp(temperature).alias("temperature_sd"),
            covar_samp(vibration, temperature).alias("covariance"),
        )
        .withColumn(
            "correlation",
            try_divide("covariance", col("vibration_sd") * col("temperature_sd")),
        )
        .where(
            (col("training_hours") >= min_training_hours)
            & (least("vibration_sd", "temperature_sd") > MIN_STDDEV)
            & (F.abs("correlation") < MAX_CORRELATION)
        )
    )

    x = (vibration - col("vibration_mean")) / col("vibration_sd")
    y = (temperature - col("temperature_mean")) / col("temperature_sd")
    r = col("correlation")
    # The sum-of-squares form guarantees a non-negative distance.
    score = x**2 + (y - r * x) ** 2 / (1 - r**2)
    recent_features = _build_hourly_features(filter_since(events, scoring_start))
    return recent_features.join(models, "machine_id").select(
        *recent_features.columns, "training_hours", score.alias("score")
    )


def _build_hourly_features(events: DataFrame) -> DataFrame:
    metrics = (VIBRATION, TEMPERATURE)
    means = [
        avg(when(col("metric") == metric, col("value"))).alias(f"avg_{metric}")
        for metric in metrics
    ]
    hourly = (
        filter_readings(events, *metrics)
        .groupBy("machine_id", floor_to_hour("event_ts").alias("hour_start"))
        .agg(*means)
    )
    return hourly.dropna()
