"""Per-machine vibration trends and forecasts."""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    get,
    hour,
    lit,
    regr_intercept,
    regr_slope,
    reverse,
    sin,
    size,
    stddev,
    try_divide,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import (
    DAY,
    HOUR,
    floor_to_hour,
    micros_to_units,
    micros_between,
)
from millwright.models.features import (
    array_median,
    clip_feature,
    feature_vector,
    linear_score,
)
from millwright.operators.events import (
    VIBRATION,
    get_reference_hour,
    get_reference_time,
    filter_readings,
    filter_since,
)

# Larger relative changes indicate spikes, repairs or unit changes, which a smooth model should not be trained on.
_TYPICAL_RELATIVE_CHANGE = 0.2


def fit_vibration_trends(
    events: DataFrame,
    *,
    now: datetime | None = None,
    hours: float = 72,
    min_readings: int = 10,
) -> DataFrame:
    """Fit a least-squares line to each machine's recent vibration, returning the slope per day and the level at `now`."""
    reference_time = get_reference_time(events, now)
    readings = filter_since(
        filter_readings(events, VIBRATION), reference_time - hours * HOUR
    )
    points = readings.select(
        "machine_id",
        "value",
        micros_to_units(micros_between(reference_time, col("event_ts")), DAY).alias(
            "day"
        ),
    )
    is_constant = F.min("value") == F.max("value")
    trends = points.groupBy("machine_id").agg(
        count("*").alias("sample_count"),
        when(is_constant, 0.0)
        .otherwise(regr_slope("value", "day"))
        .alias("slope_per_day"),
        when(is_constant, F.min("value"))
        .otherwise(regr_intercept("value", "day"))
        .alias("level_now"),
        (F.min("day") < F.max("day")).alias("spans_time"),
    )
    return trends.where((col("sample_count") >= min_readings) & col("spans_time")).drop(
        "spans_time"
    )


def backtest_hourly_forecast(
    events: DataFrame, *, now: datetime | None = None, test_hours: int = 24
) -> DataFrame:
    """Backtest one-step-ahead forecasts of each machine's mean vibration over the last `test_hours` complete hours.

    The forecast starts from the median of the machine's last three hours. A single plant-wide linear model, fitted
    on the hours before the test period, adjusts it for noise, trend and time of day. `naive`, the machine's value for
    the previous hour, is the baseline for comparison.
    """
    test_end = get_reference_hour(events, now)
    hourly = (
        filter_readings(events, VIBRATION)
        .where(col("event_ts") < test_end)
        .groupBy("machine_id", floor_to_hour("event_ts").alias("hour_start"))
        .agg(avg("value").alias("actual"))
    )
    lag_window = (
        Window.partitionBy("machine_id").orderBy("hour_start").rowsBetween(-12, -1)
    )
    with_history = hourly.withColumn(
        "past", reverse(collect_list("actual").over(lag_window))
    ).where(size("past") > 0)
    features = _build_forecast_features()
    is_training = ~col("is_test") & (F.abs("change") < _TYPICAL_RELATIVE_CHANGE)
    examples = checkpoint_with_metrics(
        with_history.withColumn("level", array_median(F.slice("past", 1, 3))).select(
            "machine_id",
            "hour_start",
            "actual",
            "level",
            get("past", 0).alias("naive"),
            _relative_to_level(col("actual")).alias("change"),
            (col("hour_start") >= test_end - test_hours * HOUR).alias("is_test"),
            *(feature.alias(name) for name, feature in features.items()),
        ),
        spread=stddev(when(is_training, col("change"))),
    )

    if examples.facts["spread"]:
        train_df = examples.frame.where(is_training).withColumn(
            "features", feature_vector(list(features))
        )
        model = LinearRegression(labelCol="change", solver="normal", regParam=1e-5).fit(
            train_df
        )
        predicted_change = clip_feature(
            linear_score(model, list(features)), _TYPICAL_RELATIVE_CHANGE
        )
    else:
        predicted_change = lit(0.0)
    test_df = examples.frame.where("is_test")
    forecast = col("level") + F.abs("level") * predicted_change
    return test_df.select(
        "machine_id", "hour_start", "actual", "naive", forecast.alias("forecast")
    )


def _build_forecast_features() -> dict[str, Column]:
    """Build lags for the last three hours, three-hour medians for the nine before them, and time-of-day features."""
    hourly_lags = [get("past", offset) for offset in range(3)]
    lagged_medians = [array_median(F.slice("past", start, 3)) for start in (4, 7, 10)]
    lags = {
        f"lag_{index}": clip_feature(
            _relative_to_level(value), _TYPICAL_RELATIVE_CHANGE
        )
        for index, value in enumerate(hourly_lags + lagged_medians)
    }
    angle = hour("hour_start") * (math.tau / 24)
    return {**lags, "day_sine": sin(angle), "day_cosine": cos(angle)}


def _relative_to_level(value: Column) -> Column:
    return try_divide(value - col("level"), F.abs("level"))
