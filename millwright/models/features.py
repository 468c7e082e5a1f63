"""Features shared by several models. All are computed from hourly aggregates rather than raw readings."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegressionModel, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    size,
    sort_array,
)

from millwright.functions.time import epoch_hours, floor_to_hour
from millwright.operators.events import VIBRATION, filter_readings
from millwright.operators.units import standardize_units

LinearModel = (
    AFTSurvivalRegressionModel | LinearRegressionModel | LogisticRegressionModel
)

WEAR_FEATURES = ("rise", "climb", "relief")


def compute_wear_features(events: DataFrame) -> DataFrame:
    """Compute wear features for each machine-hour with a vibration reading, without look-ahead.

    The features are differences of log vibration, so they are comparable across machines with different baselines:

    - `rise`: increase of the recent level over the past week's minimum.
    - `climb`: increase over the mean level 8 to 24 hours earlier.
    - `relief`: decrease from the past day's peak, as seen after a repair.

    The features are clipped for model fitting. `vibration_ratio` is the unclipped rise expressed as a ratio.
    """
    hourly = (
        filter_readings(
            standardize_units(events.where(col("metric") == VIBRATION)), VIBRATION
        )
        .groupBy("machine_id", floor_to_hour("event_ts").alias("hour_start"))
        .agg(avg(log("standard_value")).alias("level"))
        .withColumn("hour", epoch_hours(col("hour_start")))
    )
    history_window = Window.partitionBy("machine_id").orderBy("hour")
    smoothed = hourly.withColumn(
        "levels", collect_list("level").over(history_window.rowsBetween(-3, 0))
    )
    smoothed = smoothed.withColumn("recent", array_median(col("levels")))
    recent_level = col("recent")
    raw_features = {
        "rise": recent_level
        - F.min(recent_level).over(history_window.rangeBetween(-7 * 24, 0)),
        "climb": recent_level
        - avg(recent_level).over(history_window.rangeBetween(-24, -8)),
        "relief": F.max(recent_level).over(history_window.rangeBetween(-24, 0))
        - recent_level,
    }
    features = [
        clip_feature(raw_features[name], 1.0).alias(name) for name in WEAR_FEATURES
    ]
    return smoothed.select(
        "machine_id",
        "hour_start",
        *features,
        exp(raw_features["rise"]).alias("vibration_ratio")
    )


def array_median(values: Column) -> Column:
    """Return the median of a short array, or null if it is empty."""
    ordered = sort_array(values)
    last_index = size(values) - 1
    return (
        get(ordered, floor(last_index / 2).cast("int")) / 2
        + get(ordered, ceil(last_index / 2).cast("int")) / 2
    )


def clip_feature(value: Column, limit: float) -> Column:
    """Clip a feature to `[-limit, limit]` so that a single outlier cannot skew a fit. Null and NaN become 0."""
    imputed = nanvl(coalesce(value, lit(0.0)), lit(0.0))
    return greatest(lit(-limit), least(imputed, lit(limit)))


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns into an MLlib `features` vector."""
    return array_to_vector(array(*(col(name).cast("double") for name in feature_cols)))


def linear_score(model: LinearModel, feature_cols: Sequence[str]) -> Column:
    """Return a fitted model's linear predictor as a column expression, without assembling a feature vector."""
    terms = (
        col(name) * weight
        for name, weight in zip(
            feature_cols, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return sum(terms, lit(model.intercept))
