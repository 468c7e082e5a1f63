"""Predict breakdowns from vibration. A breakdown appears in the feed as an open high-priority work order."""

import math
from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import (
    DAY,
    HOUR,
    floor_to_hour,
    hours_between,
    timestamp_ntz_lit,
)
from millwright.functions.values import is_true, null_to_zero
from millwright.models.features import (
    WEAR_FEATURES,
    feature_vector,
    linear_score,
    compute_wear_features,
)
from millwright.operators.events import is_urgent_order, get_reference_time
from millwright.operators.maintenance import extract_breakdowns

RISK_FEATURES = (*WEAR_FEATURES, "unattended_rise", "urgent_share")
LIFE_FEATURES = (*WEAR_FEATURES, "unattended_rise", "is_new")
HOURS_LEFT_QUANTILES = {"hours_left_p10": 0.1, "hours_left": 0.5, "hours_left_p90": 0.9}

# Wear features need history, so they are weak for new machines. A rise that already has a work order will be repaired.
_NEW_MACHINE_PERIOD = DAY
_RECENT_MAINTENANCE_PERIOD = 2 * DAY
# Censor examples after this period; otherwise one reading from a reset clock would have a survival time of decades.
_FOLLOW_UP_PERIOD = 10 * DAY
_HAZARD_INTERVAL_EDGES = (0.0, 6.0, 12.0, 24.0, 48.0, 96.0, math.inf)


def predict_next_day_risk(
    events: DataFrame, *, first_scored: int = 3, last_scored: int = 2
) -> DataFrame:
    """Return the probability of a next-day urgent order, and the actual label, for each machine and scored day.

    A logistic regression is trained on the days before the scoring period. `first_scored` and `last_scored` count days
    back from the date of the latest signal. The defaults run a backtest on the last two days whose next day is
    complete. Set `last_scored=0` to score today as well.
    """
    age_days = date_diff(to_date(get_reference_time(events)), "day")
    is_training = col("is_training")
    examples = checkpoint_with_metrics(
        _build_daily_examples(events)
        .where(age_days >= last_scored)
        .withColumn("is_training", age_days > first_scored),
        base_rate=avg(when(is_training, col("target"))),
    )

    base_rate = examples.facts["base_rate"] or 0.0
    if 0 < base_rate < 1:
        train_df = examples.frame.where(is_training).withColumn(
            "features", feature_vector(RISK_FEATURES)
        )
        model = LogisticRegression(labelCol="target", regParam=0.01, tol=1e-4).fit(
            train_df
        )
        risk = 1 / (1 + exp(-linear_score(model, RISK_FEATURES)))
    else:
        risk = lit(base_rate)
    scoring_df = examples.frame.where(~is_training)
    return scoring_df.select(
        "machine_id", "day", (col("target") == 1).alias("label"), risk.alias("risk")
    )


def _build_daily_examples(events: DataFrame) -> DataFrame:
    """Return end-of-day wear, order history and the next-day `target` for each machine-day with vibration readings."""
    end_of_day_wear = (
        compute_wear_features(events)
        .groupBy("machine_id", to_date("hour_start").alias("day"))
        .agg(*(max_by(name, "hour_start").alias(name) for name in WEAR_FEATURES))
    )
    urgent_days = (
        events.where(is_urgent_order())
        .select("machine_id", to_date("event_ts").alias("day"))
        .distinct()
    )
    daily = end_of_day_wear.join(
        urgent_days.withColumn("is_urgent", lit(True)), ["machine_id", "day"], "full"
    )
    day_window = Window.partitionBy("machine_id").orderBy("day_number")
    labelled = daily.withColumn("day_number", unix_date("day")).withColumns(
        {
            "target": count("is_urgent")
            .over(day_window.rangeBetween(1, 1))
            .cast("double"),
            "urgent_share": count("is_urgent").over(day_window)
            / count("*").over(day_window),
            "unattended_rise": when(is_true(col("is_urgent")), 0.0).otherwise(
                col("rise")
            ),
        }
    )
    return labelled.dropna(subset="rise")


def predict_hours_to_breakdown(
    events: DataFrame, *, now: datetime | None = None
) -> DataFrame:
    """Estimate the hours from now to each machine's next breakdown, using its latest hour of vibration (`as_of`).

    Every past machine-hour is a training example for a survival regression; those with no subsequent breakdown are
    right-censored rather than assumed never to fail. The regression assigns machines to risk strata, and a life table
    gives each stratum's empirical hazard over the following hours. A machine with no readings since `as_of` is assumed
    to have survived until now.

    `hours_left` is the median estimate, returned along with the 10th and 90th percentiles. All three are null if there
    are no breakdowns to train on. If `now` is given, later events are ignored, which allows backtesting.
    """
    if now is not None:
        events = events.where(col("event_ts") <= timestamp_ntz_lit(now))
    mean_life = expr(
        "try_divide(sum(greatest(survived, 0)), count_if(broke_down = 1 AND survived > 0))"
    )
    hourly = checkpoint_with_metrics(
        _build_hourly_examples(events, get_reference_time(events, now)),
        mean_life=mean_life,
    )
    examples = hourly.frame.where("survived > 0")
    machines = hourly.frame.where("is_last")
    machine_cols = ["machine_id", "as_of", "vibration_ratio"]
    if not hourly.facts["mean_life"]:
        return machines.select(
            *machine_cols,
            *(lit(None).cast("double").alias(name) for name in HOURS_LEFT_QUANTILES)
        )

    regression = AFTSurvivalRegression(
        labelCol="survived", censorCol="broke_down", tol=1e-4
    )
    model = regression.fit(
        examples.withColumn("features", feature_vector(LIFE_FEATURES))
    )
    stratum = floor(linear_score(model, LIFE_FEATURES) / model.scale)
    hazards = _estimate_hazard_rates(
        machines, examples, stratum, hourly.facts["mean_life"]
    )

    start = greatest("span_start", "lasted")
    hazard = col("hazard")
    future_intervals = hazards.where("span_end > lasted").withColumn(
        "risk", hazard * (col("span_end") - start)
    )
    preceding_window = (
        Window.partitionBy("machine_id")
        .orderBy("span_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    future_intervals = future_intervals.withColumn(
        "risk_before", null_to_zero(F.sum("risk").over(preceding_window))
    )

    def estimate_quantile(q: float) -> Column:
        remaining_hazard = -math.log1p(-q) - col("risk_before")
        return min_by(
            start + remaining_hazard / hazard - col("lasted"),
            when(remaining_hazard > 0, remaining_hazard),
        )

    return future_intervals.groupBy(*machine_cols).agg(
        *(estimate_quantile(q).alias(name) for name, q in HOURS_LEFT_QUANTILES.items())
    )


def _build_hourly_examples(events: DataFrame, now: Column) -> DataFrame:
    """Return `LIFE_FEATURES`, survival time and hours elapsed until `now` for each machine-hour with vibration readings."""
    wear = compute_wear_features(events).withColumn("as_of", col("hour_start") + HOUR)
    breakdowns_by_hour = extract_breakdowns(events).groupBy(
        "machine_id", floor_to_hour("opened_ts").alias("hour_start")
    )
    hourly = wear.join(
        breakdowns_by_hour.agg(F.min("opened_ts").alias("opened_ts")),
        ["machine_id", "hour_start"],
        "full",
    )

    machine_window = Window.partitionBy("machine_id")
    as_of = col("as_of")
    future_window = machine_window.orderBy(desc("hour_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_breakdown = F.min("opened_ts").over(future_window)
    horizon = as_of + _FOLLOW_UP_PERIOD
    has_recent_order = (
        F.max("opened_ts").over(machine_window.orderBy("hour_start"))
        > as_of - _RECENT_MAINTENANCE_PERIOD
    )
    return hourly.withColumns(
        {
            "unattended_rise": when(has_recent_order, 0.0).otherwise(col("rise")),
            "is_new": (
                as_of < F.min(as_of).over(machine_window) + _NEW_MACHINE_PERIOD
            ).cast("double"),
            "is_last": as_of == F.max(as_of).over(machine_window),
            "survived": hours_between(
                as_of, least(coalesce(next_breakdown, now), horizon)
            ),
            "broke_down": is_true(next_breakdown <= horizon).cast("double"),
            "lasted": greatest(hours_between(as_of, now), lit(0.0)),
        }
    ).dropna(subset="as_of")


def _estimate_hazard_rates(
    machines: DataFrame, examples: DataFrame, stratum: Column, mean_life: float
) -> DataFrame:
    """Estimate each machine's breakdowns per hour in each interval after `as_of`, from the examples in its stratum.

    Estimates based on few examples shrink towards the plant-wide rate of one breakdown per `mean_life` hours.
    """
    intervals = inline(
        array(
            *(
                struct(*map(lit, interval))
                for interval in pairwise(_HAZARD_INTERVAL_EDGES)
            )
        )
    )
    columns = ["*", stratum.alias("stratum"), intervals.alias("span_start", "span_end")]
    join_keys = ["stratum", "span_start"]
    exposure = F.sum(least("survived", "span_end") - col("span_start"))
    breakdown_count = count_if(expr("broke_down = 1 AND survived <= span_end"))
    risk_sets = (
        examples.select(columns).where("survived > span_start").groupBy(join_keys)
    )
    life_table = checkpoint_with_metrics(
        risk_sets.agg(((breakdown_count + 1) / (exposure + mean_life)).alias("hazard"))
    )
    return (
        machines.select(columns)
        .join(life_table.lookup(), join_keys, "left")
        .fillna(1 / mean_life, "hazard")
    )
