"""Machine clustering and machine type inference from sensor signals."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    md5,
    percentile_approx,
    pmod,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import is_finite, is_true, null_to_zero
from millwright.models.features import feature_vector
from millwright.operators.events import (
    TEMPERATURE,
    VIBRATION,
    filter_readings,
    filter_signals,
)
from millwright.operators.metadata import get_latest_metadata
from millwright.operators.quantiles import exact_median

_SEED = 7
# Likelihood of a metric never observed for a type, relative to a perfect match.
_STRAY_METRIC = 1e-6
# Cap on presence probability: a new machine may lack a metric that all known machines of its type report.
_MOST_PRESENCE = 0.9
_LEAST_SPREAD = 1e-3
# Batch sizes for the nearest-type search. They affect performance only, not the result.
_COMMON_TYPES = 16
_TYPES_PER_BLOCK = 1024


def cluster_machines(events: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster machines with k-means on their median vibration and temperature, each scaled to unit variance."""
    feature_metrics = {
        f"median_{metric}": metric for metric in (VIBRATION, TEMPERATURE)
    }
    medians = exact_median(
        filter_readings(events, *feature_metrics.values()),
        ["machine_id", "metric"],
        "value",
    )
    pivot_exprs = [
        _get_metric_value("median", metric).alias(name)
        for name, metric in feature_metrics.items()
    ]
    machines = checkpoint_with_metrics(
        medians.groupBy("machine_id").agg(*pivot_exprs).dropna(),
        **{f"{name}_mean": avg(name) for name in feature_metrics},
        **{f"{name}_sd": stddev_pop(name) for name in feature_metrics},
    )
    if not machines.rows:
        return machines.frame.withColumn("cluster_id", lit(0))

    scaled = {
        f"scaled_{name}": (col(name) - machines.facts[f"{name}_mean"])
        / (machines.facts[f"{name}_sd"] or 1.0)
        for name in feature_metrics
    }
    features = machines.frame.withColumns(scaled).withColumn(
        "features", feature_vector(list(scaled))
    )
    model = KMeans(
        k=num_clusters, seed=_SEED, tol=0.005, maxIter=100, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).select(
        "machine_id", *feature_metrics, "cluster_id"
    )


def infer_machine_types(events: DataFrame) -> DataFrame:
    """Predict each reporting machine's type by nearest-centroid classification on its median metric values.

    Machines and centroids are stored as rows, so any number of types and metrics is supported. A quarter of the
    machines, selected by ID hash, are `held_out` of training so that accuracy can be evaluated by comparing
    `predicted_type` with `known_type`. Machines with no known metric fall back to the most common type.
    """
    level = asinh(
        percentile_approx(when(is_finite("value"), col("value")), 0.5, 100)
    ).alias("level")
    levels = checkpoint_with_metrics(
        filter_signals(events)
        .groupBy("machine_id", lower("metric").alias("metric"))
        .agg(level)
    ).frame
    labels = get_latest_metadata(events.dropna(subset="machine_type"), "machine_type")
    reporting = (
        levels.select("machine_id").distinct().join(labels, "machine_id", "left")
    )
    known_type = lower(trim("machine_type"))
    held_out = md5("machine_id") < "4"
    machines = checkpoint_with_metrics(
        reporting.select(
            "machine_id", known_type.alias("known_type"), held_out.alias("held_out")
        )
    ).frame

    training = machines.where("NOT held_out AND known_type IS NOT NULL").selectExpr(
        "machine_id", "known_type AS type"
    )
    type_counts = training.groupBy("type").agg(count("*").alias("members"))
    valid_levels = levels.dropna()
    centroids = _compute_centroids(
        valid_levels.join(training, "machine_id"), type_counts
    )
    most_common_type = type_counts.agg(
        F.max(struct("members", "type"))["type"]
    ).scalar()
    predictions = machines.join(
        _find_nearest_types(valid_levels, centroids), "machine_id", "left"
    )
    return predictions.select(
        *machines.columns, coalesce("nearest", most_common_type).alias("predicted_type")
    )


def _find_nearest_types(machine_levels: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each machine's `nearest` type: the highest-scoring type that shares a metric with it.

    Types are free text and their cardinality grows with the plant, so this avoids a full machine-by-type cross join.
    Machines are scored against the common types first. Only those for which a rarer type could still score higher
    are scored against all types, in blocks.
    """
    levels = map_from_entries(sort_array(collect_list(struct("metric", "level"))))
    centroid = map_from_entries(
        collect_list(struct("metric", struct("centre", "spread", "presence")))
    )
    machines = machine_levels.groupBy("machine_id").agg(levels.alias("levels"))
    types = checkpoint_with_metrics(
        centroids.groupBy("type", "members").agg(
            F.max("prior").alias("prior"), centroid.alias("centroid")
        )
    )
    candidates = collect_list(struct("type", "prior", "centroid")).alias("candidates")
    best = array_max(transform("candidates", _score_candidate_type)).alias("best")

    common_types = types.frame.orderBy(desc("members"), "type").limit(_COMMON_TYPES)
    common_types = broadcast(
        common_types.agg(candidates, F.min("members").alias("fewest"))
    )
    # Upper bound on the remaining types' scores: none has more members, and each metric adds at most a perfect match.
    upper_bound = log("fewest") + size("levels") * math.log1p(
        _MOST_PRESENCE / _STRAY_METRIC
    )
    first_pass = checkpoint_with_metrics(
        machines.crossJoin(common_types).select(
            "machine_id", "levels", best, upper_bound.alias("ceiling")
        )
    ).frame
    scores = first_pass.select("machine_id", "best")

    if types.rows > _COMMON_TYPES:
        block_id = pmod(xxhash64("type"), lit(math.ceil(types.rows / _TYPES_PER_BLOCK)))
        blocks = checkpoint_with_metrics(
            types.frame.groupBy(block_id).agg(candidates).select("candidates")
        )
        unresolved = first_pass.where(
            ~is_true(col("best.score") > col("ceiling"))
        ).select("machine_id", "levels")
        unresolved = unresolved.repartition(
            first_pass.sparkSession.sparkContext.defaultParallelism, "machine_id"
        )
        scores = scores.union(
            unresolved.crossJoin(blocks.lookup()).select("machine_id", best)
        )
    best_match = F.max("best")
    return scores.groupBy("machine_id").agg(
        when(best_match["score"].isNotNull(), best_match["type"]).alias("nearest")
    )


def _score_candidate_type(candidate: Column) -> Column:
    """Return a (`score`, `type`) struct for a machine's `levels`. The score is null if no metric is shared."""
    log_likelihoods = array_compact(
        map_values(
            map_zip_with("levels", candidate["centroid"], _metric_log_likelihood)
        )
    )
    total = aggregate(
        log_likelihoods, lit(None).cast("double"), lambda acc, x: null_to_zero(acc) + x
    )
    return struct(
        (candidate["prior"] + total).alias("score"), candidate["type"].alias("type")
    )


def _metric_log_likelihood(_metric: Column, level: Column, usual: Column) -> Column:
    """Score a metric with a Student's t kernel, whose heavy tails keep a faulty sensor or mismatched unit from dominating."""
    similarity = F.pow(
        1 + F.pow((level - usual["centre"]) / usual["spread"], 2) / 3, -2
    )
    return log1p(
        similarity * usual["presence"] / (1 - usual["presence"]) / _STRAY_METRIC
    )


def _compute_centroids(training: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Compute `centre` and `presence` per type and metric, each metric's within-type `spread`, and each type's `prior`.

    The prior is the unnormalised log probability that a machine has the type but reports none of its metrics.
    """
    centre = percentile_approx("level", 0.5).alias("centre")
    machine_count = count("*").alias("holders")
    centres = (
        training.groupBy("type", "metric")
        .agg(centre, machine_count)
        .join(type_counts, "type")
    )
    centres = checkpoint_with_metrics(
        centres.withColumn("presence", _MOST_PRESENCE * col("holders") / col("members"))
    )
    by_metric = training.join(
        centres.lookup().where("holders > 1"), ["type", "metric"]
    ).groupBy("metric")
    spreads = by_metric.agg(
        percentile_approx(F.abs(col("level") - col("centre")), 0.75).alias("spread")
    )
    prior = log(F.max("members")) + F.sum(log1p(-col("presence")))
    with_priors = centres.frame.join(
        centres.frame.groupBy("type").agg(prior.alias("prior")), "type"
    )
    return with_priors.join(spreads, "metric", "left").withColumn(
        "spread", greatest("spread", lit(_LEAST_SPREAD))
    )


def _get_metric_value(column: str, metric: str) -> Column:
    """Return an aggregate that selects `column` from a machine's single row for `metric`."""
    return F.max(when(col("metric") == metric, col(column)))
