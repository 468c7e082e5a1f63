"""As-of and range joins that scale linearly and stay parallel even when one series holds most of the rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    when,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.time import epoch_micros, floor_time
from millwright.operators.timeline import RunningAggregate, Timeline

# Keys with more facts than this are bucketed into time periods, so each row is compared with only a few facts.
FEW_FACTS = 128
_PERIOD_BITS = 10


def as_of_lookup(
    rows: DataFrame, facts: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Perform a backward `as_of_join` optimized for far fewer facts than rows, scanning `rows` only once.

    Facts are converted to validity ranges and joined to the rows. If the ranges can be broadcast, the rows need no
    shuffle or sort. Otherwise, time buckets spread keys with many facts, and adaptive execution handles other hot keys.
    """
    deduped_facts = checkpoint_with_metrics(
        facts.groupBy(key, time_col).agg(F.max("fact").alias("fact"))
    ).frame
    micros = epoch_micros(col(time_col))
    # Each boundary is a fact timestamp, so no range crosses one. The sketch stores doubles, which are exact below 2**53.
    percentages = expr(
        f"array({', '.join(str(i / 2**_PERIOD_BITS) for i in range(1, 2**_PERIOD_BITS))})"
    )
    quantiles = array_distinct(
        percentile_approx(when(F.abs(micros) < 2**53, micros), percentages)
    )
    boundaries = checkpoint_with_metrics(
        deduped_facts.groupBy(key)
        .agg(when(count("*") > FEW_FACTS, quantiles).alias("_cuts"))
        .dropna()
    )

    def with_period(df: DataFrame) -> DataFrame:
        df = df.withColumn("_period", lit(0))
        period = col("_period")
        if boundaries.rows:
            df = df.join(boundaries.lookup(), key, "left")
            for step in (2**power for power in reversed(range(_PERIOD_BITS))):
                reached_boundary = get("_cuts", period + step - 1) <= micros
                df = df.withColumn(
                    "_period", when(reached_boundary, period + step).otherwise(period)
                )
        return df.drop("_cuts")

    valid_to = lead(time_col).over(Window.partitionBy(key, "_period").orderBy(time_col))
    ranges = with_period(deduped_facts).select(
        key, "_period", time_col, valid_to, "fact"
    )
    ranges = checkpoint_with_metrics(
        ranges.toDF("_key", "_in_period", "_from", "_until", "fact")
    )
    join_condition = f"{key} = _key AND _period = _in_period AND {time_col} >= _from AND ({time_col} < _until OR _until IS NULL)"
    return (
        with_period(rows)
        .join(ranges.lookup(), expr(join_condition), "left")
        .select(*rows.columns, "fact")
    )


def as_of_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest `fact` in its series at or before its timestamp, or null if there is none.

    `facts` must contain the keys, the time column and a `fact` column that sorts by time first. With `forward`, match
    the earliest fact at or after the row's timestamp. Both inputs are scanned more than once, so checkpoint any that
    are expensive to compute. Identical rows go to the same task, so include an id column to avoid skew.
    """
    left_rows = rows.select("*", lit(True).alias("_is_row"), _tie(0, *rows.columns))
    fact_rows = facts.select(
        *keys, time_col, "fact", _tie(1 if forward else -1, *facts.columns)
    )
    merged = left_rows.unionByName(fact_rows, allowMissingColumns=True)
    nearest = (
        RunningAggregate(F.min, later=True) if forward else RunningAggregate(F.max)
    )
    joined = Timeline.of(merged, keys, time_col, "_tie").accumulate(
        merged, {"fact": nearest}
    )
    return joined.where("_is_row").drop("_is_row", "_tie")


def aggregate_over_ranges(
    ranges: DataFrame, readings: DataFrame, key: str, span: timedelta
) -> DataFrame:
    """Add the count (`readings`), sum (`total`) and maximum (`highest`) of the readings in each range of a series.

    `ranges` must have distinct rows with `key`, `first_ts` and `last_ts`. Both bounds are inclusive and must be `span`
    apart, or one microsecond less. `readings` must have `key`, `event_id`, `event_ts` and `value`.

    Time is bucketed into blocks of `span`, splitting each range into a head at the end of one block and a tail at the
    start of the next. Both are running aggregates, so the cost stays linear even when thousands of ranges overlap.
    """
    value_exprs = {"readings": "1", "total": "value", "highest": "value"}
    agg_funcs = {"readings": F.sum, "total": F.sum, "highest": F.max}
    parts = [(part, name) for part in ("head", "tail") for name in value_exprs]
    measures = [expr(f"{value_exprs[name]} AS {part}_{name}") for part, name in parts]
    points = readings.select(key, "event_ts", _tie(0, "event_id"), *measures)
    endpoints_expr = "stack(2, true, first_ts, false, last_ts) AS (_is_head, event_ts)"
    endpoints = ranges.selectExpr(key, "struct(*) AS _range", endpoints_expr)
    endpoints = endpoints.select("*", _tie(expr("if(_is_head, -1, 1)"), "_range"))
    merged = points.unionByName(endpoints, allowMissingColumns=True).withColumn(
        "_block", floor_time("event_ts", span)
    )

    running_aggs = {
        f"{part}_{name}": RunningAggregate(agg_funcs[name], later=part == "head")
        for part, name in parts
    }
    accumulated = Timeline.of(merged, [key, "_block"], "event_ts", "_tie").accumulate(
        merged, running_aggs
    )
    # A range that fills exactly one block is fully covered by its head, so skip the tail to avoid double counting.
    partials = accumulated.where("_is_head OR _block > _range.first_ts")
    agg_exprs = [
        agg_func(expr(f"if(_is_head, head_{name}, tail_{name})"))
        for name, agg_func in agg_funcs.items()
    ]
    aggregated = partials.groupBy("_range").agg(*agg_exprs).toDF("_range", *agg_funcs)
    return aggregated.select("_range.*", *agg_funcs).fillna(0, "readings")


def _tie(rank: Column | int, *columns: str) -> Column:
    """Build a deterministic tiebreaker for equal timestamps that sorts by `rank`, then by a hash of `columns`."""
    return (lit(rank) * 2**32 + F.hash(*columns)).alias("_tie")
