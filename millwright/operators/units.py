"""Unit standardization that makes readings comparable across sensors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.units import UNIT_CONVERSIONS, convert_to_standard_unit
from millwright.operators.events import EVENT_ORDER, event_order_struct, filter_signals
from millwright.operators.skew import skew_aware_semi_join
from millwright.operators.time_joins import as_of_join

_SERIES_KEY = ["sensor_id", "metric"]


def standardize_units(events: DataFrame) -> DataFrame:
    """Return the signals with a `standard_value` column, forward-filling missing units per sensor and metric.

    The history lookup is limited to sensors that have ever reported a non-standard unit.
    """
    signals = filter_signals(events).select(
        "source", "machine_id", *_SERIES_KEY, *EVENT_ORDER, "value", "unit"
    )
    nonstandard_series = checkpoint_with_metrics(
        signals.where(col("unit").isin(*UNIT_CONVERSIONS))
        .select(*_SERIES_KEY)
        .distinct()
    )
    history = checkpoint_with_metrics(
        skew_aware_semi_join(signals, nonstandard_series, _SERIES_KEY)
    ).frame
    has_unit = isnotnull("unit")

    facts = history.where(has_unit).withColumn("fact", event_order_struct("unit"))
    forward_filled = as_of_join(
        history.where(~has_unit), facts, _SERIES_KEY, "event_ts"
    ).withColumn("unit", col("fact.unit"))
    assumed_standard = signals.where(~has_unit).join(
        nonstandard_series.lookup(), _SERIES_KEY, "left_anti"
    )
    resolved = (
        signals.where(has_unit)
        .unionByName(assumed_standard)
        .unionByName(forward_filled.drop("fact"))
    )
    return resolved.withColumn("standard_value", convert_to_standard_unit())
