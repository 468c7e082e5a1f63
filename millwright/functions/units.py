"""Conversion of sensor readings to the plant's standard units: mm/s, C and bar."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from millwright.functions.values import is_finite

# Maps each non-standard unit to (offset, factor), where standard value = (value + offset) * factor.
UNIT_CONVERSIONS = {
    "in/s": (0.0, 25.4),
    "°F": (-32.0, 5 / 9),
    "psi": (0.0, 0.0689475729),
}
# Sentinel value that a sensor sends when a measurement fails.
FAULT_CODE = -999.0


def convert_to_standard_unit() -> Column:
    """Convert `value` to the standard unit, or null if it is invalid. An unknown or null `unit` is not converted."""
    value, unit = col("value"), col("unit")
    conversions = [
        when(unit == name, (value + offset) * factor)
        for name, (offset, factor) in UNIT_CONVERSIONS.items()
    ]
    return when(
        is_finite("value") & (value != FAULT_CODE), coalesce(*conversions, value)
    )
