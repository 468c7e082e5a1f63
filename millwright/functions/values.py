"""Column expressions for handling nulls, non-finite values and counts."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

NULL_LABEL = "(none)"


def is_finite(name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so two bounds suffice."""
    return (col(name) > -math.inf) & (col(name) < math.inf)


def empty_to_null(name: str) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return when(col(name) != "", col(name))


def null_to_label(name: str) -> Column:
    """Replace null with '(none)', for use as a grouping label in reports."""
    return coalesce(col(name), lit(NULL_LABEL))


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def prevent_inlining(expr: Column) -> Column:
    """Make Spark evaluate an expensive expression once instead of inlining it into every filter that references it."""
    return explode(array(expr))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
