"""ANSI-safe helpers for boolean conditions, division and rounding."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_finite(value: Column | str) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_metric(value: Column | str, digits: int = 4) -> Column:
    """Round half up, including values just below the midpoint due to floating-point error."""
    return F.round(F.round(value, 13), digits)
