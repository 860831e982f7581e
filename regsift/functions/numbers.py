"""Column expressions for counts, sums and ratios."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return ``100 * numerator / denominator`` rounded half away from zero, or 0 if the denominator is 0.

    Rounding uses integer arithmetic because floating-point error can round a tie the wrong way.
    """
    scale = 10**decimals
    scaled_pct = F.call_function(
        "div", F.abs(numerator) * (200 * scale) + denominator, denominator * 2
    )
    return F.when(denominator == 0, 0.0).otherwise(
        F.when(numerator < 0, -scaled_pct).otherwise(scaled_pct) / scale
    )
