"""Numeric expressions that return the same results with ANSI mode on or off."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def to_whole(value: Column) -> Column:
    """Round to a whole number using half-even rounding. Negative values are not clipped, and -0.0 becomes 0.0."""
    return F.bround(value) + 0.0


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return F.try_divide(100 * numerator, denominator)


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def sum_positive(value: Column) -> Column:
    """Aggregate: return the sum of the positive values."""
    return total(F.when(value > 0, value))


def has_variation(value: Column | str) -> Column:
    """Aggregate: return whether the values differ. Avoids variance, which floating-point error can make nonzero."""
    return F.min(value) < F.max(value)


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def row_mean(col_names: Sequence[str]) -> Column:
    """Return the row-wise mean of the named columns."""
    return F.expr(f"({' + '.join(col_names)}) / {len(col_names)}")


def row_stddev(col_names: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation of the named columns.

    Values are shifted by the first column. This avoids catastrophic cancellation with large values
    and gives exactly 0 when all values are equal.
    """
    first_col, *other_cols = col_names
    deltas = [f"double({col_name} - {first_col})" for col_name in other_cols]
    delta_sum = F.expr(" + ".join(deltas))
    sum_of_squares = F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
    return F.sqrt(
        (sum_of_squares - delta_sum * delta_sum / len(col_names)) / len(other_cols)
    )
