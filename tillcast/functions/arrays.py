"""Helpers for row-wise calculations on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark doesn't eliminate common subexpressions inside lambda functions, so a value used by every
    array element would otherwise be recomputed for each one.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of ``func`` applied to each array element, as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def array_mean(
    values: Column, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Return the mean of ``func`` applied to each array element, or null for an empty array."""
    return let(values, lambda arr: F.try_divide(array_sum(arr, func), F.size(arr)))


def root_mean_square(values: Column) -> Column:
    """Return the root mean square of an array's elements."""
    return F.sqrt(array_mean(values, lambda x: x * x))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))
