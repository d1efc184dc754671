"""Arithmetic that treats NaN, infinities and division by zero as missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, exp, lit, log, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and positive. Both predicates push down to a Parquet scan."""
    return (value > 0) & (value < math.inf)


def percent_of(value: Column | str, base: Column | str) -> Column:
    """Return the value as a percentage of `base`, or null if the base is null or zero."""
    return try_divide(value, base) * 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of a group's non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def sum_or_zero(value: Column | str) -> Column:
    """Return a group's sum, or zero instead of null if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def geometric_mean(value: Column | str) -> Column:
    """Return a group's geometric mean. Expects positive values."""
    return exp(avg(log(value)))


def single_value_or_null(value: Column | str) -> Column:
    """Return a group's only distinct non-null value, or null if it has none or several."""
    return when(F.min(value) == F.max(value), F.min(value))
