"""Predicates and statistics for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Some model versions store widths as 32-bit floats, which turns 0.95 into 0.949999988.
WIDTH_TOLERANCE = 1e-6


def is_finite(number: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN yields false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def has_width(width: float) -> Column:
    """Return whether a summary row's interval width (probability mass) matches ``width`` within tolerance."""
    return F.abs(F.col("_width") - width) <= WIDTH_TOLERANCE


def total(counts: Column | str) -> Column:
    """Sum the non-null values, returning 0 for an all-null group."""
    return F.coalesce(F.sum(counts), F.lit(0))


def variance(column: str) -> Column:
    """Return the sample variance, or exactly 0 if all values are equal.

    Spark's ``var_samp`` alone introduces floating-point error when it merges partitions.
    """
    return F.when(F.min(column) < F.max(column), F.var_samp(column)).otherwise(0.0)


def quantile_position(probability: float, n_values: Column) -> Column:
    """Return the zero-based fractional index of a quantile among ``n_values`` sorted values."""
    return (n_values - 1) * probability


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between two adjacent values at a fractional position, staying within their bounds."""
    return F.least(lower + (upper - lower) * (position - F.floor(position)), upper)


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    position = quantile_position(probability, F.size(values))
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return interpolate(lower, upper, position)
