"""Numeric feature functions. Null, NaN and infinite values are all treated as missing."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    value = column(value)
    # Spark orders NaN above infinity, so the second comparison also rejects NaN.
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace missing values with null."""
    return F.when(is_finite(value), column(value))


def finite_or_default(value: ColumnOrName, default: float) -> Column:
    """Replace missing values with `default`."""
    return F.when(is_finite(value), column(value)).otherwise(default)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def binarize(value: ColumnOrName, threshold: float = 0.0) -> Column:
    """Return 1 for values strictly above the threshold, otherwise 0. Missing values map to 0."""
    return indicator(finite_or_null(value) > threshold)


def replace_where(
    value: ColumnOrName, condition: Column, replacement: object
) -> Column:
    """Return `replacement` where the condition is true, otherwise the original value."""
    return F.when(condition, replacement).otherwise(column(value))


def recode(value: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Map values through a small lookup table, using `default` for null or unmapped values."""
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(lookup, column(value)), F.lit(default))


def square_root(value: ColumnOrName) -> Column:
    """Return the square root, or null for missing or negative values."""
    return F.when(finite_or_null(value) >= 0, F.sqrt(column(value)))


def floor_as_double(value: ColumnOrName) -> Column:
    """Return the floor as a double, avoiding the `bigint` range limit of `floor`."""
    rounded = F.rint(column(value))
    return rounded - indicator(rounded > column(value))


def speed(distance: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Compute distance per second. Durations under one second become -1 to flag those rows."""
    seconds = finite_or_null(seconds)
    return finite_or_null(distance) / replace_where(seconds, seconds < 1, -1)


def is_complete_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that an array has exactly `size` elements and none are missing. Never returns null."""
    is_complete = (F.array_size(column(vector)) == size) & F.forall(
        column(vector), is_finite
    )
    return F.coalesce(is_complete, F.lit(False))
