"""Arithmetic on doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, signum, when, zip_with


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return true for a finite positive number and false otherwise, including for null."""
    return coalesce(is_finite(value) & (as_column(value) > 0), lit(False))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clip_symmetric(value: Column | str, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_half_up(value: Column | str, decimals: int = 10) -> Column:
    """Round half away from zero, so sums differing only by floating-point error compare equal.

    Uses primitive arithmetic, whereas ``F.round`` allocates a ``BigDecimal`` per row. Values too
    large to have that many decimals are returned unchanged.
    """
    value = as_column(value)
    scale = 10.0**decimals
    scaled = (value * scale + signum(value) * 0.5).try_cast("long")
    return coalesce(scaled / scale, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of equal length."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value
