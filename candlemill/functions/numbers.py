"""Numeric helpers that treat NaN and infinity as missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column whose range or variance is below these thresholds is treated as constant.
RANGE_EPSILON = 1e-9
VARIANCE_EPSILON = 1e-12

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinity (Spark orders NaN above every number), and null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and greater than zero, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), as_column(value))


def is_finite_array(values: Column | str, length: int) -> Column:
    """Check that the array contains exactly ``length`` finite numbers. The result is never null."""
    is_valid = (F.size(values) == length) & F.forall(values, is_finite)
    return F.coalesce(is_valid, F.lit(False))


def change_pct(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from a non-zero ``base`` to ``value``."""
    return (as_column(value) / as_column(base) - 1) * 100


def pct_of(amount: Column | str, total: Column | str) -> Column:
    """Return ``amount`` as a percentage of a non-zero ``total``."""
    return as_column(amount) / as_column(total) * 100


def root_mean_square(value: Column | str) -> Column:
    """Return an aggregate expression for the root mean square of the non-null values."""
    value = as_column(value)
    return F.sqrt(F.avg(value * value))
