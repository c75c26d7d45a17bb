"""Aggregates that preserve precision and return null instead of failing on degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.values import as_column


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rating_total(rating: Column | str) -> Column:
    """Return the exact sum of stored ratings. Their type is widened to avoid overflow at 2 * 10^10 fact rows."""
    return F.sum(as_column(rating).cast("decimal(8,3)"))


def rating_mean(rating: Column | str) -> Column:
    """Return the mean of stored ratings.

    Uses the exact sum so that equal means compare equal. ``avg`` would keep only seven decimal places.
    """
    return F.try_divide(rating_total(rating), F.count(rating)).cast("double")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is not a reliable test, because rounding can make it slightly positive for a constant.
    """
    return F.min(value) < F.max(value)


def deviation(value: Column | str) -> Column:
    """Return the sample standard deviation, or null if the value is constant."""
    return F.when(has_multiple_values(value), F.stddev_samp(value))


def correlation(col1: Column | str, col2: Column | str) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there."""
    col1, col2 = as_column(col1), as_column(col2)
    x = F.when(col2.isNotNull(), col1)
    y = F.when(col1.isNotNull(), col2)
    return F.try_divide(F.covar_samp(x, y), deviation(x) * deviation(y))
