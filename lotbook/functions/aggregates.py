"""Aggregate functions with explicit handling of nulls and constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, stddev_pop, try_divide, when


def strict_sum(amount: Column | str) -> Column:
    """Return the sum, or null if any value is null. The built-in ``sum`` silently skips nulls."""
    return when(count(amount) == count("*"), F.sum(amount))


def has_multiple_values(column: Column | str) -> Column:
    """Check for multiple distinct values, avoiding the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(covar_pop(left, right), stddev_product),
    )
