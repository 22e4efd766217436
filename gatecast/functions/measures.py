"""Numeric column expressions shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_absolute(value: Column | str) -> Column:
    """Aggregate function: return the mean absolute value, ignoring nulls."""
    return F.avg(F.abs(value))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows matching a condition, ignoring nulls."""
    return F.avg(condition.cast("double"))


def clip_upper(value: Column, limit: Column) -> Column:
    """Cap the value at `limit`. Unlike `least`, this preserves null values."""
    return F.when(value > limit, limit).otherwise(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
