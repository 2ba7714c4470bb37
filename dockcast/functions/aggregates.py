"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when


def zero_fraction(count_column: str) -> Column:
    """Return the fraction of non-null values equal to 0, or null if there are no non-null values."""
    return avg((col(count_column) == 0).cast("int"))


def weighted_count(condition: Column, weight_column: str) -> Column:
    """Count the rows matching `condition`, weighting each row by `weight_column`."""
    return coalesce(F.sum(when(condition, col(weight_column))), lit(0))
