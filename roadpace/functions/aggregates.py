"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, sqrt


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    return avg(F.abs(error))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in the group that satisfy the condition."""
    return count_if(condition) / count("*")


def has_multiple_values(*columns: str) -> Column:
    """Return whether any of the columns has multiple distinct values in the group. Exact, unlike a variance check."""
    return expr(" OR ".join(f"min(`{name}`) != max(`{name}`)" for name in columns))
