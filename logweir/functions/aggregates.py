"""Aggregation helpers that preserve column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def max_struct(*col_names: str) -> Column:
    """Return the maximum struct of the given columns, compared in column order."""
    return F.max(F.struct(*col_names))
