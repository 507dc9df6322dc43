"""Aggregates with the reports' null rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from facturo.sources.schemas import MONEY


def money_sum(c: Column) -> Column:
    """Sum of amounts as decimal(18,2); missing amounts count as 0, and so does an all-null group."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def count_rows() -> Column:
    """Number of rows, whatever their values."""
    return F.count(F.lit(1))
