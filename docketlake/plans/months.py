"""Helpers for (year, month) partitions, which are few enough to handle on the driver."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

Month = tuple[int, int]


def collect_months(df: DataFrame) -> set[Month]:
    """Collect the distinct (year, month) partitions in ``df``."""
    return {
        (year, month) for year, month in df.select("year", "month").distinct().collect()
    }


def in_months(months: Iterable[Month]) -> Column:
    """Return a predicate for ``months`` that uses only partition keys, to allow partition pruning."""
    month_keys = [year * 100 + month for year, month in months]
    return (col("year") * 100 + col("month")).isin(month_keys)
