"""Derived measures and range filters of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def roi(gain: Column | str = "revenue", cost: Column | str = "budget") -> Column:
    """Return on investment as a ratio, (gain - cost) / cost; NULL for a zero or NULL cost."""
    gain = F.col(gain) if isinstance(gain, str) else gain
    cost = F.col(cost) if isinstance(cost, str) else cost
    return F.try_divide(F.try_subtract(gain, cost).cast("double"), cost.cast("double"))


def value_range(df: DataFrame, col: str, low: float, high: float) -> DataFrame:
    """Keep rows whose column lies in [low, high]; rows outside, or NULL, are dropped."""
    return df.where(F.col(col).between(F.lit(low), F.lit(high)))


def roi_range(df: DataFrame, low: float = -2.0, high: float = 20.0, col: str = "roi") -> DataFrame:
    """Keep rows whose ROI lies in [low, high]; rows outside are dropped, not clamped."""
    return value_range(df, col, low, high)


def with_roi(df: DataFrame, low: float = -2.0, high: float = 20.0, into: str = "roi") -> DataFrame:
    """Add the per-row ROI and keep rows with ``low <= roi <= high``."""
    return roi_range(df.withColumn(into, roi()), low, high, into)


def year_range(df: DataFrame, first: int, last: int, col: str = "year") -> DataFrame:
    """Keep rows whose year lies in [first, last]."""
    return value_range(df, col, first, last)
