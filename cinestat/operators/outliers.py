"""Outliers of several measures together, by Mahalanobis distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.session import cut_lineage


@dataclass(frozen=True)
class Shape:
    """Mean vector and inverse covariance matrix of some columns."""

    mean: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Shape | None:
        """Sample moments from one aggregate; None if the covariance has no inverse."""
        pairs = [F.covar_samp(a, b) for a in columns for b in columns]
        n, *values = df.agg(F.count(F.lit(1)), *map(F.avg, columns), *pairs).first()
        width = len(columns)
        if n <= width:
            return None
        mean, covariance = np.array(values[:width], float), np.array(values[width:], float).reshape(width, width)
        spread = np.sqrt(np.diag(covariance))
        # Measured on correlations, so that the columns' units do not matter.
        if not spread.all() or np.linalg.det(covariance / np.outer(spread, spread)) < 1e-12:
            return None
        return cls(mean, np.linalg.inv(covariance))

    def distance(self, columns: Sequence[str]) -> Column:
        apart = [F.col(c) - float(m) for c, m in zip(columns, self.mean, strict=True)]
        terms = [a * b * float(w) for a, row in zip(apart, self.inverse, strict=True) for b, w in zip(apart, row, strict=True)]
        return F.sqrt(F.greatest(sum(terms[1:], terms[0]), F.lit(0.0)))


def joint_outliers(df: DataFrame, columns: Sequence[str], limit: float = 3.0) -> DataFrame:
    """Add ``is_outlier`` and ``distance`` of the joint values of some columns, none of them NULL.

    Outliers widen the very spread that they are measured by, so each round removes the rows
    beyond ``limit`` and measures the rest again, until a round removes none or the rest has
    no inverse covariance. A removed row never returns. Distances are those of the last
    round, NULL without an inverse. Only sums reach the Spark driver.
    """
    rows = cut_lineage(df.withColumn("is_outlier", F.lit(False)))
    while True:
        shape = Shape.of(rows.where("NOT is_outlier"), columns)
        if shape is None:
            return rows.withColumn("distance", F.lit(None).cast("double"))
        distance = shape.distance(columns)
        beyond = ~F.col("is_outlier") & (distance > limit)
        if rows.where(beyond).isEmpty():
            return rows.withColumn("distance", distance)
        rows = cut_lineage(rows.withColumn("is_outlier", F.col("is_outlier") | beyond))
