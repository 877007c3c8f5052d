"""Grouped summaries of cleaned movie-genre rows.

All summaries are two-phase hash aggregates: each map task pre-aggregates its rows per group
before the shuffle, so a genre holding a large share of the rows costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.measures import roi, with_roi, year_range


def genre_summary(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: movie-genre rows, plain mean rating and total revenue."""
    return rows.groupBy(*keys).agg(
        F.count("id").alias("movie_count"),
        F.avg("vote_average").alias("average_rating"),
        F.sum("revenue").alias("total_revenue"),
    )


def genre_distribution(rows: DataFrame) -> DataFrame:
    """Per genre: rows, mean rating and total revenue of cleaned movie-genre rows."""
    return genre_summary(rows, ["genre"])


def time_trend_analysis(rows: DataFrame, first: int = 2000, last: int = 2023) -> DataFrame:
    """Per release year and genre within [first, last]: rows, mean rating and total revenue."""
    return genre_summary(year_range(rows, first, last), ["year", "genre"])


def average_roi_by_genre(rows: DataFrame, low: float = -2.0, high: float = 20.0) -> DataFrame:
    """Per genre: mean of the per-row ROI values inside [low, high] (a mean of ratios)."""
    return with_roi(rows, low, high).groupBy("genre").agg(F.avg("roi").alias("average_ROI"))


def year_genre_partials(rows: DataFrame, low: float = -2.0, high: float = 20.0) -> DataFrame:
    """Additive partial sums per (year, genre) from which all three genre reports follow.

    One pass over the cleaned rows feeds every report; the result has one row per
    (year, genre) pair, so it is small whatever the size of the catalogue.
    """
    r = roi()
    in_range = r.between(F.lit(low), F.lit(high))
    return rows.groupBy("year", "genre").agg(
        F.count("id").alias("rows"),
        F.count("vote_average").alias("rated"),
        F.sum("vote_average").alias("rating_sum"),
        F.sum("revenue").alias("revenue_sum"),
        F.count(F.when(in_range, r)).alias("roi_rows"),
        F.sum(F.when(in_range, r)).alias("roi_sum"),
    )


def distribution_from_partials(partials: DataFrame) -> DataFrame:
    """genre_distribution rolled up from year_genre_partials."""
    return partials.groupBy("genre").agg(
        F.sum("rows").alias("movie_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("average_rating"),
        F.sum("revenue_sum").alias("total_revenue"),
    )


def trend_from_partials(partials: DataFrame, first: int = 2000, last: int = 2023) -> DataFrame:
    """time_trend_analysis from year_genre_partials."""
    return year_range(partials, first, last).select(
        "year",
        "genre",
        F.col("rows").alias("movie_count"),
        F.try_divide(F.col("rating_sum"), F.col("rated")).alias("average_rating"),
        F.col("revenue_sum").alias("total_revenue"),
    )


def roi_from_partials(partials: DataFrame) -> DataFrame:
    """average_roi_by_genre rolled up from year_genre_partials; genres without kept rows are absent."""
    return (
        partials.groupBy("genre")
        .agg(F.try_divide(F.sum("roi_sum"), F.sum("roi_rows")).alias("average_ROI"), F.sum("roi_rows").alias("_kept"))
        .where("_kept > 0")
        .drop("_kept")
    )
