"""Jobs over the base table that expose each cleaning step's rows or statistics.

Each job takes a session and the folder holding the catalogue tables and returns a lazy
DataFrame. They share the pipeline code of ``cinestat.plans.movies``, so every step shows
exactly the rows the genre reports are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.clean import column_means, impute_mean, measure_stats, split_explode, stats_scalar
from cinestat.operators.measures import with_roi
from cinestat.plans import movies as mv
from cinestat.schema import DEFAULT_SETTINGS, MEASURE_COLUMNS, SIGMA_COLUMNS
from cinestat.session import read_table


def base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed base table (every appended load)."""
    return read_table(spark, data_dir, "movie_loads")


def dedupe_movies_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie id: the most-voted, newest version, chosen deterministically."""
    return mv.dedupe_movies(base_table(spark, data_dir))


def drop_missing_date_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated movies whose survivor has both a release date and genres."""
    return mv.dedupe_movies(base_table(spark, data_dir)).dropna(subset=["release_date", "genres"])


def release_year_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytic columns plus the release year, for movies released by the last year."""
    return mv.dated_movies(base_table(spark, data_dir))


def zero_measures_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cut-off movies with zeros in the five measures read as missing."""
    return mv.prepared_movies(base_table(spark, data_dir))


def measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the mean of each measure over the prepared movies, ignoring missing values."""
    return column_means(mv.prepared_movies(base_table(spark, data_dir)), MEASURE_COLUMNS)


def impute_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared movies with missing measures filled by their (truncated) means."""
    return impute_mean(mv.prepared_movies(base_table(spark, data_dir)), MEASURE_COLUMNS)


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, 3-sigma bounds and rows outside, per screened measure."""
    settings = DEFAULT_SETTINGS
    prepared = mv.prepared_movies(base_table(spark, data_dir), settings)
    with_stats = prepared.withColumn(
        "_stats", stats_scalar(measure_stats(prepared, MEASURE_COLUMNS, SIGMA_COLUMNS, settings.sigma))
    )
    stats = F.col("_stats")
    imputed = impute_mean(with_stats, MEASURE_COLUMNS, stats)
    outside = imputed.agg(
        *[
            F.count_if(
                (F.col(c) < stats.getField(f"lower_{c}")) | (F.col(c) > stats.getField(f"upper_{c}"))
            ).alias(f"outside_{c}")
            for c in SIGMA_COLUMNS
        ],
        F.first("_stats").alias("_stats"),
    )
    stats = F.col("_stats")
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            stats.getField(f"imputed_mean_{c}").alias("mean"),
            stats.getField(f"imputed_stddev_{c}").alias("stddev"),
            stats.getField(f"lower_{c}").alias("lower"),
            stats.getField(f"upper_{c}").alias("upper"),
            F.col(f"outside_{c}").cast("bigint").alias("rows_outside"),
        )
        for c in SIGMA_COLUMNS
    ]
    return outside.select(F.inline(F.array(*entries)))


def sigma_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed movies whose budget, revenue and vote count lie within the 3-sigma bounds."""
    return mv.clean_movies(base_table(spark, data_dir)).movies


def explode_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base-table row's genres as (id, position, genre) tokens, without other cleaning."""
    base = base_table(spark, data_dir).select("id", "genres").where(F.col("genres").isNotNull())
    return split_explode(base, "genres", "genre", position="position").select("id", "position", "genre")


def clean_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table as cleaned movie-genre rows."""
    return mv.clean_movie_genres(base_table(spark, data_dir))


def movie_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned movie-genre row: ROI, kept only within the trusted range."""
    rows = mv.clean_movie_genres(base_table(spark, data_dir))
    settings = DEFAULT_SETTINGS
    return with_roi(rows, settings.roi_low, settings.roi_high).select("id", "genre", "budget", "revenue", "roi")
