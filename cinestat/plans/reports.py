"""Report jobs over the cleaned catalogue and the deduplicated movies.

Every job takes a session and the folder holding the catalogue tables and returns a lazy
DataFrame. Aggregations are two-phase (map-side partial aggregation), windows run only on
small aggregated tables or behind a partial group limit, and no job collects rows to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions.text import genre_tokens, name_list, norm_title
from cinestat.operators import summaries as S
from cinestat.operators.clean import split_explode
from cinestat.operators.measures import with_roi, year_range
from cinestat.operators.ranking import nearest_rank_quantiles, previous_in_group, running_total, top_ranked
from cinestat.plans import movies as mv
from cinestat.plans.cleaning import base_table
from cinestat.schema import DEFAULT_SETTINGS
from cinestat.session import work_path

SETTINGS = DEFAULT_SETTINGS


def _clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.clean_movie_genres(base_table(spark, data_dir))


def _survivors(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return mv.dedupe_movies(base_table(spark, data_dir), columns or None)


def _roi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_roi(_clean_rows(spark, data_dir), SETTINGS.roi_low, SETTINGS.roi_high)


def _trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.time_trend_analysis(_clean_rows(spark, data_dir), SETTINGS.trend_first_year, SETTINGS.trend_last_year)


# ---------------------------------------------------------------------------------------------
# The three published genre reports


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: movie-genre rows, mean rating and total revenue of the cleaned catalogue."""
    return S.genre_distribution(_clean_rows(spark, data_dir))


def time_trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year (2000 to 2023) and genre: rows, mean rating and total revenue."""
    return _trend(spark, data_dir)


def average_roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: mean ROI of cleaned rows whose ROI lies between -2 and 20."""
    return S.average_roi_by_genre(_clean_rows(spark, data_dir), SETTINGS.roi_low, SETTINGS.roi_high)


def publish_genre_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three reports once from the base table and replace their published tables.

    The tables are external Parquet tables in a fresh database under the session's work
    folder. Output: one row per published table with the rows written.
    """
    root = work_path(spark, "reports")
    database = "reports_" + root.rsplit("-", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/db'")
    targets = {name: f"{database}.{name}" for name in mv.REPORT_NAMES}
    locations = {name: f"{root}/{name}" for name in mv.REPORT_NAMES}
    written = mv.publish_reports(base_table(spark, data_dir), targets, locations, SETTINGS)
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


# ---------------------------------------------------------------------------------------------
# Genre profiles of the cleaned rows


def runtime_profile_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: shortest, longest and mean runtime of cleaned movie-genre rows."""
    return _clean_rows(spark, data_dir).groupBy("genre").agg(
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
        F.avg("runtime").alias("mean_runtime"),
    )


def vote_weighted_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: vote-weighted mean rating beside the plain mean."""
    return _clean_rows(spark, data_dir).groupBy("genre").agg(
        F.sum("vote_count").alias("total_votes"),
        F.try_divide(F.sum(F.col("vote_average") * F.col("vote_count")), F.sum("vote_count")).alias("weighted_rating"),
        F.avg("vote_average").alias("average_rating"),
    )


def genre_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: exact nearest-rank median and 90th percentile of budget and revenue."""
    rows = _clean_rows(spark, data_dir)
    stacked = rows.select(
        "genre",
        F.inline(
            F.array(
                F.struct(F.lit("budget").alias("measure"), F.col("budget").alias("value")),
                F.struct(F.lit("revenue").alias("measure"), F.col("revenue").alias("value")),
            )
        ),
    )
    q = nearest_rank_quantiles(stacked, ["genre", "measure"], "value", {"median": 0.5, "p90": 0.9})

    def pick(measure: str, stat: str):
        return F.max(F.when(F.col("measure") == measure, F.col(stat))).alias(f"{stat}_{measure}")

    return q.groupBy("genre").agg(
        pick("budget", "median"), pick("budget", "p90"), pick("revenue", "median"), pick("revenue", "p90")
    )


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: distribution count beside the trend counts over all years and the window."""
    rows = _clean_rows(spark, data_dir)
    per_year = S.genre_summary(rows, ["year", "genre"])
    in_window = F.col("year").between(SETTINGS.trend_first_year, SETTINGS.trend_last_year)
    rolled = per_year.groupBy("genre").agg(
        F.sum("movie_count").alias("all_years_count"),
        F.coalesce(F.sum(F.when(in_window, F.col("movie_count"))), F.lit(0)).cast("bigint").alias("window_count"),
    )
    distribution = S.genre_distribution(rows).select("genre", F.col("movie_count").alias("distribution_count"))
    return distribution.join(rolled, "genre", "full").select(
        "genre",
        F.coalesce("distribution_count", F.lit(0)).cast("bigint").alias("distribution_count"),
        F.coalesce("all_years_count", F.lit(0)).cast("bigint").alias("all_years_count"),
        F.coalesce("window_count", F.lit(0)).cast("bigint").alias("window_count"),
    )


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of movie-genre rows within each release decade."""
    rows = _clean_rows(spark, data_dir).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    counts = rows.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("decade"))
    return counts.withColumn("share", F.col("rows") / total)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cleaned movies list each unordered pair of different genres together."""
    movies = mv.clean_movies(base_table(spark, data_dir)).movies
    tokens = F.array_sort(F.array_distinct(genre_tokens("genres")))
    pairs = F.flatten(
        F.transform(
            tokens,
            lambda a, i: F.transform(
                F.slice(tokens, i + 2, F.greatest(F.size(tokens), F.lit(1))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        movies.select(F.inline(pairs))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def top_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trend year, the three genres with the most rows, ties kept."""
    trend = _trend(spark, data_dir).select("year", "genre", "movie_count")
    ranked = top_ranked(trend, ["year"], F.col("movie_count").desc(), 3)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def year_over_year_genre_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and trend year: rows and the change against the genre's previous year with rows."""
    trend = _trend(spark, data_dir).select("year", "genre", "movie_count")
    prev = previous_in_group(trend, ["genre"], "year", ["year", "movie_count"])
    change = F.col("movie_count") - F.col("prev_movie_count")
    return prev.select(
        "year",
        "genre",
        "movie_count",
        F.col("prev_year").cast("int").alias("prev_year"),
        F.col("prev_movie_count").alias("prev_count"),
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("prev_movie_count").cast("double")).alias("growth"),
    )


def cumulative_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of movie-genre rows per genre over release years."""
    counts = _clean_rows(spark, data_dir).groupBy("year", "genre").agg(F.count(F.lit(1)).alias("movie_count"))
    return running_total(counts, ["genre"], "year", "movie_count", "cumulative_count")


def top_popular_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular cleaned movies of each genre, ties kept."""
    survivors = _survivors(spark, data_dir)
    movies = mv.clean_movies_from_survivors(survivors).movies
    tokens = movies.select("id", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
    named = tokens.join(survivors.select("id", "title", "popularity"), "id")
    ranked = top_ranked(named, ["genre"], F.col("popularity").desc(), 10)
    return ranked.select("genre", "id", "title", "popularity", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------------------------------------
# ROI reports


def budget_band_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROI, rows and distinct movies per budget band of the ROI rows."""
    b = F.col("budget")
    band = (
        F.when(b < 1, "negative")
        .when(b < 1_000_000, "under_1m")
        .when(b < 10_000_000, "1m_10m")
        .when(b < 50_000_000, "10m_50m")
        .when(b < 100_000_000, "50m_100m")
        .otherwise("over_100m")
    )
    return _roi_rows(spark, data_dir).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("movies"),
        F.avg("roi").alias("average_ROI"),
    )


def roi_by_year_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROI per trend year and genre."""
    rows = year_range(_roi_rows(spark, data_dir), SETTINGS.trend_first_year, SETTINGS.trend_last_year)
    return rows.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("rows"), F.avg("roi").alias("average_ROI"))


# ---------------------------------------------------------------------------------------------
# Catalogue breakdowns of the deduplicated movies


def status_breakdown_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per release year and production status, NULLs as their own values."""
    return (
        _survivors(spark, data_dir, "release_date", "status")
        .groupBy(F.year("release_date").alias("release_year"), "status")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def release_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies released per calendar month, and how many of them have revenue."""
    return (
        _survivors(spark, data_dir, "release_date", "revenue")
        .where(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").alias("release_year"), F.month("release_date").alias("release_month"))
        .agg(F.count(F.lit(1)).alias("movies"), F.count_if(F.col("revenue") > 0).alias("with_revenue"))
    )


def adult_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token of the deduplicated catalogue: movies and adult-flagged movies."""
    survivors = _survivors(spark, data_dir, "genres", "adult").where(F.col("genres").isNotNull())
    tokens = survivors.select("id", "adult", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
    return tokens.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.count_if(F.col("adult")).alias("adult_movies")
    )


def _name_distribution(spark: SparkSession, data_dir: str, col: str, into: str) -> DataFrame:
    measures = ("revenue", "vote_count", "vote_average")
    survivors = _survivors(spark, data_dir, *measures, col)
    return survivors.select("id", *measures, F.explode(name_list(col)).alias(into))


def company_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production company: movies and their total known revenue."""
    names = _name_distribution(spark, data_dir, "production_companies", "company")
    return names.groupBy("company").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))), F.lit(0)).cast("bigint").alias("total_revenue"),
    )


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production country: movies, movies with known revenue and their total revenue."""
    names = _name_distribution(spark, data_dir, "production_countries", "country")
    known = F.col("revenue") > 0
    return names.groupBy("country").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(known).alias("movies_with_revenue"),
        F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0)).cast("bigint").alias("total_revenue"),
    )


def spoken_language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spoken language: movies and the mean rating of those with votes."""
    names = _name_distribution(spark, data_dir, "spoken_languages", "language")
    return names.groupBy("language").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average"))).alias("average_rating"),
    )


def original_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of catalogue movies per original language, NULL as one group."""
    survivors = _survivors(spark, data_dir, "original_language")
    total = survivors.agg(F.count(F.lit(1))).scalar()
    counts = survivors.groupBy("original_language").agg(F.count(F.lit(1)).alias("movies"))
    return counts.withColumn("share", F.col("movies") / total)


def duplicate_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids sharing a normalised title and release year: likely the same film."""
    survivors = _survivors(spark, data_dir, "title", "release_date").dropna(subset=["title", "release_date"])
    keyed = survivors.select("id", norm_title("title").alias("norm_title"), F.year("release_date").alias("release_year"))
    groups = keyed.groupBy("norm_title", "release_year").agg(
        F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("movies")
    )
    return groups.where(F.col("movies") >= 2)


def imdb_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """External film ids attached to more than one catalogue id, across all versions."""
    pairs = base_table(spark, data_dir).where(F.col("imdb_id").isNotNull()).select("imdb_id", "id").distinct()
    groups = pairs.groupBy("imdb_id").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("movies"))
    return groups.where(F.col("movies") >= 2)


# ---------------------------------------------------------------------------------------------
# Data-quality views of the reports


def imputed_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: cleaned rows and the share whose budget, revenue or rating was filled in.

    Shows how much of each published figure rests on imputed means rather than read values.
    """
    movies = mv.clean_movies(base_table(spark, data_dir), flags=True).movies
    rows = movies.select(
        F.explode(genre_tokens("genres")).alias("genre"), "imputed_budget", "imputed_revenue", "imputed_vote_average"
    )
    n = F.count(F.lit(1))
    return rows.groupBy("genre").agg(
        n.alias("rows"),
        (F.count_if("imputed_budget") / n).alias("imputed_budget_share"),
        (F.count_if("imputed_revenue") / n).alias("imputed_revenue_share"),
        (F.count_if("imputed_vote_average") / n).alias("imputed_rating_share"),
    )


def genre_token_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens of the base table that differ only by whitespace.

    Tokens are lower-cased, as in all reports. Each group is keyed by the token with all
    whitespace (including no-break spaces) removed; only keys spelled in more than one way
    are listed, with the spellings and the number of token rows.
    """
    base = base_table(spark, data_dir).where(F.col("genres").isNotNull())
    tokens = base.select(F.explode(genre_tokens("genres")).alias("genre"))
    keyed = tokens.withColumn("variant_key", F.regexp_replace("genre", "[\\s\\p{Z}]+", ""))
    spellings = keyed.groupBy("variant_key", "genre").agg(F.count(F.lit(1)).alias("n"))
    groups = spellings.groupBy("variant_key").agg(
        F.array_sort(F.collect_list("genre")).alias("spellings"), F.sum("n").alias("rows")
    )
    return groups.where(F.size("spellings") > 1)


def budget_revenue_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: how closely revenue follows budget, over all rows and over those with both values read.

    Imputed means flatten the relation, so the published ROI is only as good as the known
    rows. Correlations and the slope are NULL where a side does not vary.
    """
    cleaned = mv.clean_movies(base_table(spark, data_dir), flags=True).movies
    paired = F.col("budget").isNotNull() & F.col("revenue").isNotNull()
    known = ~F.col("imputed_budget") & ~F.col("imputed_revenue")
    rows = split_explode(cleaned.withColumns({"paired": paired, "known": known}), "genres", "genre")

    def relation(where: str, *spreads: str) -> Column:
        """Covariance where a flag holds, over the given spreads of budget and revenue; NULL unless these values vary."""
        value = {c: F.when(F.col(where), F.col(c).cast("double")) for c in ("revenue", "budget")}
        vary, spread = F.lit(True), F.lit(1.0)
        for c in spreads:
            vary &= F.min(value[c]) < F.max(value[c])
            spread *= F.stddev_pop(value[c])
        return F.when(vary, F.try_divide(F.covar_pop(value["revenue"], value["budget"]), spread))

    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rows"),
        relation("paired", "budget", "revenue").alias("correlation"),
        F.count_if("known").alias("known_rows"),
        relation("known", "budget", "revenue").alias("known_correlation"),
        relation("known", "budget", "budget").alias("known_slope"),
    )
