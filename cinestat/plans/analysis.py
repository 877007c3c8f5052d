"""Approximate summaries, iterative cleaning, entity resolution and near-duplicate search.

Approximate jobs use mergeable sketches (theta sketches, Greenwald-Khanna quantiles) that
aggregate map-side in bounded memory. Iterative jobs run one DataFrame job per round and
checkpoint each round's result, so no plan grows with the number of rounds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.text import name_list, norm_title, word_count, word_set
from cinestat.operators.breaks import level_periods
from cinestat.operators.clean import impute_mean, sigma_filter, stats_scalar
from cinestat.operators.graph import label_components, star_edges
from cinestat.operators.outliers import joint_outliers
from cinestat.operators.ranking import top_ranked
from cinestat.operators.similarity import near_duplicate_pairs
from cinestat.operators.spelling import close_titles
from cinestat.operators.summaries import time_trend_analysis
from cinestat.plans import movies as mv
from cinestat.plans.cleaning import base_table
from cinestat.plans.ingest import typed_export
from cinestat.schema import DEFAULT_SETTINGS, MEASURE_COLUMNS, SIGMA_COLUMNS
from cinestat.session import cut_lineage

# Quantile sketches keep rank error below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Theta sketches with 2**14 entries count exactly below 16384 distinct values and have a
# relative standard error of about 0.8% above.
THETA_LG_ENTRIES = 14


def approx_distinct_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cleaned movies per genre, from mergeable theta sketches."""
    rows = mv.clean_movie_genres(base_table(spark, data_dir))
    sketch = F.theta_sketch_agg("id", THETA_LG_ENTRIES)
    return rows.groupBy("genre").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_movies"))


def approx_genre_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of revenue per genre of the cleaned rows."""
    rows = mv.clean_movie_genres(base_table(spark, data_dir))
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("genre").agg(q.alias("q")).select(
        "genre",
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


def approx_median_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each measure's present values, as an alternative fill value."""
    prepared = mv.prepared_movies(base_table(spark, data_dir))
    wide = prepared.agg(
        *[F.count(c).alias(f"present_{c}") for c in MEASURE_COLUMNS],
        *[F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).cast("double").alias(f"median_{c}") for c in MEASURE_COLUMNS],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"present_{c}").alias("present"),
            F.col(f"median_{c}").alias("fill_value"),
        )
        for c in MEASURE_COLUMNS
    ]
    return wide.select(F.inline(F.array(*entries)))


def approx_top_companies(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The production companies on the most movies.

    Counts are two-phase aggregates (bounded per task, spilling to disk) over one row per
    movie and distinct company; the ranking keeps the top ``top`` with ties, and at most
    twice that many rows.
    """
    survivors = mv.dedupe_movies(base_table(spark, data_dir))
    names = survivors.select("id", F.explode(name_list("production_companies")).alias("company"))
    counts = names.groupBy("company").agg(F.count(F.lit(1)).alias("movies"))
    ranked = top_ranked(counts, [], F.col("movies").desc(), top)
    return ranked.orderBy(F.col("movies").desc(), "company").limit(2 * top).select(
        "company", F.col("movies").cast("double").alias("approx_movies")
    )


def iterative_sigma_clipping(spark: SparkSession, data_dir: str, max_rounds: int = 1000) -> DataFrame:
    """Repeat the 3-sigma filter on the surviving movies until a round removes nothing.

    Round one matches the published outlier filter. Every round is checkpointed.
    """
    prepared = mv.prepared_movies(base_table(spark, data_dir))
    imputed = impute_mean(prepared, MEASURE_COLUMNS)
    current = cut_lineage(imputed.select("id", *SIGMA_COLUMNS))
    size = current.count()
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        stats = current.agg(
            *[(F.avg(c) - DEFAULT_SETTINGS.sigma * F.stddev_samp(c)).alias(f"lower_{c}") for c in SIGMA_COLUMNS],
            *[(F.avg(c) + DEFAULT_SETTINGS.sigma * F.stddev_samp(c)).alias(f"upper_{c}") for c in SIGMA_COLUMNS],
        )
        kept = cut_lineage(sigma_filter(current, SIGMA_COLUMNS, DEFAULT_SETTINGS.sigma, stats_scalar(stats)))
        kept_size = kept.count()
        if kept_size == size:
            break
        current, size = kept, kept_size
    else:
        raise RuntimeError(f"sigma clipping did not settle in {max_rounds} rounds")
    return kept.withColumn("rounds", F.lit(rounds).cast("int"))


def movie_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue ids that denote the same film: shared external id, or same title and date.

    Links become star edges per shared key; groups are connected components.
    """
    rows = base_table(spark, data_dir).where(F.col("id") != 0)
    by_imdb = star_edges(rows.select("id", "imdb_id"), "id", "imdb_id")
    titled = rows.where(F.col("title").isNotNull() & F.col("release_date").isNotNull()).select(
        "id", F.concat_ws("\u0000", norm_title("title"), F.col("release_date").cast("string")).alias("title_date")
    )
    by_title = star_edges(titled, "id", "title_date")
    nodes = rows.select("id").distinct()
    labelled = label_components(nodes, "id", by_imdb.unionByName(by_title))
    return labelled.select(F.col("node").alias("id"), F.col("root").alias("entity_id"), F.col("size").alias("group_size"))


def company_coproduction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of production companies linked through co-produced movies."""
    survivors = mv.dedupe_movies(base_table(spark, data_dir))
    names = survivors.select("id", F.explode(name_list("production_companies")).alias("company"))
    edges = star_edges(names, "company", "id")
    nodes = names.select("company").distinct()
    labelled = label_components(nodes, "company", edges)
    return labelled.select(F.col("node").alias("company"), F.col("root").alias("component"), "size")


def near_duplicate_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different movies whose overviews share almost all their words."""
    survivors = mv.dedupe_movies(base_table(spark, data_dir)).where(F.col("overview").isNotNull())
    docs = survivors.where(word_count("overview") >= 5).select("id", word_set("overview").alias("words"))
    return near_duplicate_pairs(docs, "id", "words", threshold=0.7)


def joint_outlier_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose budget, revenue and vote count do not fit together, however plausible each is.

    Examined are movies with all three above 0, by their logarithms. Output: id, is_outlier,
    distance (see ``joint_outliers``) and plausible_alone, whether each measure lies within
    three deviations of its own mean.
    """
    logs = [f"log_{c}" for c in SIGMA_COLUMNS]
    movies = mv.prepared_movies(base_table(spark, data_dir))
    for c in SIGMA_COLUMNS:
        movies = movies.where(F.col(c) > 0).withColumn(f"log_{c}", F.log(F.col(c).cast("double")))
    judged = joint_outliers(movies.select("id", *logs), logs)
    alone = judged.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("spread")).alias(c) for c in logs])
    judged = judged.withColumn("_alone", stats_scalar(alone))
    plausible = F.lit(True)
    for c in logs:
        apart = F.abs(F.col(c) - F.col(f"_alone.{c}.mean"))
        plausible &= F.coalesce(apart <= 3 * F.col(f"_alone.{c}.spread"), F.lit(True))
    return judged.select("id", "is_outlier", "distance", plausible.alias("plausible_alone"))


def genre_periods(trend: DataFrame, first: int = 2000, last: int = 2023) -> DataFrame:
    """Periods in which each genre's share of the yearly movie-genre rows kept its level.

    ``trend`` has year, genre and movie_count; a missing year counts as 0. Each genre is a
    series of one value a year, so a task holds few rows of it. Output: genre, from_year,
    to_year, mean_share and change against the period before (NULL for the first).
    """
    shares = trend.join(trend.groupBy("year").agg(F.sum("movie_count").alias("all")), "year").select(
        "genre", "year", (F.col("movie_count") / F.col("all")).alias("share")
    )

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.set_index("year")["share"].reindex(range(first, last + 1), fill_value=0.0).to_numpy()
        periods = level_periods(values)
        means = pd.Series([values[a:b].mean() for a, b in periods])
        return pd.DataFrame(
            {
                "genre": rows["genre"].iloc[0],
                "from_year": [first + a for a, _ in periods],
                "to_year": [first + b - 1 for _, b in periods],
                "mean_share": means,
                "change": means.diff(),
            }
        )

    found = shares.groupBy("genre").applyInPandas(split, "genre string, from_year int, to_year int, mean_share double, change double")
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))


def genre_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a genre's share of releases moved to a lasting new level (see ``genre_periods``)."""
    rows = mv.clean_movie_genres(base_table(spark, data_dir))
    settings = DEFAULT_SETTINGS
    trend = time_trend_analysis(rows, settings.trend_first_year, settings.trend_last_year)
    return genre_periods(trend, settings.trend_first_year, settings.trend_last_year)


def match_titles(new: DataFrame, known: DataFrame) -> DataFrame:
    """New movies that the catalogue may already list under another id, by equal or slightly misspelt titles.

    Both inputs have id and title. Titles compare as in ``norm_title``; id 0 and rows without
    a title take no part. Output: id, title, distance to the closest known titles, and
    matches, the ids of the known movies that have them.
    """
    keyed = [
        cut_lineage(df.where("id <> 0").select("id", "title", norm_title("title").alias("key")).where("key <> ''")) for df in (new, known)
    ]
    pairs = close_titles(*[df.select(F.col("key").alias("title")) for df in keyed])
    pairs = top_ranked(pairs, ["title"], F.col("distance"), 1)
    ids = keyed[1].select("id", F.col("key").alias("known"))
    matches = pairs.join(ids, "known").groupBy("title", "distance").agg(F.array_sort(F.collect_list("id")).alias("matches"))
    found = keyed[0].join(matches.withColumnRenamed("title", "key"), "key")
    return found.select("id", "title", F.col("distance").cast("int").alias("distance"), "matches")


def match_new_movies_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies of today's export that the base table lacks by id but may hold by title (see ``match_titles``)."""
    known = mv.dedupe_movies(base_table(spark, data_dir)).select("id", "title")
    new = mv.dedupe_movies(typed_export(spark, data_dir)).select("id", "title").join(known.select("id"), "id", "left_anti")
    return match_titles(new, known)
