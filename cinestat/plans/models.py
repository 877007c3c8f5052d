"""Model-based jobs on the cleaned catalogue, trained and applied with Spark MLlib.

Every model is a distributed MLlib estimator (least squares, naive Bayes, k-means), fed by
feature columns built from Spark expressions. Movies whose id is divisible by 5 are held
out of training, so splits are deterministic and need no shuffle. Genre tokens and
overview words are hashed into a fixed number of features, so no vocabulary grows with the
catalogue and no token is left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.text import genre_tokens, word_set
from cinestat.plans import movies as mv
from cinestat.plans.cleaning import base_table
from cinestat.session import cut_lineage

GENRE_FEATURES = 512
#: Predictions of log measures stay below this, so their exponentials fit a bigint.
LARGEST_LOG = 40.0
TEXT_FEATURES = 1 << 16
#: A genre is suggested only if this share of the labelled movies has it, so a model holds 200 genres at most.
SMALLEST_GENRE_SHARE = 0.005


def _log1p_positive(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _from_log(prediction: str) -> Column:
    """A predicted log measure as a measure, never negative."""
    return F.expm1(F.greatest(F.least(prediction, F.lit(LARGEST_LOG)), F.lit(0.0)))


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned movies with their popularity and genre tokens, plus which measures were read.

    One row per cleaned movie: id, year, runtime, budget, revenue, vote_count,
    vote_average, popularity, genre_list, and imputed_* flags. The rows are computed once
    and kept in the checkpoint folder, since every fit passes over them several times.
    """
    survivors = mv.dedupe_movies(base_table(spark, data_dir))
    cleaned = mv.clean_movies(survivors, deduped=True, flags=True).movies
    named = cleaned.join(survivors.select("id", "popularity"), "id")
    return cut_lineage(named.withColumn("genre_list", F.array_distinct(genre_tokens("genres"))).drop("genres"))


def _assemble(movies: DataFrame, logs: list[str], plain: list[str], flags: list[str] = ()) -> DataFrame:
    """Add a ``features`` vector of numbers with unit deviation and hashed genre indicators.

    The numbers are logs of skewed measures, other measures as they are, and missing flags.
    """
    inputs = (
        {f"in_{c}": _log1p_positive(c) for c in logs}
        | {f"in_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in plain}
        | {f"in_{c}": F.col(c).cast("double") for c in flags}
    )
    hashed = HashingTF(inputCol="genre_list", outputCol="genre_vec", numFeatures=GENRE_FEATURES, binary=True)
    numbers = VectorAssembler(inputCols=list(inputs), outputCol="numbers")
    scaler = StandardScaler(inputCol="numbers", outputCol="scaled", withStd=True)
    combined = VectorAssembler(inputCols=["scaled", "genre_vec"], outputCol="features")
    rows = movies.withColumns(inputs)
    features = Pipeline(stages=[hashed, numbers, scaler, combined]).fit(rows).transform(rows)
    return features.drop(*inputs, "genre_vec", "numbers", "scaled")


def _least_squares(label: str) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.1, solver="normal")


def predict_revenue(movies: DataFrame) -> DataFrame:
    """Predict revenue with a least-squares model of log revenue.

    ``movies`` has the columns of ``movie_features``. The model is fitted on movies whose
    revenue was read, leaving out ids divisible by 5, whose revenue it never sees. Adds
    ``split`` ('train', 'held_out' or 'unknown') and ``predicted_revenue``, which is NULL if
    no movie is left to train on.
    """
    split = F.when(F.col("imputed_revenue"), "unknown").when(F.col("id") % 5 == 0, "held_out").otherwise("train")
    split_movies = movies.withColumns({"split": split, "log_revenue": _log1p_positive("revenue")})
    if split_movies.where("split = 'train'").isEmpty():
        return split_movies.select(*movies.columns, "split", F.lit(None).cast("double").alias("predicted_revenue"))
    featured = _assemble(
        split_movies,
        logs=["budget", "vote_count", "popularity"],
        plain=["runtime", "year"],
        flags=["imputed_budget", "imputed_vote_count", "imputed_runtime"],
    )
    model = _least_squares("log_revenue").fit(featured.where(F.col("split") == "train"))
    scored = model.transform(featured).withColumn("predicted_revenue", _from_log("prediction"))
    return scored.select(*movies.columns, "split", "predicted_revenue")


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cleaned movie's revenue from budget, votes, runtime, popularity, genres and year.

    Output per movie: id, revenue, revenue_known, split ('train', 'held_out' or 'unknown')
    and predicted_revenue (see ``predict_revenue``).
    """
    scored = predict_revenue(movie_features(spark, data_dir))
    return scored.select(
        "id", "revenue", (~F.col("imputed_revenue")).alias("revenue_known"), "split", "predicted_revenue"
    )


def revenue_errors(scored: DataFrame) -> DataFrame:
    """Held-out error of predicted revenue beside that of the training mean, per genre.

    Errors are root mean squares in units of revenue; a movie counts once in each of its
    genres. Output: genre, held_out_movies, mean_rmse, model_rmse. Both errors are NULL if
    there were no movies to train on.
    """
    revenue = F.col("revenue").cast("double")
    mean = scored.where(F.col("split") == "train").agg(F.avg("revenue")).scalar()
    tested = scored.where(F.col("split") == "held_out").select(
        F.explode("genre_list").alias("genre"),
        F.pow(revenue - mean, 2).alias("by_mean"),
        F.pow(revenue - F.col("predicted_revenue"), 2).alias("by_model"),
    )
    return tested.groupBy("genre").agg(
        F.count(F.lit(1)).alias("held_out_movies"),
        F.sqrt(F.avg("by_mean")).alias("mean_rmse"),
        F.sqrt(F.avg("by_model")).alias("model_rmse"),
    )


def revenue_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the revenue model beats the training mean on held-out movies, per genre."""
    return revenue_errors(predict_revenue(movie_features(spark, data_dir)))


def impute_by_model(movies: DataFrame) -> DataFrame:
    """Replace imputed budgets, revenues and vote counts by predictions of least-squares models.

    ``movies`` has the columns of ``movie_features``. Each model is fitted on the movies
    where its measure was read. Predictions are rounded and never below 1.
    """
    out = _assemble(
        movies,
        logs=["popularity"],
        plain=["runtime", "vote_average", "year"],
        flags=["imputed_runtime", "imputed_vote_average"],
    )
    for target in ("budget", "revenue", "vote_count"):
        missing = F.col(f"imputed_{target}")
        known = out.where(~missing).withColumn("label", _log1p_positive(target))
        if known.isEmpty():
            continue
        predicted = F.greatest(F.round(_from_log("prediction")), F.lit(1.0)).cast("bigint")
        scored = _least_squares("label").fit(known).transform(out)
        out = scored.withColumn(target, F.when(missing, predicted).otherwise(F.col(target))).drop("prediction")
    return out.select(*movies.columns)


def learned_measure_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing budget, revenue and vote counts with model predictions instead of means.

    Output per cleaned movie: id, the three measures and whether each was predicted (see
    ``impute_by_model``).
    """
    measures = ("budget", "revenue", "vote_count")
    filled = impute_by_model(movie_features(spark, data_dir))
    return filled.select("id", *measures, *[F.col(f"imputed_{c}").alias(f"{c}_predicted") for c in measures])


def look_alike_clusters(movies: DataFrame, target_size: int = 500) -> DataFrame:
    """Split movies into clusters of similar measures and genres.

    ``movies`` has the columns of ``movie_features``. Bisecting k-means (fixed seed) over
    standardised measures and genre indicators splits every cluster of ``target_size`` or
    more movies, so clusters stay small however large the catalogue is; only movies that
    cannot be told apart stay together beyond it. Output: id, cluster, cluster_size and
    distance to the cluster mean.
    """
    featured = _assemble(
        movies, logs=["budget", "revenue", "vote_count"], plain=["runtime", "vote_average", "year"]
    ).select("id", "features")
    most = max(2, min(movies.count(), (1 << 31) - 1))
    kmeans = BisectingKMeans(
        predictionCol="cluster", k=most, minDivisibleClusterSize=target_size, maxIter=5, seed=7
    )
    assigned = kmeans.fit(featured).transform(featured)
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"), vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squares = F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return assigned.join(means, "cluster").select("id", "cluster", "cluster_size", distance.alias("distance"))


def movie_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cleaned movies into clusters of look-alike titles (see ``look_alike_clusters``)."""
    return look_alike_clusters(movie_features(spark, data_dir))


def suggest_genres(docs: DataFrame) -> DataFrame:
    """Train on documents with a label and suggest a label for those without one.

    ``docs`` holds id, words (array of distinct words) and label_genre (NULL when unknown).
    A multinomial naive Bayes model over hashed word counts is fitted on the labelled
    rows whose label is common enough (``SMALLEST_GENRE_SHARE``). Output per unlabelled
    row: id, suggested_genre, probability.
    """
    labelled = docs.where(F.col("label_genre").isNotNull())
    total = labelled.agg(F.count(F.lit(1))).scalar()
    sizes = labelled.groupBy("label_genre").agg(F.count(F.lit(1)).alias("n"))
    common = sizes.where(F.col("n") >= SMALLEST_GENRE_SHARE * total).select("label_genre")
    labelled = labelled.join(common, "label_genre", "left_semi")
    indexer = StringIndexer(inputCol="label_genre", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=TEXT_FEATURES)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[indexer, tf, bayes]).fit(labelled)
    to_genre = IndexToString(inputCol="prediction", outputCol="suggested_genre", labels=model.stages[0].labels)
    # Score with the text and model stages only: the label indexer would drop unlabelled rows.
    scorer = PipelineModel(stages=model.stages[1:])
    scored = to_genre.transform(scorer.transform(docs.where(F.col("label_genre").isNull())))
    return scored.select("id", "suggested_genre", F.array_max(vector_to_array("probability")).alias("probability"))


def genre_from_overview_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for deduplicated movies without genres, from their overview words.

    The training label of a movie with genres is its first genre token, with runs of white
    space made one space. Output per movie lacking genres but having an overview: id,
    suggested_genre, probability.
    """
    survivors = mv.dedupe_movies(base_table(spark, data_dir)).where(F.col("overview").isNotNull())
    first = F.trim(F.regexp_replace(F.element_at(genre_tokens("genres"), 1), "[\\s\\p{Z}]+", " "))
    return suggest_genres(
        cut_lineage(survivors.select("id", word_set("overview").alias("words"), first.alias("label_genre")))
    )
