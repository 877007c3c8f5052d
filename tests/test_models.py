"""Model-based jobs: structure of their outputs, and learning on made-up separable rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cinestat.plans import cleaning, models
from cinestat.plans import movies as mv


def test_revenue_regression_covers_every_cleaned_movie(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = models.revenue_regression(spark, data_dir).collect()
    cleaned = cleaning.sigma_outlier_filter(spark, data_dir).count()
    assert len(rows) == cleaned == len({r["id"] for r in rows})
    assert {r["split"] for r in rows} <= {"train", "held_out", "unknown"}
    assert all((r["split"] == "unknown") == (not r["revenue_known"]) for r in rows)
    assert all(math.isfinite(r["predicted_revenue"]) for r in rows)


def test_learned_imputation_only_fills_missing(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    survivors = mv.dedupe_movies(cleaning.base_table(spark, data_dir))
    cleaned = {r["id"]: r for r in mv.clean_movies(survivors, deduped=True, flags=True).movies.collect()}
    for r in models.learned_measure_imputation(spark, data_dir).collect():
        movie = cleaned[r["id"]]
        for c in ("budget", "revenue", "vote_count"):
            assert r[f"{c}_predicted"] == movie[f"imputed_{c}"]
            if r[f"{c}_predicted"]:
                assert r[c] >= 1
            else:
                assert r[c] == movie[c]


def test_similarity_clusters(spark, data_root):
    movies = models.movie_features(spark, f"{data_root}/sf0.01")
    rows = models.look_alike_clusters(movies, target_size=200).collect()
    assert len(rows) == movies.count()
    sizes = {}
    for r in rows:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
        assert r["distance"] >= 0
    assert max(sizes.values()) < 200
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in rows)


def test_suggest_genres_learns_separable_words(spark):
    # Made-up documents: each genre has its own vocabulary.
    vocab = {"western": ["horse", "saloon", "sheriff"], "space": ["rocket", "orbit", "alien"]}
    docs = []
    for i in range(60):
        genre = "western" if i % 2 else "space"
        docs.append((i, vocab[genre] + [f"filler{i}"], genre))
    docs += [(100, ["horse", "sheriff", "dust"], None), (101, ["orbit", "alien", "moon"], None)]
    df = spark.createDataFrame(docs, "id bigint, words array<string>, label_genre string")
    got = {r["id"]: r["suggested_genre"] for r in models.suggest_genres(df).collect()}
    assert got == {100: "western", 101: "space"}


def test_genre_classifier_suggests_known_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = models.genre_from_overview_classifier(spark, data_dir).collect()
    survivors = mv.dedupe_movies(cleaning.base_table(spark, data_dir))
    missing = survivors.where(F.col("genres").isNull() & F.col("overview").isNotNull()).count()
    assert len(rows) == missing
    assert all(0.0 <= r["probability"] <= 1.0 and r["suggested_genre"] for r in rows)


def made_up_movies(spark, n=600):
    """Invented movies: revenue is 3 times the budget and votes follow popularity; a tenth of each is missing."""
    i = F.col("id")
    budget = F.round(F.exp(10 + (i * 37 % 100) / 12.0)).cast("bigint")
    flags = {f"imputed_{c}": F.lit(False) for c in ("runtime", "budget", "vote_average")}
    return spark.range(n).withColumns(
        {
            "year": F.lit(2001),
            "runtime": F.lit(90) + i % 3,
            "budget": budget,
            "revenue": F.when(i % 10 == 3, 1_000_000).otherwise(3 * budget),
            "popularity": (1 + i * 53 % 100).cast("double"),
            "vote_count": F.when(i % 10 == 7, 500).otherwise(10 * (1 + i * 53 % 100)),
            "vote_average": F.lit(6.0),
            "genre_list": F.array(F.when(i % 2 == 0, "drama").otherwise("horror")),
            "imputed_revenue": i % 10 == 3,
            "imputed_vote_count": i % 10 == 7,
        }
        | flags
    )


def test_revenue_errors_match_plain_python(spark):
    movies = made_up_movies(spark)
    scored = models.predict_revenue(movies)
    rows = scored.select("id", "revenue", "genre_list", "split", "predicted_revenue").collect()
    trained = [r["revenue"] for r in rows if r["id"] % 5 and r["id"] % 10 != 3]
    mean = sum(trained) / len(trained)
    errors = {r["genre"]: r for r in models.revenue_errors(scored).collect()}
    assert set(errors) == {"drama", "horror"}
    for genre, error in errors.items():
        held = [r for r in rows if r["id"] % 5 == 0 and genre in r["genre_list"]]
        assert all(r["split"] == "held_out" for r in held) and error["held_out_movies"] == len(held)
        for name, guess in (("mean_rmse", lambda r: mean), ("model_rmse", lambda r: r["predicted_revenue"])):
            rmse = math.sqrt(sum((r["revenue"] - guess(r)) ** 2 for r in held) / len(held))
            assert math.isclose(error[name], rmse, rel_tol=1e-9)
        assert error["model_rmse"] < 0.5 * error["mean_rmse"]


def test_held_out_revenues_do_not_reach_the_model(spark):
    movies = made_up_movies(spark)
    changed = movies.withColumn("revenue", F.when(F.col("id") % 5 == 0, 7).otherwise(F.col("revenue")))
    before, after = ({r["id"]: r["predicted_revenue"] for r in models.predict_revenue(m).collect()} for m in (movies, changed))
    assert all(math.isclose(before[i], after[i], rel_tol=1e-6) for i in before)
    only_held_out = models.revenue_errors(models.predict_revenue(movies.where("id % 5 = 0"))).collect()
    assert all(r["held_out_movies"] > 0 and r["mean_rmse"] is None and r["model_rmse"] is None for r in only_held_out)


def test_missing_votes_are_predicted_from_popularity(spark):
    filled = models.impute_by_model(made_up_movies(spark)).where("imputed_vote_count")
    wrong = filled.agg(F.avg(F.abs(F.log(F.col("vote_count") / (10 * F.col("popularity")))))).first()[0]
    by_mean = filled.agg(F.avg(F.abs(F.log(500 / (10 * F.col("popularity")))))).first()[0]
    assert wrong < 0.5 * by_mean


def test_clusters_recover_known_groups(spark):
    # Made-up movies of two kinds that differ in every measure.
    kind = F.col("id") % 2
    movies = made_up_movies(spark, 200).withColumns(
        {
            "budget": F.when(kind == 0, 1_000).otherwise(10**8) + F.col("id"),
            "revenue": F.when(kind == 0, 1_000).otherwise(10**9) + F.col("id"),
            "runtime": F.when(kind == 0, 20).otherwise(150),
        }
    )
    clusters = models.look_alike_clusters(movies, target_size=150).withColumn("kind", kind)
    assert clusters.groupBy("cluster").agg(F.count_distinct("kind").alias("kinds")).where("kinds > 1").isEmpty()
    assert clusters.select("cluster").distinct().count() == 2
