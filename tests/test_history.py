"""Monthly report history against a report from scratch for every month."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cinestat.operators.summaries import genre_distribution
from cinestat.plans import movies as mv
from cinestat.plans.history import monthly_genre_distribution, report_history_by_month
from cinestat.plans.landing import catalog_files, first_landings, typed_landed_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_month_equals_a_report_from_scratch(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    got = report_history_by_month(spark, data_dir).collect()
    files = first_landings(catalog_files(spark, data_dir))
    records = typed_landed_records(spark, files, str(tmp_path / "files")).cache()
    first, last = files.agg(F.min("landed_at"), F.max("landed_at")).first()
    month, seen = first.date().replace(day=1), set()
    while month <= last.date():
        after = (month + datetime.timedelta(days=31)).replace(day=1)
        base = records.where(F.col("landed_at") < F.lit(datetime.datetime.combine(after, datetime.time())))
        expected = {r["genre"]: tuple(r)[1:] for r in genre_distribution(mv.clean_movie_genres(base)).collect()}
        found = {r["genre"]: tuple(r)[2:] for r in got if r["month"] == month}
        assert found.keys() == expected.keys()
        assert all(found[g] == pytest.approx(expected[g]) for g in expected)
        seen.add(month)
        month = after
    assert {r["month"] for r in got} <= seen


def test_months_without_landings_repeat_the_last_figures(spark):
    # Made-up records: one movie whose better version lands two months later, with other genres.
    rows = [("2026-01-31 23:59:59", 1, "2001-02-03", "Drama", 5), ("2026-04-01 00:00:00", 1, "2001-02-03", "Comedy", 9)]
    records = spark.createDataFrame(rows, "landed_at string, id long, release_date string, genres string, vote_count long").select(
        F.col("landed_at").cast("timestamp").alias("landed_at"), "id", F.to_date("release_date").alias("release_date"), "genres", "vote_count",
        *[F.lit(7).cast("bigint").alias(c) for c in ("runtime", "budget", "revenue")], F.lit(6.5).alias("vote_average"),
    )
    got = monthly_genre_distribution(records, records.select("landed_at")).collect()
    assert sorted((r["month"].month, r["genre"]) for r in got) == [(1, "drama"), (2, "drama"), (3, "drama"), (4, "comedy")]
