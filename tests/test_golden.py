"""A 17-row catalogue that hits every cleaning boundary, with all three reports worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from cinestat.operators import summaries as S
from cinestat.operators.clean import dedupe_by_key
from cinestat.operators.measures import with_roi
from cinestat.plans import movies as mv
from cinestat.schema import SURVIVOR_ORDER_HEAD
from tests.compare import assert_rows_match

SCHEMA = (
    "id bigint, release_date date, genres string, runtime bigint, budget bigint, revenue bigint, "
    "vote_count bigint, vote_average double"
)


def d(text: str | None):
    return datetime.date.fromisoformat(text) if text else None


# (id, release_date, genres, runtime, budget, revenue, vote_count, vote_average)
GOLDEN = [
    (1, d("2000-01-01"), "Action, Drama", 100, 100, 300, 10, 7.0),  # duplicate id: 10 votes survive
    (1, d("2000-01-01"), "Action, Drama", 100, 100, 250, 5, 6.0),
    (2, d("1999-12-31"), "Drama", 90, 200, 100, 20, 6.0),  # counts everywhere but the trend
    (3, d("2023-12-31"), " COMEDY,Drama ", 0, 0, 400, 30, 8.0),  # budget filled with 8417
    (4, d("2024-01-01"), "Action", 95, 100, 100, 10, 5.0),  # dropped: after the cut-off
    (5, None, "Action", 95, 100, 100, 10, 5.0),  # dropped: no date
    (6, d("2010-06-01"), None, 95, 100, 100, 10, 5.0),  # dropped: no genres
    (7, d("2010-06-01"), "Action", 120, 10, 210, 10, 0.0),  # ROI 20 kept; rating imputed
    (8, d("2010-06-01"), "Horror", 80, 10, 211, 0, 5.0),  # ROI 20.1 dropped; votes imputed
    (9, d("2010-06-01"), "Comedy", 85, 100, -100, 15, 4.0),  # ROI -2 kept
    (10, d("2010-06-01"), "Comedy", 85, 100, -101, 15, 4.0),  # ROI -2.01 dropped
    (11, d("2015-03-01"), "Drama, Drama", 110, 50, 0, 25, 9.0),  # repeated token; revenue 215
    (12, d("2015-03-01"), "Action , Comedy,", 101, 150, 450, 12, 6.5),  # 'action ', 'comedy', ''
    (13, d("2015-03-01"), "Action", 140, 100000, 500, 18, 7.5),  # budget outlier
    (14, d("2020-09-01"), "Science Fiction", 105, 120, 360, 22, 7.0),
    (15, d("2020-09-01"), "Drama", 99, 80, 80, 8, 5.5),
    (16, d("2020-09-01"), "Action", 101, 90, 180, 14, 6.0),
]

DISTRIBUTION = [
    ("", 1, 6.5, 450),
    ("action", 3, 6.430556, 690),
    ("action ", 1, 6.5, 450),
    ("comedy", 4, 5.625, 649),
    ("drama", 6, 7.416667, 1310),
    ("horror", 1, 5.0, 211),
    ("science fiction", 1, 7.0, 360),
]

# Expected values are rounded to six decimals.
ROI = [
    ("", 2.0),
    ("action", 7.666667),
    ("action ", 2.0),
    ("comedy", -0.317492),
    ("drama", 1.191254),
    ("science fiction", 2.0),
]

TREND = [
    (2000, "action", 1, 7.0, 300),
    (2000, "drama", 1, 7.0, 300),
    (2010, "action", 1, 6.291667, 210),
    (2010, "comedy", 2, 4.0, -201),
    (2010, "horror", 1, 5.0, 211),
    (2015, "", 1, 6.5, 450),
    (2015, "action ", 1, 6.5, 450),
    (2015, "comedy", 1, 6.5, 450),
    (2015, "drama", 2, 9.0, 430),
    (2020, "action", 1, 6.0, 180),
    (2020, "drama", 1, 5.5, 80),
    (2020, "science fiction", 1, 7.0, 360),
    (2023, "comedy", 1, 8.0, 400),
    (2023, "drama", 1, 8.0, 400),
]


@pytest.fixture(scope="module")
def golden_rows(spark):
    base = spark.createDataFrame(GOLDEN, SCHEMA)
    return mv.clean_movie_genres(base)


def test_step_counts(spark):
    base = spark.createDataFrame(GOLDEN, SCHEMA)
    assert dedupe_by_key(base, ["id"], SURVIVOR_ORDER_HEAD).count() == 16
    assert mv.dated_movies(base).count() == 13
    cleaned = mv.clean_movies(base)
    assert cleaned.movies.count() == 12
    assert cleaned.genre_rows().count() == 17
    assert with_roi(cleaned.genre_rows()).count() == 15


def test_imputed_fill_values(spark):
    base = spark.createDataFrame(GOLDEN, SCHEMA)
    rows = {r["id"]: r for r in mv.clean_movies(base).movies.collect()}
    assert rows[3]["budget"] == 8417
    assert rows[11]["revenue"] == 215


def test_genre_distribution(golden_rows):
    assert_rows_match([tuple(r) for r in S.genre_distribution(golden_rows).collect()], DISTRIBUTION, rel=0, abs_=5e-7)


def test_average_roi(golden_rows):
    assert_rows_match([tuple(r) for r in S.average_roi_by_genre(golden_rows).collect()], ROI, rel=0, abs_=5e-7)


def test_time_trend(golden_rows):
    assert_rows_match([tuple(r) for r in S.time_trend_analysis(golden_rows).collect()], TREND, rel=0, abs_=5e-7)


def test_reports_from_shared_partials_agree(golden_rows):
    reports = mv.genre_reports(golden_rows)
    assert_rows_match([tuple(r) for r in reports["genre_distribution"].collect()], DISTRIBUTION, rel=0, abs_=5e-7)
    assert_rows_match([tuple(r) for r in reports["average_roi_by_genre"].collect()], ROI, rel=0, abs_=5e-7)
    assert_rows_match([tuple(r) for r in reports["time_trend_analysis"].collect()], TREND, rel=0, abs_=5e-7)
