"""Joint outliers, trend breaks and misspelt titles against plain Python; planted cases are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestat.operators.breaks import level_periods
from cinestat.operators.spelling import close_titles
from cinestat.plans import analysis, cleaning
from cinestat.schema import SIGMA_COLUMNS
from tests.test_plans import executed_plan


def plain_outliers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    inside = np.ones(len(values), bool)
    while True:
        rest = values[inside]
        if len(rest) < 4 or np.linalg.matrix_rank(np.cov(rest.T)) < 3:
            return ~inside, None
        apart = values - rest.mean(0)
        distance = np.sqrt(np.einsum("ij,jk,ik->i", apart, np.linalg.inv(np.cov(rest.T)), apart))
        if not (inside & (distance > 3)).any():
            return ~inside, distance
        inside &= distance <= 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_joint_outliers_match_plain_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    movies = [r for r in cleaning.zero_measures_to_null(spark, data_dir).collect() if all((r[c] or 0) > 0 for c in SIGMA_COLUMNS)]
    got = {r["id"]: r for r in analysis.joint_outlier_movies(spark, data_dir).collect()}
    assert got.keys() == {r["id"] for r in movies}
    values = np.log(np.array([[r[c] for c in SIGMA_COLUMNS] for r in movies], float).reshape(-1, 3))
    outlier, distance = plain_outliers(values)
    alone = (np.abs(values - values.mean(0)) <= 3 * values.std(0, ddof=1)).all(1) if len(values) > 1 else np.ones(len(values), bool)
    for i, movie in enumerate(movies):
        row = got[movie["id"]]
        assert (row["is_outlier"], row["plausible_alone"]) == (outlier[i], alone[i])
        assert row["distance"] == (None if distance is None else pytest.approx(distance[i]))


def test_a_movie_that_is_plausible_alone_is_found(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(0, 1, 500)
    rows = np.column_stack([base, base + draw.normal(0, 0.05, 500), draw.normal(0, 1, 500)])
    rows[7] = [1.5, -1.5, 0]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "id long, a double, b double, c double")
    for scale in (1, 1e9):
        found = analysis.joint_outliers(df.withColumn("b", F.col("b") * scale), ["a", "b", "c"]).where("is_outlier").collect()
        assert 7 in {r["id"] for r in found} and len(found) < 20
    same = df.withColumn("c", F.lit(1.0))
    assert {(r["is_outlier"], r["distance"]) for r in analysis.joint_outliers(same, ["a", "b", "c"]).collect()} == {(False, None)}


def plain_periods(values: np.ndarray) -> list[tuple[int, int]]:
    """The best of all ways to cut a series."""
    noise, options = np.mean(np.diff(values) ** 2) / 2, []
    for count in range(len(values) // 4):
        for cuts in combinations(range(4, len(values) - 3), count):
            bounds = list(zip((0, *cuts), (*cuts, len(values)), strict=True))
            if all(b - a >= 4 for a, b in bounds):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in bounds) + 10 * noise * count
                options.append((cost, count, bounds))
    return min(options)[2]


def test_periods_are_the_best_of_all_cuts():
    draw = np.random.default_rng(2)
    for size in (0, 0.5, 2, 5) * 5:
        values = draw.normal(0, 0.1, 17) + size * (np.arange(17) >= 9) - size * (np.arange(17) >= 13)
        assert level_periods(values) == plain_periods(values)
    assert level_periods(np.full(24, 0.1)) == [(0, 24)]
    assert level_periods(np.repeat([0.1, 0.3], 12)) == [(0, 12), (12, 24)]


def test_trend_periods_cover_all_years(spark, data_root):
    rows = analysis.genre_trend_breaks(spark, f"{data_root}/sf0.01").collect()
    genres = {}
    for r in sorted(rows, key=lambda r: (r["genre"], r["from_year"])):
        genres.setdefault(r["genre"], []).append(r)
    assert len(genres) > 5
    for periods in genres.values():
        assert periods[0]["from_year"] == 2000 and periods[-1]["to_year"] == 2023 and periods[0]["change"] is None
        for a, b in zip(periods, periods[1:]):
            assert b["from_year"] == a["to_year"] + 1
            assert b["change"] == pytest.approx(b["mean_share"] - a["mean_share"])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_title_matches_equal_a_comparison_of_all_pairs(spark):
    draw, known = random.Random(6), []
    for i in range(250):
        known.append((i, "".join(draw.choice("abcd 日") for _ in range(draw.randrange(1, 30)))))
    new = []
    for i, (_, title) in enumerate(known * 2):
        letters = list(title)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randrange(2)] = draw.choice(["", "x", "ab"])
        new.append((1000 + i, "".join(letters).upper()))
    new += [(0, known[5][1]), (5000, None), (5001, "  "), (5002, known[9][1] + " ")]
    plain = lambda title: " ".join((title or "").lower().split())
    expected = {}
    for i, title in new:
        limit = min(2, len(plain(title)) // 8)
        near = [(edits(plain(title), plain(t)), j) for j, t in known if j and plain(t) and abs(len(plain(t)) - len(plain(title))) <= limit]
        near = [(d, j) for d, j in near if d <= limit]
        if i and plain(title) and near:
            expected[i] = (title, min(near)[0], sorted(j for d, j in near if d == min(near)[0]))
    frames = [spark.createDataFrame(rows, "id long, title string") for rows in (new, known)]
    got = {r["id"]: (r["title"], r["distance"], r["matches"]) for r in analysis.match_titles(*frames).collect()}
    assert got == expected and {d for _, d, _ in got.values()} == {0, 1, 2}


def test_substrings_of_titles_are_not_broadcast(spark):
    titles = [f"{i:05d} nights at the lake {i * i:09d}" for i in range(300)]
    frames = [spark.createDataFrame([(t[:-1] + end,) for t in titles], "title string") for end in "ab"]
    final, _ = executed_plan(close_titles(*frames))
    joins = [line for line in final.splitlines() if "Join [" in line and "part#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_new_movies_are_matched(spark, data_root):
    known = {r["id"] for r in cleaning.base_table(spark, f"{data_root}/sf0.01").select("id").collect()}
    for r in analysis.match_new_movies_by_title(spark, f"{data_root}/sf0.01").collect():
        assert r["id"] not in known and known.issuperset(r["matches"])
