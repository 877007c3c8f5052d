"""Unit cases of the typing, cleaning and table operators on small rows built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cinestat.functions import coerce as C
from cinestat.functions.text import genre_tokens, name_list, norm_title, word_set
from cinestat.operators.clean import (
    dedupe_by_key,
    drop_missing,
    impute_mean,
    measure_stats,
    sigma_filter,
    stats_scalar,
)
from cinestat.operators.measures import roi
from cinestat.plans import movies as mv
from cinestat.schema import MOVIE_COLUMNS, MOVIE_SCHEMA, SURVIVOR_ORDER_HEAD
from cinestat.sources.csv import csv_scan
from cinestat.sources.tables import ensure_table, table_append, table_overwrite, table_schema


def values(spark, column, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(column(F.col("v"))).collect()]


def test_null_tokens(spark):
    assert values(spark, C.null_tokens, ["NA", "None", "n/a", "", "none", "Na", "#N/A N/A"]) == [
        None, None, None, None, "none", "Na", None,
    ]


def test_coerce_int(spark):
    texts = ["12.7", "-12.7", "1e3", "9007199254740993", "abc", "1d", "1_000", "inf", "1e30", None, " 5000 ", ".5"]
    assert values(spark, C.coerce_int, texts) == [12, -12, 1000, 9007199254740993, 0, 0, 0, 0, 0, 0, 5000, 0]


def test_coerce_budget_falls_back_to_null(spark):
    assert values(spark, lambda c: C.coerce_int(c, default=None), ["12.5", "unknown", None, "1e30"]) == [
        12, None, None, None,
    ]


def test_coerce_float(spark):
    assert values(spark, C.coerce_float, ["7.25", "high", "2f", "NaN", None, "1,5"]) == [7.25, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_coerce_bool(spark):
    assert values(spark, C.coerce_bool, ["True", "False", "false", "FALSE", "maybe", None, "0"]) == [
        True, False, False, False, True, True, True,
    ]


def test_coerce_date(spark):
    texts = ["2020-02-29", "1677-09-22", "2262-04-11", "2021-02-29", "2020", "soon", "1500-01-01", "2262-04-12", "12/05/1999"]
    got = values(spark, C.coerce_date, texts)
    assert got[:3] == [datetime.date(2020, 2, 29), datetime.date(1677, 9, 22), datetime.date(2262, 4, 11)]
    assert got[3:] == [None] * 6


def test_genre_tokens(spark):
    got = values(spark, genre_tokens, ["a , b,", "", "a,a", "Drama,\u00a0Comedy", " X,\tY "])
    assert got == [["a ", "b", ""], [""], ["a", "a"], ["drama", "\u00a0comedy"], ["x", "y"]]


def test_name_list_and_words(spark):
    assert values(spark, name_list, [" A, B ,A,, "]) == [["A", "B"]]
    assert values(spark, word_set, ["Hello, hello world-2 ÉTÉ"]) == [["hello", "world", "2", "été"]]


def test_norm_title(spark):
    # Made-up titles in full-width letters and odd spacing.
    assert values(spark, norm_title, ["  Ｔｈｅ  Movie　Two ", "the movie two"]) == ["the movie two", "the movie two"]


def test_dedupe_survivor_then_drop_missing(spark):
    rows = [(1, 10, None), (1, 5, "Drama"), (2, 3, "Drama")]
    df = spark.createDataFrame(rows, "id bigint, vote_count bigint, genres string")
    survivors = dedupe_by_key(df, ["id"], ["vote_count", "genres"])
    assert sorted(r["id"] for r in drop_missing(survivors, ["genres"]).collect()) == [2]


def test_dedupe_nulls_sort_last(spark):
    df = spark.createDataFrame([(1, None), (1, 2)], "id bigint, vote_count bigint")
    assert dedupe_by_key(df, ["id"], ["vote_count"]).collect()[0]["vote_count"] == 2


@pytest.mark.parametrize(
    "column, expected",
    [([1, 2, None], [1, 2, 1]), ([-1, -2, None], [-1, -2, -1]), ([None, None], [None, None])],
)
def test_impute_mean_truncates(spark, column, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(column)], "i int, x bigint")
    got = [r["x"] for r in impute_mean(df, ["x"]).orderBy("i").collect()]
    assert got == expected
    assert dict(impute_mean(df, ["x"]).dtypes)["x"] == "bigint"


def test_sigma_filter_edges(spark):
    constant = spark.createDataFrame([(5,), (5,), (5,)], "x bigint")
    assert sigma_filter(constant, ["x"]).count() == 3
    one = spark.createDataFrame([(5,)], "x bigint")
    assert sigma_filter(one, ["x"]).count() == 1
    empty = spark.createDataFrame([], "x bigint")
    assert sigma_filter(empty, ["x"]).count() == 0


def test_sigma_filter_drops_outlier(spark):
    df = spark.createDataFrame([(v,) for v in [10] * 20 + [10_000]], "x bigint")
    assert sorted({r["x"] for r in sigma_filter(df, ["x"]).collect()}) == [10]


def test_one_pass_moments_match_two_pass(spark):
    df = spark.createDataFrame([(v,) for v in [3, None, 7, 9, None, 100, 4]], "x bigint")
    stats = measure_stats(df, ["x"], ["x"]).collect()[0]
    filled = impute_mean(df, ["x"]).agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect()[0]
    assert stats["imputed_mean_x"] == pytest.approx(filled["m"], rel=1e-12)
    assert stats["imputed_stddev_x"] == pytest.approx(filled["s"], rel=1e-12)
    assert stats["fill_x"] == 24


def test_stats_scalar_shares_one_subquery(spark):
    df = spark.createDataFrame([(1, 2), (3, 4)], "a bigint, b bigint")
    s = stats_scalar(measure_stats(df, ["a", "b"], ["a", "b"]))
    out = df.select((F.col("a") - s.getField("mean_a")).alias("da"), (F.col("b") - s.getField("mean_b")).alias("db"))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReusedSubquery" in plan


def test_roi_zero_budget(spark):
    df = spark.createDataFrame([(300, 100), (5, 0), (5, None)], "revenue bigint, budget bigint")
    assert [r[0] for r in df.select(roi()).collect()] == [2.0, None, None]


def test_csv_scan_dialect(spark, tmp_path):
    # Made-up export text with quoted commas, doubled quotes, line breaks, CRLF and a short row.
    text = 'id,title,overview\r\n1,"A, ""B""","line one\r\nline two"\r\n\r\n2,C\r\n'
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode())
    rows = csv_scan(spark, str(path)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", 'A, "B"', "line one\nline two"), ("2", "C", None)]


def test_conform_schema(spark):
    shuffled = list(reversed(MOVIE_COLUMNS)) + ["extra"]
    raw = spark.createDataFrame([tuple("1" if c == "id" else None for c in shuffled)], ", ".join(f"{c} string" for c in shuffled))
    typed = mv.type_export(raw)
    assert typed.columns == MOVIE_COLUMNS
    assert typed.collect()[0]["id"] == 1
    with pytest.raises(ValueError, match="title"):
        mv.conform_schema(raw.drop("title"))
    bad = spark.createDataFrame([(None,)], "id bigint").select(
        "id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in MOVIE_SCHEMA.fields if f.name != "id"]
    )
    with pytest.raises(Exception, match="required"):
        mv.conform_schema(bad).collect()


def test_tables_create_append_overwrite(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS unit_db LOCATION '{tmp_path}/db'")
    name = "unit_db.movie"
    ensure_table(spark, name, MOVIE_SCHEMA, f"{tmp_path}/movie")
    row = mv.conform_schema(
        spark.createDataFrame([(7,)], "id bigint").select(
            "id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in MOVIE_SCHEMA.fields if f.name != "id"]
        )
    )
    assert table_append(row, name) == 1
    ensure_table(spark, name, MOVIE_SCHEMA, f"{tmp_path}/movie")
    assert spark.table(name).count() == 1
    table_append(row, name)
    assert spark.table(name).count() == 2
    assert [r["required"] for r in table_schema(spark, name).collect()] == [c == "id" for c in MOVIE_COLUMNS]
    report = spark.createDataFrame([("drama", 3)], "genre string, movie_count bigint")
    for _ in range(2):
        assert table_overwrite(report, "unit_db.report", path=f"{tmp_path}/report") == 1
    assert spark.table("unit_db.report").count() == 1
    assert dedupe_by_key(spark.table(name), ["id"], SURVIVOR_ORDER_HEAD).count() == 1
