"""Physical plan properties that keep the jobs scalable, and partitioning independence."""

from __future__ import annotations

import re

import pytest

from cinestat.operators import summaries as S
from cinestat.plans import movies as mv
from cinestat.plans import reports
from cinestat.plans.cleaning import base_table


def executed_plan(df) -> tuple[str, str]:
    """The adaptive plan after running: (final plan, whole text with the initial plan)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0], text


def test_cleaning_plan_shape(spark, data_root):
    final, whole = executed_plan(reports.genre_distribution(spark, f"{data_root}/sf0.01"))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython", whole)
    # Plan strings abbreviate long schemas, so check what is shown of each scan's schema.
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", whole)
    assert schemas
    for schema in schemas:
        assert schema.startswith("struct<id:bigint,vote_average:double,vote_count:bigint,release_date:date")
        assert not re.search(r"title|overview|status|imdb_id|popularity|tagline", schema.split(">")[0])
    assert re.search(r"ReusedExchange .*Exchange hashpartitioning\(id", final)
    assert re.search(r"WindowGroupLimit \[id.*row_number\(\), 1, Partial", whole)


def test_top_k_per_genre_limits_before_shuffle(spark, data_root):
    _, plan = executed_plan(reports.top_popular_movies_per_genre(spark, f"{data_root}/sf0.01"))
    assert re.search(r"WindowGroupLimit \[genre.*rank\(.*10, Partial", plan)


@pytest.mark.parametrize(
    "report",
    [
        reports.release_month_calendar,
        reports.status_breakdown_by_year,
        reports.adult_share_by_genre,
        reports.original_language_share,
    ],
)
def test_catalogue_reports_do_not_read_overviews(spark, data_root, report):
    plan = report(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Project [id#" in line]
    assert scans and "overview" not in " ".join(scans)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = base_table(spark, f"{data_root}/odd")
    results = []
    for parts in (1, 7, 23):
        shuffled = base.repartition(parts)
        rows = S.genre_distribution(mv.clean_movie_genres(shuffled)).collect()
        results.append(sorted((r["genre"], r["movie_count"], round(r["average_rating"], 9), r["total_revenue"]) for r in rows))
    assert results[0] == results[1] == results[2]


def test_trend_over_all_years_sums_to_distribution(spark, data_root):
    rows = reports.report_consistency_check(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r["distribution_count"] == r["all_years_count"] >= r["window_count"] for r in rows)


def _nodes(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        yield from _nodes(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_hot_key_sends_one_row_per_map_task(spark):
    from pyspark.sql import functions as F

    from cinestat.operators.clean import dedupe_by_key

    # Made-up rows: every third row carries id 0, so one key holds a third of the data.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("id"),
        (F.col("id") % 97).alias("vote_count"),
    ).repartition(6)
    survivors = dedupe_by_key(rows, ["id"], ["vote_count"])
    result = {r["id"]: r["vote_count"] for r in survivors.collect()}
    assert len(result) == 20_001 and result[0] == 96
    plan = survivors._jdf.queryExecution().executedPlan()
    written = [
        n.metrics().apply("shuffleRecordsWritten").value()
        for n in _nodes(plan)
        if n.nodeName() == "Exchange" and "hashpartitioning(id" in n.toString()
    ]
    assert written == [20_000 + 6]


def test_bucketed_base_table_needs_no_dedupe_shuffle(spark, data_root, tmp_path):
    from cinestat.operators.clean import dedupe_by_key
    from cinestat.schema import MOVIE_SCHEMA, SURVIVOR_ORDER_HEAD
    from cinestat.session import read_table
    from cinestat.sources.tables import ensure_table, table_append

    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucketed_db LOCATION '{tmp_path}/db'")
    ensure_table(spark, "bucketed_db.movie", MOVIE_SCHEMA, f"{tmp_path}/movie", buckets=8)
    loads = read_table(spark, f"{data_root}/odd", "movie_loads")
    table_append(mv.conform_schema(loads), "bucketed_db.movie")
    base = spark.table("bucketed_db.movie")
    final, whole = executed_plan(S.genre_distribution(mv.clean_movie_genres(base)))
    assert not re.search(r"Exchange hashpartitioning\(id", whole)
    expected = S.genre_distribution(mv.clean_movie_genres(loads)).collect()
    got = S.genre_distribution(mv.clean_movie_genres(base)).collect()
    assert sorted((r["genre"], r["movie_count"], r["total_revenue"]) for r in got) == sorted(
        (r["genre"], r["movie_count"], r["total_revenue"]) for r in expected
    )
    assert dedupe_by_key(base.select("id", *SURVIVOR_ORDER_HEAD), ["id"], SURVIVOR_ORDER_HEAD).count() == (
        loads.select("id").distinct().count()
    )
