"""A movie whose better record has other genres leaves the old ones, also across a restart; records are made up."""

from __future__ import annotations

import datetime

from cinestat.session import work_path
from cinestat.sources.tables import ensure_table
from cinestat.streaming.genre_changes import CHANGE_SCHEMA, append_genre_steps, genre_count_changes
from cinestat.streaming.landings import RECORD_SCHEMA

DAY = datetime.date(2001, 2, 3)


def record(day, movie, genres, votes, date=DAY):
    values = {"landed_at": datetime.datetime(2026, 1, day), "id": movie, "genres": genres, "vote_count": votes, "release_date": date}
    return [values.get(c.split()[0]) for c in RECORD_SCHEMA.split(", ")]


def test_survivors_move_between_genres(spark):
    root = work_path(spark, "steps")
    spark.sql(f"CREATE DATABASE steps LOCATION '{root}/db'")
    ensure_table(spark, "steps.output", CHANGE_SCHEMA, f"{root}/output")
    waves = [
        [record(1, 1, "Drama, Crime, drama", 5), record(1, 2, "Drama", None), record(1, 3, "Drama", 9, date=None), record(2, 1, "Horror", 4)],
        [record(3, 1, "Comedy, Drama", 6), record(3, 1, "Crime", 7), record(4, 2, None, 1), record(5, 3, "War", 10, datetime.date(2024, 1, 1))],
    ]
    for number, rows in enumerate(waves):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{root}/records/batch={number}")
        append_genre_steps(spark, f"{root}/records", f"{root}/progress", "steps.output").awaitTermination()
    got = sorted((r["landed_at"].day, *tuple(r)[1:]) for r in genre_count_changes(spark.table("steps.output")).collect())
    assert got == [(1, "crime", 1, 0, 1), (1, "drama", 2, 0, 2), (3, "drama", 0, 1, 1), (4, "drama", 0, 1, 0)]
