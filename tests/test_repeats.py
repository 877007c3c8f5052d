"""Records that arrive again are dropped for seven days, also across a restart; records are made up."""

from __future__ import annotations

import datetime

from cinestat.session import work_path
from cinestat.sources.tables import ensure_table
from cinestat.streaming.landings import RECORD_SCHEMA
from cinestat.streaming.repeats import KEPT_SCHEMA, STATE_STORE, distinct_records


def record(day, hour, movie):
    values = {"landed_at": datetime.datetime(2026, 3, day, hour, 30, 0, 250), "id": movie, "release_date": datetime.date(2001, 2, 3)}
    return [values.get(c.split()[0]) for c in RECORD_SCHEMA.split(", ")]


def test_kept_records_are_remembered_across_a_restart(spark):
    root = work_path(spark, "repeats")
    spark.sql(f"CREATE DATABASE repeats LOCATION '{root}/db'")
    ensure_table(spark, "repeats.output", KEPT_SCHEMA, f"{root}/output")
    waves = [
        [record(1, 5, 1), record(2, 5, 2), record(2, 6, 2)],
        [record(5, 5, 1), record(8, 4, 1), record(8, 5, 1), record(9, 4, 2), record(9, 4, 3)],
    ]
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    for number, rows in enumerate(waves):
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{root}/records/batch={number}")
        kept = distinct_records(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{root}/records"))
        kept.writeStream.option("checkpointLocation", f"{root}/kept").trigger(availableNow=True).toTable("repeats.output").awaitTermination()
    got = sorted((r["landed_at"], r["id"]) for r in spark.table("repeats.output").collect())
    expected = [record(1, 5, 1), record(2, 5, 2), record(8, 5, 1), record(9, 4, 3)]
    at, movie = [[c.split()[0] for c in RECORD_SCHEMA.split(", ")].index(c) for c in ("landed_at", "id")]
    assert got == [(r[at], r[movie]) for r in expected]
