"""The landing stream on small made-up landings, across a restart."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cinestat.schema import MOVIE_COLUMNS
from cinestat.streaming import landings as S

HEADER = ",".join(MOVIE_COLUMNS)


def record(id_: str, genres: str, title: str = "T") -> str:
    values = {c: "" for c in MOVIE_COLUMNS}
    values.update(id=id_, title=title, genres=f'"{genres}"', release_date="2001-02-03", vote_count="5")
    return ",".join(values[c] for c in MOVIE_COLUMNS)


def ts(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, hour)


# Made-up export files: (file_name, landed_at, body).
WAVE_ONE = [
    ("exports/2026/03/10/movies_20260310_000_00001.csv", ts(10), HEADER + "\n" + record("1", "Drama, Comedy") + "\n"),
    (
        "exports/2026/03/12/movies_20260312_000_00002.csv",
        ts(12),
        "\ufeff" + HEADER + "\r\n" + record("2", "Drama") + "\r\n" + record("3", "Horror") + ",stray\r\n",
    ),
]
WAVE_TWO = [
    # A re-landing of the first file: ignored.
    ("exports/2026/03/10/movies_20260310_000_00001.csv", ts(14), HEADER + "\n" + record("9", "Western") + "\n"),
    # Exported on the 5th, landed after the 12th was seen: late (watermark the 9th).
    ("exports/2026/03/05/movies_20260305_000_00003.csv", ts(15), HEADER + "\n" + record("1", "Drama", "New") + "\n"),
    # A short record (two fields) is padded with NULLs.
    ("exports/2026/03/14/movies_20260314_000_00004.csv", ts(16), HEADER + "\n4,Short\n"),
]


def stage(spark, rows, source):
    # Several files, in no order of landing.
    spark.createDataFrame(rows[::-1], S.LANDING_SCHEMA).repartition(3).write.mode("append").parquet(source)


def test_stream_ingest_restart(spark, tmp_path):
    source, checkpoint = str(tmp_path / "source"), str(tmp_path / "checkpoint")
    store = S.LandingStore(str(tmp_path / "store"))
    reports = {"genre_distribution": str(tmp_path / "reports" / "genre_distribution")}
    stage(spark, WAVE_ONE, source)
    S.start_landing_stream(spark, source, store, checkpoint, report_targets=reports).awaitTermination()
    stage(spark, WAVE_TWO, source)
    S.start_landing_stream(spark, source, store, checkpoint, report_targets=reports).awaitTermination()

    ledger = {r["file_name"][-9:-4]: (r["landed_at"], r["status"]) for r in S.landing_ledger(spark, store).collect()}
    assert ledger == {
        "00001": (ts(10), "accepted"),
        "00002": (ts(12), "accepted"),
        "00003": (ts(15), "late"),
        "00004": (ts(16), "accepted"),
    }
    assert [r["file_name"][-9:-4] for r in S.quarantined_files(spark, store).collect()] == ["00003"]

    records = S.ingested_records(spark, store)
    assert sorted(r["id"] for r in records.collect()) == [1, 1, 2, 4]
    short = records.where(F.col("id") == 4).first()
    assert short["title"] == "Short" and short["genres"] is None

    counts = {r["genre"]: (r["records"], r["movies"]) for r in S.genre_counts(spark, store).collect()}
    assert counts == {"drama": (3, 2), "comedy": (1, 1)}

    latest = {r["id"]: (r["landed_at"], r["title"]) for r in S.latest_movie_state(spark, store).collect()}
    assert latest == {1: (ts(15), "New"), 2: (ts(12), "T"), 4: (ts(16), "Short")}

    published = spark.read.parquet(reports["genre_distribution"])
    assert published.count() > 0

    # Files that landed before bring nothing new, so the reports are left as they are.
    before = set(published.inputFiles())
    stage(spark, WAVE_TWO[:1], source)
    S.start_landing_stream(spark, source, store, checkpoint, report_targets=reports).awaitTermination()
    assert set(spark.read.parquet(reports["genre_distribution"]).inputFiles()) == before
