"""Edge cases of typing, CSV headers, snapshots, lateness and similarity on rows made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cinestat.functions.coerce import coerce_float, coerce_int
from cinestat.operators.similarity import near_duplicate_pairs
from cinestat.plans import movies as mv
from cinestat.plans.cleaning import base_table
from cinestat.plans.landing import landed_records
from cinestat.sources.csv import csv_scan
from cinestat.sources.tables import parquet_snapshot, source_overwrite, table_scan


def test_a_final_line_break_is_no_number(spark: SparkSession) -> None:
    df = spark.createDataFrame([("123\n", "7.5\n"), (" 12 ", " 7.5")], "i string, d string")
    rows = df.select(coerce_int("i", default=None), coerce_float("d", default=None)).collect()
    assert [tuple(r) for r in rows] == [(None, None), (12, 7.5)]


def test_files_bind_by_their_own_headers(spark: SparkSession, tmp_path: Path) -> None:
    (tmp_path / "a.csv").write_text("id,title,status\n1,A,Released\n")
    (tmp_path / "b.csv").write_text("title,id\nB,2\n")
    rows = csv_scan(spark, str(tmp_path)).select("id", "title", "status").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "A", "Released"), ("2", "B", None)]


def test_quoted_header_names_bind(spark: SparkSession, tmp_path: Path) -> None:
    body = '\ufeff"id","a ""b"", c",title\r\n7,x,"T, U"\r\n\r\n8,y\r\n'
    files = spark.createDataFrame([("f.csv", body)], "file_name string, body string").withColumn(
        "landed_at", F.timestamp_seconds(F.lit(0))
    )
    rows = landed_records(spark, files, str(tmp_path / "files")).select("id", "title").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("7", "T, U"), ("8", None)]


def test_a_source_is_replaced_and_read_with_its_options(spark: SparkSession, tmp_path: Path) -> None:
    path = str(tmp_path / "rows")
    for n in (5, 3):
        assert source_overwrite(spark.range(n), "csv", path=path, header="true") == n
    back = table_scan(spark, "rows", "csv", path=path, header="true")
    assert sorted(r["id"] for r in back.collect()) == ["0", "1", "2"]


def test_reports_go_to_their_own_destinations(spark: SparkSession, data_root: str, tmp_path: Path) -> None:
    base = base_table(spark, f"{data_root}/odd")
    places = {name: {"path": str(tmp_path / name)} for name in mv.REPORT_NAMES}
    written = mv.export_reports(base, "json", places)
    expected = mv.genre_reports(mv.clean_movie_genres(base))
    for name in mv.REPORT_NAMES:
        back = table_scan(spark, name, "json", **places[name])
        assert set(back.columns) == set(expected[name].columns)
        assert back.count() == written[name] == expected[name].count() > 0


def test_a_partitioned_snapshot_replaces_all_partitions(spark: SparkSession, tmp_path: Path) -> None:
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = str(tmp_path / "snapshot")
        parquet_snapshot(spark.range(2000).withColumn("year", F.col("id") % 4), path, ["year"])
        parquet_snapshot(spark.range(2000).withColumn("year", F.col("id") % 2), path, ["year"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(path).count() == 2000
    assert all(len(list(p.glob("*.parquet"))) == 1 for p in Path(path).glob("year=*"))


@pytest.mark.parametrize("words", [60, 400])
def test_pairs_of_common_words_are_found_in_small_collections(spark: SparkSession, words: int) -> None:
    rows = [(2 * i + j, [f"w{(i * 7 + k) % 500}" for k in range(words)] + [f"own{j}"]) for i in range(30) for j in (0, 1)]
    rows = [(i, sorted(set(w))) for i, w in rows]
    found = {(r["id_a"], r["id_b"]) for r in near_duplicate_pairs(spark.createDataFrame(rows, "id long, words array<string>"), threshold=0.9).collect()}
    assert {(2 * i, 2 * i + 1) for i in range(30)} <= found


def test_pairs_at_the_threshold_are_found(spark: SparkSession) -> None:
    # Made-up word sets: each pair shares 14 of 20 words, and nothing with other pairs.
    rows = [(2 * i + j, [f"{i}-{w}" for w in (*range(14), *range(14 + 3 * j, 17 + 3 * j))]) for i in range(300) for j in (0, 1)]
    pairs = near_duplicate_pairs(spark.createDataFrame(rows, "id long, words array<string>"), threshold=0.7).collect()
    assert all(r["id_b"] == r["id_a"] + 1 and r["jaccard"] == 0.7 for r in pairs)
    assert len(pairs) >= 0.88 * 300
