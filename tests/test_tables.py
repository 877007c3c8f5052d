"""Tables that are replaced in place, a store outside the catalog, and CSV exports under awkward names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinestat.plans import cleaning, ingest
from cinestat.plans import movies as mv
from cinestat.schema import MOVIE_COLUMNS, MOVIE_SCHEMA
from cinestat.session import work_path
from cinestat.sources.csv import csv_scan
from cinestat.sources.store import StoredTable, TableStore
from cinestat.sources.tables import ensure_table, table_append, table_replace
from tests.compare import assert_rows_match


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*MOVIE_COLUMNS).collect()), key=repr)


def distribution(base):
    return sorted(tuple(r) for r in mv.genre_reports(mv.clean_movie_genres(base))["genre_distribution"].collect())


@pytest.fixture
def base(spark, data_root):
    """A base table with the loads of the odd-rows folder, and these loads."""
    table = ingest.create_base_table(spark, work_path(spark, "tables"))
    loads = cleaning.base_table(spark, f"{data_root}/odd")
    ingest.load_base_table(spark, table, loads)
    return table, loads


def test_compaction_early_or_late_leaves_the_same_rows_and_reports(spark, data_root, base):
    table, loads = base
    before, today = distribution(spark.table(table)), ingest.typed_export(spark, f"{data_root}/odd")
    mv.compact_base_table(spark, table)
    assert_rows_match(distribution(spark.table(table)), before)
    once = rows_of(spark.table(table))
    mv.compact_base_table(spark, table)
    assert rows_of(spark.table(table)) == once
    ingest.load_base_table(spark, table, today)
    mv.compact_base_table(spark, table)
    assert rows_of(spark.table(table)) == rows_of(mv.dedupe_movies(loads.unionByName(today)))


def test_a_stopped_replacement_changes_nothing(spark, base):
    table, loads = base
    before = rows_of(loads)
    with pytest.raises(Exception, match="stopped"):
        table_replace(spark.table(table).withColumn("title", F.raise_error(F.lit("stopped")).cast("string")), table)
    assert rows_of(spark.table(table)) == before
    tables = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {table.split('.')[0]}").collect()]
    assert tables == ["movie"]


def test_rows_appended_during_a_replacement_are_not_lost(spark, base, monkeypatch):
    table, loads = base
    append = table_append

    def append_twice(df, name):
        append(loads.limit(1), table)
        return append(df, name)

    monkeypatch.setattr("cinestat.sources.tables.table_append", append_twice)
    with pytest.raises(RuntimeError, match="changed"):
        table_replace(spark.table(table).limit(5), table)
    assert spark.table(table).count() == loads.count() + 1


def test_buckets_survive_a_replacement(spark, data_root):
    root = work_path(spark, "buckets")
    spark.sql(f"CREATE DATABASE buckets LOCATION '{root}'")
    ensure_table(spark, "buckets.movie", MOVIE_SCHEMA, f"{root}/movie", buckets=3)
    table_append(cleaning.base_table(spark, f"{data_root}/odd"), "buckets.movie")
    mv.compact_base_table(spark, "buckets.movie")
    details = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED buckets.movie").collect()}
    assert details["Num Buckets"] == "3"
    plan = spark.table("buckets.movie").groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_store_shows_whole_runs_only(spark, data_root, tmp_path):
    spark.dataSource.register(TableStore)
    where = {"path": str(tmp_path / "a store"), "table": "movie"}
    loads = cleaning.base_table(spark, f"{data_root}/odd")

    def write(df, mode):
        df.write.format("table_store").options(**where).mode(mode).save()

    def read():
        return spark.read.format("table_store").options(**where).load()

    with pytest.raises(Exception, match="no table at"):
        read()
    write(loads, "overwrite")
    assert read().schema == loads.schema and rows_of(read()) == rows_of(loads)
    with pytest.raises(Exception, match="stopped"):
        broken = F.when(F.col("id") == loads.agg(F.max("id")).first()[0], F.raise_error(F.lit("stopped"))).otherwise(F.col("title"))
        write(loads.repartition(4).withColumn("title", broken.cast("string")), "overwrite")
    assert rows_of(read()) == rows_of(loads)
    write(loads.limit(2), "append")
    assert read().count() == loads.count() + 2
    write(loads.limit(0), "overwrite")
    assert read().count() == 0
    assert StoredTable(where).latest()[0] == 3
    with pytest.raises(Exception, match="needs the options"):
        spark.read.format("table_store").option("path", "x").load()


def test_csv_files_with_awkward_names_and_other_column_orders(spark, tmp_path):
    folder = tmp_path / "csv one"
    folder.mkdir()
    (folder / "a b.csv").write_text('id,title\n1,"x, y"\n')
    (folder / "c[1]{2}*%20.csv").write_text("title,id\nz,2\n")
    (folder / "empty.csv").write_text("")
    got = csv_scan(spark, str(folder)).select("id", "title").collect()
    assert sorted(map(tuple, got)) == [("1", "x, y"), ("2", "z")]
    assert csv_scan(spark, str(folder / "a b.csv")).count() == 1
