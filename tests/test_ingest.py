"""Export typing, quality profiles, snapshots and incremental jobs against plain-Python rules."""

from __future__ import annotations

import datetime
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinestat.plans import incremental, ingest
from cinestat.plans import reference_sql as R
from cinestat.plans.incremental import FileLoadLedger
from cinestat.plans.landing import catalog_files
from cinestat.schema import (
    FLOAT_COLUMNS,
    INTEGER_COLUMNS,
    MISSING_MARKERS,
    MOVIE_COLUMNS,
    MOVIE_SCHEMA,
)
from tests.compare import assert_rows_match

FOLDERS = ["sf0.01", "odd"]
NUMBER = re.compile(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
EARLIEST, LATEST = datetime.date(1677, 9, 22), datetime.date(2262, 4, 11)


def missing(v) -> bool:
    return v is None or v == "" or v in MISSING_MARKERS


def py_int(v):
    if missing(v) or not NUMBER.fullmatch(v):
        return None
    try:
        t = int(Decimal(v.strip(" ")))
    except InvalidOperation:
        return None
    return t if -(2**63) <= t < 2**63 else None


def py_float(v):
    if missing(v) or not NUMBER.fullmatch(v):
        return None
    return float(v.strip(" "))


def py_date(v):
    if missing(v) or not DATE.match(v):
        return None
    try:
        d = datetime.date.fromisoformat(v)
    except ValueError:
        return None
    return d if EARLIEST <= d <= LATEST else None


def py_type(row: dict) -> tuple:
    out = []
    for c in MOVIE_COLUMNS:
        v = row[c]
        if c in INTEGER_COLUMNS:
            out.append(py_int(v) if py_int(v) is not None else 0)
        elif c == "budget":
            out.append(py_int(v))
        elif c in FLOAT_COLUMNS:
            out.append(py_float(v) if py_float(v) is not None else 0.0)
        elif c == "adult":
            out.append(not (not missing(v) and v.lower() == "false"))
        elif c == "release_date":
            out.append(py_date(v))
        else:
            out.append(None if missing(v) else v)
    return tuple(out)


def export(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/movie_rows.parquet").to_pylist()


def bad(c: str, v) -> bool:
    if missing(v):
        return False
    if c in INTEGER_COLUMNS or c == "budget":
        return py_int(v) is None
    if c in FLOAT_COLUMNS:
        return py_float(v) is None
    if c == "release_date":
        return py_date(v) is None
    if c == "adult":
        return v.lower() not in ("true", "false")
    return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_export_matches_python_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = [py_type(r) for r in export(data_dir)]
    got = [tuple(r) for r in ingest.ingest_movie_export(spark, data_dir).collect()]
    assert_rows_match(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_python_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = Counter((r["id"], c, r[c]) for r in export(data_dir) for c in MOVIE_COLUMNS if bad(c, r[c]))
    got = {(r["id"], r["column_name"], r["raw_value"]): r["row_count"] for r in ingest.quarantine_bad_records(spark, data_dir).collect()}
    assert got == dict(counts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_quality_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = export(data_dir)
    expected = []
    for c in MOVIE_COLUMNS:
        zero = 0
        if c in INTEGER_COLUMNS or c == "budget":
            zero = sum(py_int(r[c]) == 0 for r in rows)
        elif c in FLOAT_COLUMNS:
            zero = sum(py_float(r[c]) == 0 for r in rows)
        expected.append((c, len(rows), sum(missing(r[c]) for r in rows), sum(bad(c, r[c]) for r in rows), zero))
    got = [tuple(r) for r in ingest.column_quality_profile(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_marker_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    markers = {"", *MISSING_MARKERS}
    counts = Counter((c, r[c]) for r in export(data_dir) for c in MOVIE_COLUMNS if r[c] is None or r[c] in markers)
    got = {(r["column_name"], r["marker"]): r["row_count"] for r in ingest.missing_marker_profile(spark, data_dir).collect()}
    assert got == dict(counts)


def test_snapshots_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    typed = [tuple(r) for r in ingest.typed_export(spark, data_dir).collect()]
    assert_rows_match([tuple(r) for r in ingest.write_movie_snapshot(spark, data_dir).collect()], typed)
    years = Counter(r[MOVIE_COLUMNS.index("release_date")].year if r[MOVIE_COLUMNS.index("release_date")] else None for r in typed)
    got = {r["release_year"]: r["rows"] for r in ingest.partitioned_snapshot_by_year(spark, data_dir).collect()}
    assert got == dict(years)


def _survivors_of(rows: list[tuple]) -> dict:
    table = pa.Table.from_pylist([dict(zip(MOVIE_COLUMNS, r)) for r in rows], schema=_arrow_schema())
    con = duckdb.connect()
    con.register("movie_loads", table)
    result = con.execute(R.DEDUPE_MOVIES_BY_ID_SQL).fetchall()
    return {r[0]: tuple(r) for r in result}


def _arrow_schema() -> pa.Schema:
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "date": pa.date32(), "boolean": pa.bool_()}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in MOVIE_SCHEMA.fields])


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_and_change_set(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW movie_loads AS SELECT * FROM read_parquet('{data_dir}/movie_loads.parquet')")
    old = {r[0]: tuple(r) for r in con.execute(R.DEDUPE_MOVIES_BY_ID_SQL).fetchall()}
    new = _survivors_of([py_type(r) for r in export(data_dir)])
    merged = {**old, **new}
    assert_rows_match([tuple(r) for r in incremental.upsert_latest_movies(spark, data_dir).collect()], list(merged.values()))

    expected = []
    for id_ in old.keys() | new.keys():
        if id_ not in old:
            expected.append((id_, "inserted", ()))
        elif id_ not in new:
            expected.append((id_, "deleted", ()))
        else:
            diff = tuple(sorted(c for c, a, b in zip(MOVIE_COLUMNS[1:], old[id_][1:], new[id_][1:]) if a != b))
            if diff:
                expected.append((id_, "updated", diff))
    got = [(r["id"], r["change"], tuple(r["changed_columns"])) for r in incremental.export_change_set(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_file_load_ledger_resumes_after_stop(spark, data_root, tmp_path):
    files = catalog_files(spark, f"{data_root}/odd")
    ledger = FileLoadLedger(spark, str(tmp_path / "load"))

    class Stop(Exception):
        pass

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        ledger.load(files, before_commit=stop)
    assert ledger.records().count() == 0
    ledger.load(files)
    once = sorted(tuple(r) for r in ledger.loaded_files().collect())
    records = ledger.records().count()
    ledger.load(files)
    assert sorted(tuple(r) for r in ledger.loaded_files().collect()) == once
    assert ledger.records().count() == records
    names = {r["file_name"] for r in files.select("file_name").distinct().collect()}
    assert {r[0] for r in once} == names
