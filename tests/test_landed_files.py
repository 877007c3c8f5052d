"""Landed-file parsing against a plain-Python parse of the same file texts."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq
import pytest

from cinestat.plans import landing
from cinestat.schema import MISSING_MARKERS, MOVIE_COLUMNS, SURVIVOR_ORDER
from tests.compare import assert_rows_match


def python_parse(data_dir: str) -> tuple[list[tuple], dict[tuple, tuple[int, int, int]]]:
    """Records bound by header name, and per-landing (records, short, long), parsed with csv."""
    table = pq.read_table(f"{data_dir}/catalog_files.parquet").to_pylist()
    landings = {}
    for row in table:
        landings[(row["file_name"], row["landed_at"].replace(tzinfo=None))] = row["body"]
    records, counts = [], {}
    for (name, landed), body in landings.items():
        text = body.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header, data = rows[0], rows[1:]
        short = sum(len(r) < len(header) for r in data)
        long_ = sum(len(r) > len(header) for r in data)
        counts[(name, landed)] = (len(data), short, long_)
        for r in data:
            if len(r) > len(header):
                continue
            values = {h: (r[i] if i < len(r) else None) for i, h in reversed(list(enumerate(header)))}
            bound = tuple((values.get(c) or None) for c in MOVIE_COLUMNS)
            records.append((name, landed) + bound)
    return records, counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_catalog_files_matches_python_csv(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected, _ = python_parse(data_dir)
    got = [tuple(r) for r in landing.parse_catalog_files(spark, data_dir).collect()]
    assert_rows_match(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_parse_report_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, counts = python_parse(data_dir)
    got = {
        (r["file_name"], r["landed_at"]): (r["records"], r["short_records"], r["long_records"])
        for r in landing.file_parse_report(spark, data_dir).collect()
    }
    assert got == counts


def test_loaded_files_keep_every_record(spark, data_root):
    data_dir = f"{data_root}/odd"
    expected, _ = python_parse(data_dir)
    rows = landing.load_catalog_files(spark, data_dir).select("file_name", "title", "homepage").collect()
    at = [2 + MOVIE_COLUMNS.index(c) for c in ("title", "homepage")]
    marked = [(r[0], *[None if r[i] in MISSING_MARKERS else r[i] for i in at]) for r in expected]
    assert_rows_match([tuple(r) for r in rows], marked)


def test_version_history_matches_a_walk_over_the_landings(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    typed = landing.typed_landed_records(spark, landing.catalog_files(spark, data_dir), str(tmp_path / "files"))

    def rank(row):
        return tuple((row[c] is not None, row[c]) if row[c] is not None else (False,) for c in SURVIVOR_ORDER)

    best = {}
    for row in typed.collect():
        key = (row["id"], row["landed_at"])
        if key not in best or rank(row) > rank(best[key]):
            best[key] = row
    versions = {}
    for (id_, landed), row in sorted(best.items(), key=lambda kv: kv[0]):
        content = tuple(row[c] for c in MOVIE_COLUMNS)
        history = versions.setdefault(id_, [])
        if not history or history[-1][1] != content:
            history.append((landed, content))
    expected = []
    for id_, history in versions.items():
        ends = [start for start, _ in history[1:]] + [None]
        expected += [(id_, start, end, end is None) for (start, _), end in zip(history, ends)]
    got = landing.movie_version_history(spark, data_dir).select("id", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
