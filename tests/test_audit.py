"""The audit of an export against plain Python, and what a refused or withdrawn delivery leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinestat.operators.summaries import genre_distribution
from cinestat.plans import ingest
from cinestat.plans import movies as mv
from cinestat.plans.audit import AUDITED_COLUMNS, DeliveryRefused, audit_delivery, audited_refresh
from cinestat.plans.landing import catalog_files
from cinestat.schema import MOVIE_SCHEMA
from cinestat.session import read_table


def python_audit(old: list, new: list) -> dict[str, tuple]:
    """Missing shares and distance of each column by comparing every value with every other."""
    out = {}
    for c in AUDITED_COLUMNS:
        sides = [[r[c] for r in rows if r[c] is not None and r[c] != 0] for rows in (old, new)]
        missing = [1 - len(s) / len(rows) if rows else None for s, rows in zip(sides, (old, new))]
        upto = lambda s, x: sum(v <= x for v in s) / len(s)
        distance = max(abs(upto(sides[0], x) - upto(sides[1], x)) for x in set(sides[0] + sides[1])) if all(sides) else None
        out[c] = (*missing, distance)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_plain_python(spark, data_root, folder):
    base, export = read_table(spark, f"{data_root}/{folder}", "movie_loads"), ingest.typed_export(spark, f"{data_root}/{folder}")
    # Repeated rows must not change anything.
    got = audit_delivery(base, export.unionByName(export)).collect()
    expected = python_audit(mv.dedupe_movies(base).collect(), mv.dedupe_movies(export).collect())
    assert {r["column_name"] for r in got} == set(AUDITED_COLUMNS) and len(got) == len(AUDITED_COLUMNS)
    for r in got:
        old, new, distance = expected[r["column_name"]]
        assert (r["old_missing"], r["new_missing"], r["distance"]) == pytest.approx((old, new, distance))
        assert r["passed"] == (new - old <= 0.1 and distance <= 0.1)


def test_a_refused_export_changes_nothing(spark, data_root, tmp_path):
    rows = ingest.export_rows(spark, f"{data_root}/sf0.001")
    targets = {name: f"audit_db.{name}" for name in mv.REPORT_NAMES}
    run = lambda raw: audited_refresh(spark, raw, str(tmp_path / "snapshot"), "audit_db.movie", targets)
    first = run(rows)  # nothing to compare with yet
    assert all(r["accepted"] and r["old_missing"] is None and r["distance"] is None for r in first.collect())
    assert all(r["accepted"] and r["distance"] == 0 for r in run(rows).collect())
    state = lambda: [sorted(map(str, spark.table(t).collect())) for t in ("audit_db.movie", *targets.values())]
    before = state()
    assert len(before[0]) == 2 * rows.count()
    with pytest.raises(DeliveryRefused) as refused:
        run(rows.withColumn("revenue", F.lit("")))
    assert {r["column_name"] for r in refused.value.audit.collect() if not r["passed"]} == {"revenue"}
    with pytest.raises(DeliveryRefused):  # far fewer movies than before
        run(rows.where("false"))
    assert state() == before


def test_audit_of_two_empty_sides(spark):
    empty = spark.createDataFrame([], MOVIE_SCHEMA)
    got = audit_delivery(empty, empty).collect()
    assert len(got) == len(AUDITED_COLUMNS)
    assert all(r["accepted"] and r["passed"] and r["old_missing"] is None for r in got)
