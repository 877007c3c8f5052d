"""Order-free comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

TABLES = ("movie_loads", "movie_rows", "catalog_files")


def duckdb_rows(data_dir: str, sql: str, columns: Sequence[str]) -> list[tuple]:
    """Run reference SQL over a data folder's tables, returning rows in the given column order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = result.fetchall()
    assert sorted(n.lower() for n in names) == sorted(c.lower() for c in columns), (names, columns)
    index = [[n.lower() for n in names].index(c.lower()) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_rows_match(
    got: Iterable[tuple], expected: Iterable[tuple], rel: float = 1e-9, abs_: float = 1e-9
) -> None:
    """Assert two row multisets are equal, floats within a relative or absolute tolerance."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(g) == len(e), f"row counts differ: got {len(g)}, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"row {i}: got {a}, expected {b}"


def assert_frame_matches_sql(df: DataFrame, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Compare a Spark result with reference SQL run on DuckDB over the same tables."""
    got = [tuple(r) for r in df.collect()]
    assert_rows_match(got, duckdb_rows(data_dir, sql, df.columns), rel)
