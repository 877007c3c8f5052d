"""Periodic word runs against a plain search of all periods; all texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cinestat.llm.jobs import repetition_report
from cinestat.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list[str]) -> tuple[list[tuple[int, int, int]], str]:
    """All runs (start, length, period) by comparing every word with every later one, and the text without repetitions."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeated)


def texts() -> list[list[str]]:
    draw, out = random.Random(3), []
    for letters in (1, 2, 3, 5, 40) * 60:
        words = []
        for _ in range(draw.randrange(6)):
            block = [f"W{draw.randrange(letters)}" for _ in range(draw.randrange(1, 9))]
            words += block * draw.randrange(1, 8) + block[: draw.randrange(len(block) + 1)]
        out.append(words)
    return [*out, ["a"] * 900, (["a"] * 7 + ["b"]) * 60, ["x", "y"] * 300 + ["z"] + ["x", "y"] * 200, ["A", "a"] * 3]


def test_runs_match_a_plain_search() -> None:
    rows = texts()
    runs, collapsed = find_runs(pa.array([" \n".join(w) for w in rows]))
    got = [([(r["start"], r["length"], r["period"]) for r in found], text) for found, text in zip(runs.to_pylist(), collapsed.to_pylist(), strict=True)]
    assert got == [plain_runs(w) for w in rows]
    assert sum(len(found) for found, _ in got) > 300


def test_report_names_the_run_with_most_repeats(spark: SparkSession) -> None:
    rows = [(1, "a b " * 5 + "c " * 9), (2, "no run here"), (None, None), (3, "d d d d d d e e e e e e"), (3, " ")]
    got = repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(((r["doc_id"] or 0, r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in got), key=str)
    nothing = (0, None, None, None, None)
    assert found == [(0, *nothing), (1, 2, 10, 9, 1, 9000), (2, *nothing), (3, *nothing), (3, 2, 0, 6, 1, 6000)]


@pytest.mark.parametrize("rows", [[(None, None), (1, ""), (1, ""), (4, "w" * 200_000), (5, "x " * 100_000)], []])
def test_every_row_gets_an_answer(spark: SparkSession, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r["collapsed"] for r in periodic_runs(docs).collect()}
    assert got == ({None: "", 1: "", 4: "w" * 200_000, 5: "x"} if rows else {})
