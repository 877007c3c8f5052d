"""Analysis jobs against brute-force computations in plain Python over the same tables."""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from cinestat.plans import analysis, reports
from cinestat.plans import reference_sql as R
from tests.compare import duckdb_rows

FOLDERS = ["sf0.01", "odd"]

SURVIVOR_COLUMNS = (
    "id", "title", "release_date", "imdb_id", "overview", "production_companies", "revenue",
)


def survivors(data_dir: str) -> list[dict]:
    sql = f"WITH {R.SURVIVORS_CTE}\nSELECT {', '.join(SURVIVOR_COLUMNS)} FROM survivors"
    rows = duckdb_rows(data_dir, sql, SURVIVOR_COLUMNS)
    return [dict(zip(SURVIVOR_COLUMNS, r)) for r in rows]


def clean_rows(data_dir: str) -> list[dict]:
    cols = ("id", "year", "genre", "revenue")
    return [dict(zip(cols, r)) for r in duckdb_rows(data_dir, R.CLEAN_MOVIE_GENRES_SQL.replace("SELECT * FROM clean", "SELECT id, year, genre, revenue FROM clean"), cols)]


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def components(uf: UnionFind, nodes) -> dict:
    groups = defaultdict(list)
    for n in nodes:
        groups[uf.find(n)].append(n)
    out = {}
    for members in groups.values():
        root = min(members)
        for m in members:
            out[m] = (root, len(members))
    return out


def words(text: str) -> set[str]:
    pieces, cur = [], []
    for ch in text.lower():
        cat = unicodedata.category(ch)
        if cat[0] == "L" or cat == "Nd":
            cur.append(ch)
        elif cur:
            pieces.append("".join(cur))
            cur = []
    if cur:
        pieces.append("".join(cur))
    return pieces


def norm_title(title: str) -> str:
    folded = unicodedata.normalize("NFKC", title).lower()
    return re.sub(r"\s+", " ", folded.strip())


@pytest.mark.parametrize("folder", FOLDERS)
def test_company_components(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    uf, nodes = UnionFind(), set()
    for row in survivors(data_dir):
        names = {n.strip(" ") for n in (row["production_companies"] or "").split(",")} - {""}
        nodes |= names
        for a, b in itertools.pairwise(sorted(names)):
            uf.union(a, b)
    expected = components(uf, nodes)
    got = {r["company"]: (r["component"], r["size"]) for r in analysis.company_coproduction_components(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_resolution(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cols = ("id", "imdb_id", "title", "release_date")
    rows = duckdb_rows(data_dir, "SELECT id, imdb_id, title, release_date FROM movie_loads WHERE id <> 0", cols)
    uf, nodes = UnionFind(), set()
    by_key = defaultdict(set)
    for id_, imdb, title, date in rows:
        nodes.add(id_)
        if imdb is not None:
            by_key[("imdb", imdb)].add(id_)
        if title is not None and date is not None:
            by_key[("title", norm_title(title), date)].add(id_)
    for ids in by_key.values():
        first = min(ids)
        for other in ids:
            uf.union(first, other)
    expected = components(uf, nodes)
    got = {r["id"]: (r["entity_id"], r["group_size"]) for r in analysis.movie_entity_resolution(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_title_year(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    groups = defaultdict(set)
    for row in survivors(data_dir):
        if row["title"] is not None and row["release_date"] is not None:
            groups[(norm_title(row["title"]), row["release_date"].year)].add(row["id"])
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r["norm_title"], r["release_year"]): r["ids"] for r in reports.duplicate_title_year(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_overviews(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = {}
    for row in survivors(data_dir):
        if row["overview"] is not None:
            w = words(row["overview"])
            if len(w) >= 5:
                docs[row["id"]] = set(w)
    similar = {}
    for (a, wa), (b, wb) in itertools.combinations(sorted(docs.items()), 2):
        j = len(wa & wb) / len(wa | wb)
        if j >= 0.7:
            similar[(a, b)] = j
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in analysis.near_duplicate_overviews(spark, data_dir).collect()}
    for pair, j in got.items():
        assert j >= 0.7 and math.isclose(j, similar[pair], rel_tol=1e-12)
    strong = [p for p, j in similar.items() if j >= 0.9]
    found = sum(p in got for p in strong)
    assert found >= 0.95 * len(strong)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_movies(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = defaultdict(set)
    for row in clean_rows(data_dir):
        exact[row["genre"]].add(row["id"])
    got = {r["genre"]: r["approx_movies"] for r in analysis.approx_distinct_movies_per_genre(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for genre, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[genre] == n
        assert abs(got[genre] - n) <= 0.05 * n


def _rank_ok(values: list[int], value: int, p: float, slack: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = max(math.ceil(p * n), 1)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    allowed = max(slack * n, 1)
    return any(abs(pos - target) <= allowed for pos in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_revenue_quantiles(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    by_genre = defaultdict(list)
    for row in clean_rows(data_dir):
        if row["revenue"] is not None:
            by_genre[row["genre"]].append(row["revenue"])
    got = analysis.approx_genre_revenue_quantiles(spark, data_dir).collect()
    assert {r["genre"] for r in got} == set(by_genre)
    for r in got:
        values = by_genre[r["genre"]]
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, r[col], p, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_fill_values(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cols = ("runtime", "budget", "revenue", "vote_count", "vote_average")
    rows = duckdb_rows(data_dir, R.ZERO_MEASURES_TO_NULL_SQL, ("id", "release_date", "year", "genres") + cols)
    got = {r["column_name"]: r for r in analysis.approx_median_fill_values(spark, data_dir).collect()}
    for i, c in enumerate(cols, start=4):
        present = [r[i] for r in rows if r[i] is not None]
        assert got[c]["present"] == len(present)
        if present:
            assert _rank_ok(present, got[c]["fill_value"], 0.5, 0.01)
        else:
            assert got[c]["fill_value"] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_companies(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = Counter()
    for row in survivors(data_dir):
        counts.update({n.strip(" ") for n in (row["production_companies"] or "").split(",")} - {""})
    ordered = sorted(counts.values(), reverse=True)
    t = ordered[min(19, len(ordered) - 1)]
    got = {r["company"]: r["approx_movies"] for r in analysis.approx_top_companies(spark, data_dir).collect()}
    assert len(got) <= 40
    for company, c in counts.items():
        if c >= 1.02 * t:
            assert company in got
    for company, approx in got.items():
        assert counts[company] >= 0.98 * t
        assert abs(approx - counts[company]) <= 0.01 * counts[company]


@pytest.mark.parametrize("folder", FOLDERS)
def test_iterative_sigma_clipping(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cols = ("id", "release_date", "year", "genres", "runtime", "budget", "revenue", "vote_count", "vote_average")
    rows = [dict(zip(cols, r)) for r in duckdb_rows(data_dir, R.IMPUTE_MEASURE_MEANS_SQL, cols)]
    rounds = 0
    while True:
        rounds += 1
        bounds = {}
        for c in ("budget", "revenue", "vote_count"):
            vals = [r[c] for r in rows if r[c] is not None]
            if len(vals) >= 2:
                mean = sum(vals) / len(vals)
                sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
                bounds[c] = (mean - 3 * sd, mean + 3 * sd)
        kept = [
            r for r in rows
            if all(r[c] is None or c not in bounds or bounds[c][0] <= r[c] <= bounds[c][1] for c in bounds)
        ]
        if len(kept) == len(rows):
            break
        rows = kept
    got = analysis.iterative_sigma_clipping(spark, data_dir).collect()
    assert sorted(r["id"] for r in got) == sorted(r["id"] for r in rows)
    assert {r["rounds"] for r in got} <= {rounds}
