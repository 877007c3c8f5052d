"""SimHash groups against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import SparkSession

from cinestat.llm.fingerprints import fingerprint_duplicates, fingerprint_links, simhash
from cinestat.operators.graph import connected_components


def roots(values: list[int]) -> dict[int, int]:
    """Smallest value that steps of at most two bits reach from each."""
    root = {v: v for v in values}
    links = [(a, b) for a, b in combinations(root, 2) if (a ^ b).bit_count() <= 2]
    while changed := [(a, b) for a, b in links if root[a] != root[b]]:
        for a, b in changed:
            root[a] = root[b] = min(root[a], root[b])
    return root


def signed(value: int) -> int:
    return value - (1 << 64) * (value >> 63)


@pytest.mark.parametrize("crowded", [0, 3, 10_000])
def test_links_connect_what_all_pairs_connect(spark: SparkSession, crowded: int) -> None:
    draw, values = random.Random(5), {0, (1 << 64) - 1}
    for _ in range(25):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 25)):
            values.add(value)
            for _ in range(draw.randrange(1, 4)):
                value ^= 1 << draw.randrange(64)
    for bit in range(64):
        values.add(1 << bit)
    links = fingerprint_links(spark.createDataFrame([(signed(v),) for v in values], "value long"), crowded)
    assert all(((r["u"] ^ r["v"]) & ((1 << 64) - 1)).bit_count() <= 2 for r in links.collect())
    groups: dict[int, set[int]] = {}
    for r in connected_components(links).collect():
        groups.setdefault(r["root"], set()).add(r["node"])
    expected: dict[int, set[int]] = {}
    for value, root in roots(sorted(values)).items():
        expected.setdefault(root, set()).add(signed(value))
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_documents_match_brute_force(spark: SparkSession) -> None:
    draw, rows = random.Random(2), [(900, None), (901, ""), (902, " \n"), (903, "One  two"), (904, "one two"), (None, "one two")]
    for group in range(8):
        base = [f"w{draw.randrange(10_000)}" for _ in range(300)]
        for _ in range(8):
            base[draw.randrange(300)] = f"New{draw.random()}"
            rows.append((len(rows), " ".join(base)))
    prints = []
    for doc, text in rows:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append((doc, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
        assert simhash(text) == signed(prints[-1][1])
    root, smallest = roots([v for _, v in prints]), {}
    for doc, value in prints:
        if doc is not None:
            smallest[root[value]] = min(smallest.get(root[value], doc), doc)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, value string").repartition(3)
    got = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in fingerprint_duplicates(docs).collect()}
    assert got == {(doc, f"{value:016x}", smallest[root[value]]) for doc, value in prints}
    assert len(set(smallest.values())) < len({v for _, v in prints})
    assert fingerprint_duplicates(docs.limit(0)).count() == 0
