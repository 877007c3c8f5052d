"""Fill-in-the-middle examples against plain line splitting, and back to the text; all texts are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import SparkSession

from cinestat.llm.infilling import ChunkCache, chunk_ends, cut_lines, infill_documents, restored_text


def long_text(seed: int, lines: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice("é😀 ab\r") * draw.randrange(40) + "\n" * draw.randrange(3) for _ in range(lines))


def test_cuts_match_plain_line_splitting() -> None:
    shared, cache = long_text(0, 900), ChunkCache()
    for seed in range(60):
        text = long_text(seed, seed * 9) + shared * (seed % 3) + long_text(-seed, seed)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        draws = (seed * 7919, seed * 104_729)
        n, cuts = cut_lines(text.encode(), draws, cache)
        before = ["".join(lines[: d % (len(lines) + 1)]) for d in draws]
        assert (n, cuts) == (len(lines), [(len(b.encode()), len(b)) for b in sorted(before, key=len)])


def test_shared_passages_fall_into_the_same_chunks() -> None:
    passage = np.random.default_rng(1).integers(32, 127, 200_000, np.uint8)
    alone, after = chunk_ends(passage), chunk_ends(np.concatenate([passage[:777], passage]))
    assert len(alone) > 50 and len(set(alone + 777) - set(after)) <= 1


def test_examples_are_rearranged_and_restored(spark: SparkSession) -> None:
    texts = ["", None, "one line", "a\nb\n\nc", "holds <M> already\n", "\n\n", *(long_text(i, 30) for i in range(60))]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, output string")
    got = infill_documents(docs).select("*", restored_text().alias("restored")).collect()
    assert sorted(r["restored"] for r in got) == sorted(t or "" for t in [*texts, texts[-1]])
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for row in got:
        digest = sha256(f"7:{row['doc_id'] or ''}".encode()).hexdigest()
        text, order = row["restored"], int(digest[24:32], 16) % 100
        if not text or "<M>" in text:
            assert (row["form"], row["output"], row["prefix_chars"]) == ("plain", text, None)
            continue
        a = row["prefix_chars"]
        b = a + row["middle_chars"]
        prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
        assert row["output"] == (suffix + prefix if order < 50 else prefix + suffix) + "<M>" + text[a:b]
    assert all(r["form"] == "plain" for r in infill_documents(docs, percent=0).collect())
    assert infill_documents(docs.limit(0)).count() == 0
