"""Periodic runs of words, such as a sentence that a faulty page repeats over and over.

A run is a stretch of words with smallest period p (words p apart are the same) that holds
its period at least ``REPEATS`` times and cannot be extended. Every word of a run therefore
occurs ``REPEATS`` times in it. A word that occurs less often in a segment of text lies in
no run and splits the segment; the parts are split again by their own counts until nothing
changes. Ordinary prose falls apart in a few rounds.

What survives is scanned for each possible period. A run of period p holds ``REPEATS`` equal
words at multiples of p, so a segment of n words needs n / p comparisons for p and about
n log n in all, however long it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import Words, keys, mix, split_words, text_chunks

REPEATS, SHORTEST = 4, 6
#: Rounds of splitting; the scan is exact for any segment, so what is left then only takes longer.
ROUNDS = 50
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(rows: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """First and last-plus-one positions of the stretches that may hold runs.

    ``ids`` are the words of consecutive texts and ``rows`` the text of each word.
    """
    at, segment, done = np.arange(len(ids)), rows, []
    by_word, by_segment = keys(2, seed=211)
    for _ in range(ROUNDS):
        _, word, counts = np.unique(mix(ids[at] * by_word + segment.astype(np.uint64) * by_segment), return_inverse=True, return_counts=True)
        rare = counts[word] < REPEATS
        split = np.bincount(segment, rare) > 0
        done.append(at[~split[segment]])
        at, segment = at[~rare & split[segment]], segment[~rare & split[segment]]
        first = (np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(first) - 1
        long = np.bincount(segment) >= SHORTEST if len(at) else np.zeros(0, bool)
        at, segment = at[long[segment]], segment[long[segment]]
        if not len(at):
            break
    kept = np.sort(np.concatenate([*done, at]))
    opens = np.flatnonzero((np.diff(kept, prepend=-2) != 1) | (np.diff(rows[kept], prepend=-1) != 0))
    sizes = np.diff(np.append(opens, len(kept)))
    return [(int(kept[a]), int(kept[a] + n)) for a, n in zip(opens, sizes, strict=True) if n >= SHORTEST]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements two arrays share, read in growing steps."""
    at, step = 0, 64
    while at < len(left):
        differing = left[at : at + step] != right[at : at + step]
        if differing.any():
            return at + int(differing.argmax())
        at, step = at + step, 2 * step
    return len(left)


def lag_scan(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment, by period."""
    n, runs = len(ids), []
    #: By lag: runs whose period divides it, which would be found again.
    found: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for lag in range(1, n // REPEATS + 1):
        anchors = ids[::lag]
        same = anchors[1:] == anchors[:-1]
        hits = same[:-2] & same[1:-1] & same[2:]
        for start, end in found.pop(lag, ()):
            hits[-(-start // lag) : max((end - 1) // lag - REPEATS + 2, 0)] = False
        searched = 0
        for k in np.flatnonzero(hits):
            at = int(k) * lag
            if at < searched:
                continue
            searched = at + _agreeing(ids[at:-lag], ids[at + lag :])
            start, end = at - _agreeing(ids[:at][::-1], ids[lag : at + lag][::-1]), searched + lag
            # The equal words must all lie in the run; otherwise an earlier one led to it, or a shorter period.
            if end - start >= max(SHORTEST, REPEATS * lag) and at + (REPEATS - 1) * lag < end:
                runs.append((start, end - start, lag))
                for multiple in range(2 * lag, (end - start) // (REPEATS - 1) + 1, lag):
                    found[multiple].append((start, end))
    return runs


def _kept_text(words: Words, raw: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    rows = words.rows[at]
    sizes = words.end[at] - words.start[at] + 1
    ends = np.cumsum(sizes)
    out = np.full(int(ends[-1]) if len(at) else 0, 0x20, np.uint8)
    inside = np.ones(len(out), bool)
    inside[ends - 1] = False
    letters = np.arange(len(out)) + np.repeat(words.start[at] - (ends - sizes), sizes)
    out[inside] = raw[letters[inside]]
    # A text's last space is left out.
    last = ends[np.flatnonzero(np.diff(rows, append=-1) != 0)] - 1
    per_text = np.bincount(rows, sizes, len(words.first) - 1).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(per_text - 1, 0))])
    return pa.LargeStringArray.from_buffers(len(per_text), pa.py_buffer(bounds.tobytes()), pa.py_buffer(np.delete(out, last).tobytes()))


def find_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text by start and period, and its words without the repetitions."""
    words = split_words(texts, lower=False)
    found, kept = [], np.ones(len(words.hashes), bool)
    for a, b in surviving_segments(words.rows, words.hashes):
        for start, length, period in lag_scan(words.hashes[a:b]):
            found.append((a + start, length, period))
            kept[a + start + period : a + start + length] = False
    runs = np.array(sorted((s, p, n) for s, n, p in found), np.int64).reshape(-1, 3)
    cuts = np.searchsorted(runs[:, 0], words.first).astype(np.int32)
    starts = runs[:, 0] - words.first[words.rows[runs[:, 0]]] if len(runs) else runs[:, 0]
    fields = [pa.array(x) for x in (starts, runs[:, 2], runs[:, 1])]
    return pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, fields=list(RUN))), _kept_text(words, words.data, kept)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic word runs of every text and collapse each to its first period.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of anything but
    ASCII white space and compare exactly. Output, one row per input row, repeated rows too:
    doc_id, runs (array of start, length and period in words, by start and then period) and
    collapsed (the words that no run repeats, joined by single spaces). Runs may overlap; a
    word goes if any of them repeats it. Null, empty and blank texts have no runs and an
    empty collapsed text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                runs, collapsed = find_runs(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, collapsed.cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string"
    )
