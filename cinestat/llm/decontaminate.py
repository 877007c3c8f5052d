"""Find passages of benchmark items in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words, and each window into overlapping
shingles. A window occurs in a document only if all of its shingles do, so one shingle is
a sufficient prefix: the join uses the window's rarest one, by its frequency in the
documents. Position and length bounds then reject most candidates, and the remaining ones
are compared in full.

Documents are read once. A task keeps only runs of neighbouring shingles that items also
have and that are long enough for a window. Equal runs are joined once, so a passage in a
third of all documents costs one probe, not one for each document. Long runs are cut into
overlapping pieces, so a row stays small even if a whole document comes from an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.membership import bitmap_of, may_contain
from cinestat.llm.words import ALPHANUMERIC, signed, split_words, text_chunks
from cinestat.session import cut_lineage

SHINGLE = 3
#: Longer runs are cut into overlapping pieces in which this many windows start.
STARTS = 64


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of every item: item_id, words (its length), size (words a shingle) and shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            words = split_words(batch.column("text"), ALPHANUMERIC)
            sizes = np.diff(words.first)
            for size in range(1, SHINGLE + 1):
                at, hashes = words.windows(size)
                hashes, cuts = signed(hashes), np.searchsorted(at, words.first)
                for r in np.flatnonzero(np.minimum(sizes, SHINGLE) == size):
                    length = min(window, int(sizes[r]))
                    for a in range(cuts[r], cuts[r] + sizes[r] - length + 1):
                        rows.append((batch.column("item_id")[int(r)].as_py(), length, size, hashes[a : a + length - size + 1]))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["item_id", "words", "size", "shingles"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        cut, "item_id long, words int, size int, shingles array<long>"
    )


def _runs(known: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of at least ``least`` True values that lie in one row."""
    inner = np.concatenate([[False], known, [False]])
    edge = np.concatenate([[True], rows[1:] != rows[:-1], [True]])
    start = np.flatnonzero(inner[1:-1] & (~inner[:-2] | edge[:-1]))
    end = np.flatnonzero(inner[1:-1] & (~inner[2:] | edge[1:])) + 1
    long = end - start >= least
    return start[long], end[long]


def _document_runs(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document: n_words and the runs of shingles that items may have."""
    sizes = windows.groupBy("size").agg(F.min(F.size("shingles")).alias("least"), F.max(F.size("shingles")).alias("most")).collect()
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(shingles, "shingle"))
    run = pa.struct([("size", pa.int32()), ("start", pa.int32()), ("shingles", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                rows = words.rows
                for size, shortest, longest in sizes:
                    at, hashes = words.windows(size)
                    if not len(at):
                        continue
                    for a, b in zip(*_runs(may_contain(bitmap.value, hashes), rows[at], shortest), strict=True):
                        r = rows[at[a]]
                        for c in range(a, b - shortest + 1, STARTS):
                            piece = signed(hashes[c : min(b, c + STARTS + longest - 1)])
                            found[r].append({"size": size, "start": at[c] - words.first[r], "shingles": piece})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(found, pa.list_(run))],
                    names=["doc_id", "n_words", "runs"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, runs array<struct<size int, start int, shingles array<long>>>"
    )


def _matches(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows that occur in each distinct run: run_id, item_id, at (shingles before it) and words."""
    places = runs.select("run_id", "copies", "shingles", F.posexplode("shingles").alias("at", "shingle"))
    rarity = places.groupBy("shingle").agg(F.sum("copies").alias("frequency"))
    numbered = windows.withColumn("window_id", F.xxhash64("size", "shingles")).dropDuplicates(["item_id", "window_id"])
    texts = numbered.select("window_id", "words", "shingles").dropDuplicates(["window_id"])
    ordered = texts.select("*", F.posexplode("shingles").alias("offset", "shingle")).join(rarity, "shingle", "left")
    rarest = ordered.groupBy("window_id").agg(
        F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "offset", "shingle")).alias("p"),
        F.first("words").alias("words"),
        F.first("shingles").alias("window"),
    )
    prefixes = rarest.where("p.frequency > 0").select("window_id", "words", "window", "p.offset", "p.shingle")
    starts = places.join(prefixes, "shingle").withColumn("at", F.col("at") - F.col("offset"))
    bounded = starts.where((F.col("at") >= 0) & (F.col("at") + F.size("window") <= F.size("shingles")))
    same = bounded.where(F.slice("shingles", F.col("at") + 1, F.size("window")) == F.col("window"))
    return same.select("run_id", "window_id", "at", "words").join(numbered.select("window_id", "item_id"), "window_id")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words shared with a benchmark item.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    An item of fewer words is one window. Words are runs of ASCII letters, digits and
    characters beyond ASCII, with A-Z in lower case.

    Output, one row per input row (repeated rows too): doc_id, n_words, n_hit and item_ids
    (distinct, sorted as strings; empty if none). Null and empty texts have no words and no
    hits; items without words or with a null item_id match nothing; without items nothing is hit.
    """
    windows = cut_lineage(_item_windows(items.where("item_id is not null"), window))
    scanned = cut_lineage(_document_runs(docs, windows).withColumn("row", F.monotonically_increasing_id()))
    placed = scanned.select("row", F.explode("runs").alias("run")).select(
        "row", "run.start", F.xxhash64("run.size", "run.shingles").alias("run_id"), "run.shingles"
    )
    runs = placed.groupBy("run_id", "shingles").agg(F.count(F.lit(1)).alias("copies"))
    found = _matches(cut_lineage(runs), windows).groupBy("run_id").agg(
        F.collect_set(F.struct("at", "words")).alias("spans"), F.collect_set("item_id").alias("items")
    )
    moved = F.transform("spans", lambda s: F.struct((F.col("start") + s["at"]).alias("a"), (F.col("start") + s["at"] + s["words"]).alias("b")))
    hits = placed.drop("shingles").join(found, "run_id").select("row", moved.alias("spans"), "items").groupBy("row").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], x["b"]).alias("end"),
        ),
        lambda s: s["n"].cast("long"),
    )
    hits = hits.select("row", covered.alias("n_hit"), F.array_sort(F.col("items").cast("array<string>")).alias("item_ids"))
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
