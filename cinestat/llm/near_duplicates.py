"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

A document's set holds its distinct runs of consecutive words. Documents with equal sets
form one class, so exact copies cost one row. Bands of MinHash values bring similar classes
together. An odd sketch (Mitzenmacher et al., WWW 2014) then rejects dissimilar pairs by the
population count of an XOR. It folds a sample of the set into a bitmap by parity; the
sample holds the shingles with the smallest hashes, and all shingles of a short text, so the
estimate is sharp just where the limit lies. What remains is confirmed on the full sets.

A bucket of n classes never yields its n * n pairs. Every member is first compared with
the bucket's best connected class only; that already joins groups of near copies. Then
only members still outside the bucket's main component are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.membership import bitmap_of, may_contain
from cinestat.llm.words import Words, keys, mix, signed, split_words, text_chunks
from cinestat.operators.graph import connected_components
from cinestat.session import cut_lineage

SAMPLES, ROWS_PER_BAND = 125, 5
SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS
_SCALES = (keys(SAMPLES, seed=101) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = keys(SAMPLES, seed=103).astype(np.uint32)


def _document_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than n words has one shingle."""
    at, hashes = words.windows(n)
    cuts = np.searchsorted(at, words.first)
    for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            yield np.unique(hashes[a:b])
        else:
            own = words.hashes[words.first[row] : words.first[row + 1]]
            yield mix(np.sum(own * keys(len(own), seed=len(own)), keepdims=True)) if len(own) else own


def _samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of one set."""
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (_SCALES[:, None] * low[None, at : at + 1024] + _SHIFTS[:, None]).min(axis=1), out=least)
    return least


def _bands(samples: np.ndarray) -> np.ndarray:
    """Bucket keys: one hash for each band of samples."""
    grouped = samples.reshape(len(samples), -1, ROWS_PER_BAND).astype(np.uint64)
    number = np.arange(grouped.shape[1], dtype=np.uint64)
    return mix((grouped * keys(ROWS_PER_BAND, seed=107)).sum(axis=2) + number * np.uint64(0x9E3779B97F4A7C15))


def _levels(sizes: np.ndarray) -> np.ndarray:
    """How often a set's sample is halved so that it about fits the bitmap."""
    return np.maximum(0, np.ceil(np.log2(np.maximum(sizes, 1) / SKETCH_BITS))).astype(np.int64)


def _odd_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Two parity bitmaps for each set: of the sample at its level, and at the next one.

    The second is for partners just large enough for the next level.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = mix(np.concatenate([np.zeros(0, np.uint64), *sets]))
    rows, level = np.repeat(np.arange(len(sets)), sizes), np.repeat(_levels(sizes), sizes).astype(np.uint64)
    place = (shingles >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
    maps = []
    for more in (0, 1):
        inside = shingles & ((np.uint64(1) << (level + np.uint64(more))) - np.uint64(1)) == 0
        parity = np.bincount(rows[inside] * SKETCH_BITS + place[inside], minlength=len(sets) * SKETCH_BITS) & 1
        maps.append(np.packbits(parity.astype(np.uint8).reshape(len(sets), SKETCH_BITS), axis=1).view(np.uint64))
    return np.concatenate(maps, axis=1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))


def _profiles(docs: DataFrame, n: int) -> DataFrame:
    """Per row: set size, set hash (null for an empty set), bucket keys and odd sketch."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                sets = list(_document_sets(split_words(part.column("text")), n))
                samples = np.array([_samples(s) for s in sets])
                digests = np.array([mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64)
                bands, sketches = signed(_bands(samples)), signed(_odd_sketches(sets))
                empty = np.array([len(s) == 0 for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(signed(digests), mask=empty),
                        pa.array(_levels(np.array([len(s) for s in sets])).astype(np.int32)),
                        _lists(bands),
                        _lists(sketches),
                    ],
                    names=["doc_id", "row_key", "n_shingles", "set_id", "level", "bands", "sketch"],
                )

    return docs.mapInArrow(
        profile,
        "doc_id long, row_key long, n_shingles long, set_id long, level int, bands array<long>, sketch array<long>",
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The whole shingle sets of the rows whose row_key is in ``wanted``, by set_id."""
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted, "row_key"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(bitmap.value, batch.column("row_key").to_numpy())))
            for part in text_chunks(batch, "text"):
                sets = [signed(s) for s in _document_sets(split_words(part.column("text")), n)]
                shingles = pa.array(sets, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("row_key"), shingles], names=["row_key", "shingles"])

    found = docs.select("row_key", "text").mapInArrow(collect, "row_key long, shingles array<long>")
    return found.join(wanted, "row_key").dropDuplicates(["set_id"]).select("set_id", "shingles")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and odd sketches of two rows (struct columns) leave room for the similarity.

    Sets at the limit differ in (100 - percent) / (100 + percent) of their total size. Parity
    never counts more than the differing shingles, so whole sets are never rejected wrongly;
    for samples the bound has five deviations to spare.
    """
    size_a, size_b, level_a, level_b = (F.col(f"{x}.{y}") for y in ("n_shingles", "level") for x in (a, b))
    level = F.greatest(level_a, level_b)
    skip_a, skip_b = (F.when(own < level, SKETCH_WORDS).otherwise(0) for own in (level_a, level_b))
    words = [F.get(f"{a}.sketch", skip_a + i).bitwiseXOR(F.get(f"{b}.sketch", skip_b + i)) for i in range(SKETCH_WORDS)]
    differing = (size_a + size_b) * (100 - percent) / (100 + percent) / F.pow(F.lit(2.0), level)
    spare = F.when(level > 0, 5 * F.sqrt(differing)).otherwise(0)
    sizes_fit = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return sizes_fit & (sum(F.bit_count(w) for w in words) <= differing + spare)


def _sketched(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) that may be similar."""
    shape = F.struct("n_shingles", "level", "sketch")
    for side in ("u", "v"):
        pairs = pairs.join(classes.select(F.col("set_id").alias(side), shape.alias(f"{side}_shape")), side)
    return pairs.where(_may_be_similar("u_shape", "v_shape", percent)).select("u", "v")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) whose full sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("set_id").alias("v"), F.col("shingles").alias("b"))
    both = pairs.join(left, "u").join(right, "v").withColumn("shared", F.size(F.array_intersect("a", "b")))
    union = F.size("a") + F.size("b") - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * union).select("u", "v")


def row_key() -> Column:
    """Identity of a document row by its id and text, for tables in which ids repeat or are missing."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has columns doc_id (integer) and text; others are ignored. Output, one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable over links),
    kept (doc_id = component_id), row_key (``row_key`` of the row) and leads (whether the row
    stands for its group; unlike kept, true for one text only even where texts share a doc_id).

    A pair at the limit shares no band with probability 5e-5 at 80%, and 4e-7 at 85%. Null and blank texts
    have an empty set and are linked with nothing. Repeated rows are copies of each other
    and all kept if their doc_id is the smallest. A row with a null doc_id takes its
    group's component_id, and is kept only when that is null too.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("row_key", row_key())
    profiles = cut_lineage(_profiles(docs, words))

    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n_shingles", "level", "bands", "sketch")
    classes = profiles.where("set_id is not null").groupBy("set_id").agg(F.min(first).alias("c")).select("set_id", "c.*")
    classes = cut_lineage(classes)

    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = cut_lineage(banded.join(shared, "band"))
    degrees = members.groupBy("set_id").agg(F.sum("size").alias("degree"))
    hubs = members.join(degrees, "set_id").groupBy("band").agg(F.max(F.struct("degree", "set_id")).alias("hub"))
    pairs = members.join(hubs.select("band", F.col("hub.set_id").alias("hub_id")), "band").where("set_id <> hub_id")
    pairs = pairs.select(F.greatest("set_id", "hub_id").alias("u"), F.least("set_id", "hub_id").alias("v")).distinct()
    ids = members.select("set_id").distinct().join(classes.select("set_id", "row_key"), "set_id")
    sets = cut_lineage(_full_sets(docs, ids, words))
    links = cut_lineage(_confirmed(_sketched(pairs, classes, percent), sets, percent))

    grouped = members.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.select("band", "set_id", F.coalesce("root", "set_id").alias("root"))
    parts = grouped.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("band").agg(F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
    still_open = grouped.join(main.where("parts > 1").select("band", F.col("main.root").alias("main")), "band")
    shape = F.struct("n_shingles", "level", "sketch").alias("shape")
    still_open = cut_lineage(still_open.join(classes.select("set_id", "bands", shape), "set_id"))
    a = still_open.where("root <> main").select("band", *(F.col(c).alias(f"a_{c}") for c in ("set_id", "root", "shape", "bands")))
    b = still_open.select("band", *(F.col(c).alias(f"b_{c}") for c in ("set_id", "root", "main", "shape", "bands")))
    # Each pair is compared once in a band, and passed on only in the first band that it shares.
    once = (F.col("b_root") == F.col("b_main")) | (F.col("a_set_id") < F.col("b_set_id"))
    first_band = F.get(F.array_intersect("a_bands", "b_bands"), F.lit(0)) == F.col("band")
    may_link = (F.col("a_root") != F.col("b_root")) & once & _may_be_similar("a_shape", "b_shape", percent) & first_band
    rest = a.join(b.withColumnRenamed("band", "b_band"), (F.col("band") == F.col("b_band")) & may_link)
    rest = rest.select(F.greatest("a_set_id", "b_set_id").alias("u"), F.least("a_set_id", "b_set_id").alias("v")).distinct()
    links = links.unionByName(_confirmed(rest, sets, percent))

    owners = classes.select("set_id", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("owner"))
    rooted = owners.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id")
    smallest = rooted.groupBy("root").agg(F.min("owner").alias("smallest"))
    linked = rooted.join(smallest, "root").select("set_id", "smallest")
    labels = owners.join(linked, "set_id", "left").select("set_id", F.coalesce("smallest", "owner").alias("owner"))
    labels = labels.select("set_id", F.col("owner.doc_id").alias("component_id"), F.col("owner.row_key").alias("leader"))
    return profiles.join(labels, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("set_id").isNull() | F.col("component_id").isNull()).alias("kept"),
        "row_key",
        F.coalesce(F.col("row_key") == F.col("leader"), F.lit(True)).alias("leads"),
    )
