"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of a text's word
shingles, so similar texts differ in few bits. Two fingerprints at most ``BITS`` = 2 bits
apart are linked. Split into halves, they agree in the right half or differ in one bit of
the left half at most. A table therefore lists every distinct fingerprint under each of its
halves, and each fingerprint looks up its right half, its left half, and the left halves one
bit away. Complete distances decide about what the table returns.

Halves that many fingerprints share would pair all of these. Fingerprints there are linked
through the 64-bit values within one bit of them instead: any two that share such a value are
at most 2 bits apart, and any two that are 2 bits apart share one. Each is tied to the
smallest one at the value, so a crowd costs 65 rows a fingerprint, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.operators.graph import connected_components
from cinestat.session import cut_lineage

BITS, HALF, SEED = 2, 32, 42
#: Shingles whose bits are counted at once.
SLICE = 1 << 16


def simhash(text: str | None, n: int = 3) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A shingle is n
    consecutive words joined by spaces, or all words of a shorter text; repeats count.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(n, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    ones, total = np.zeros(64, np.int64), len(words) - last
    for part in batched(spans, SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(docs: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(x.as_py(), n) for x in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], names=["doc_id", "value"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, value long")


def _one_bit(bits: int) -> Column:
    """The numbers with one of the lowest ``bits`` bits set."""
    return F.array(*(F.lit((1 << i) - (1 << 64) * (i == 63)).cast("long") for i in range(bits)))


def _tied(crowd: DataFrame) -> DataFrame:
    """Links (u, v) that connect exactly the fingerprints of ``crowd`` that are at most 2 bits apart."""
    near = F.concat(F.array("value"), F.transform(_one_bit(64), lambda bit: F.col("value").bitwiseXOR(bit)))
    around = crowd.select("value", F.explode(near).alias("middle"))
    smallest = around.groupBy("middle").agg(F.min("value").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return around.join(smallest, "middle").where("value <> v").select(F.col("value").alias("u"), "v").distinct()


def fingerprint_links(values: DataFrame, crowded: int = 64) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints ``value`` that are at most 2 bits apart.

    Halves shared by more than ``crowded`` fingerprints take the way by single bits; the
    connected groups are the same for any such number.
    """
    left, right = F.shiftrightunsigned("value", HALF), F.col("value").bitwiseAND((1 << HALF) - 1)
    # Of two left halves one bit apart, the one without the bit looks up the other.
    ball = F.array_distinct(F.concat(F.array(left), F.transform(_one_bit(HALF), lambda bit: left.bitwiseOR(bit))))
    table = cut_lineage(values.select("value", F.posexplode(F.array(left, right)).alias("side", "half")))
    looked_up = values.select("value", F.lit(0).alias("side"), F.explode(ball).alias("half"))
    looked_up = looked_up.unionByName(table.where("side = 1"))
    sizes = table.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n"))
    wanted = cut_lineage(looked_up.join(sizes, ["side", "half"]))

    few = wanted.where(F.col("n") <= crowded).join(table.withColumnRenamed("value", "other"), ["side", "half"])
    apart = F.bit_count(F.col("value").bitwiseXOR(F.col("other")))
    few = few.where((F.col("value") != F.col("other")) & (apart <= BITS)).select(F.col("value").alias("u"), F.col("other").alias("v"))
    full = sizes.where(F.col("n") > crowded).select("side", "half")
    crowd = wanted.where(F.col("n") > crowded).select("value").union(table.join(full, ["side", "half"]).select("value"))
    return few.union(_tied(crowd.distinct()))


def fingerprint_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by steps of at most 2 bits.

    ``docs`` has doc_id (integer) and text; other columns are ignored. Output, one row per
    input row, repeated rows too: doc_id, fingerprint (16 hexadecimal digits) and
    component_id (the smallest doc_id of the group). Null, empty and blank texts have the
    fingerprint 0 and are linked like any other. A null doc_id never leads a group that has
    another one.
    """
    prints = cut_lineage(_fingerprints(docs, words))
    owners = cut_lineage(prints.groupBy("value").agg(F.min("doc_id").alias("owner")))
    groups = connected_components(fingerprint_links(owners.select("value"))).withColumnRenamed("node", "value")
    rooted = owners.join(groups, "value", "left").select("value", "owner", F.coalesce("root", "value").alias("root"))
    leaders = rooted.groupBy("root").agg(F.min("owner").alias("component_id"))
    labels = rooted.join(leaders, "root").select("value", "component_id")
    return prints.join(labels, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )
