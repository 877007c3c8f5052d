"""Near-duplicate detection over word sets with MinHash locality-sensitive hashing.

Documents with identical word sets are first collapsed to one representative, so exact
copies never enter the candidate search. Each remaining set gets a MinHash signature
computed inside Spark expressions (a seeded xxhash64 per word, minimum per seed); the
signature is cut into bands, and sets sharing a band become candidates. Candidates are
then scored with their exact Jaccard similarity, so no output depends on a hash.

With ``bands`` bands of ``rows`` hashes, a pair of similarity J becomes a candidate with
probability 1 - (1 - J**rows)**bands: for the defaults (20 bands of 6) that is 0.92 at
J = 0.7, 0.997 at J = 0.8, above 0.9999 at J = 0.9 and 0.015 at J = 0.3. All words are signed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-element arrays."""
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.when(union > 0, inter / union)


def _signatures(sets: DataFrame, num_hashes: int) -> DataFrame:
    """MinHash signature per set (set_id, sig)."""
    occurrences = sets.select("set_id", F.explode("words").alias("word"))
    hashed = occurrences.select("set_id", *[F.xxhash64("word", F.lit(s)).alias(f"h{s}") for s in range(num_hashes)])
    mins = hashed.groupBy("set_id").agg(*[F.min(f"h{s}").alias(f"h{s}") for s in range(num_hashes)])
    return mins.select("set_id", F.array(*[F.col(f"h{s}") for s in range(num_hashes)]).alias("sig"))


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str = "id",
    words_col: str = "words",
    threshold: float = 0.7,
    bands: int = 20,
    rows: int = 6,
) -> DataFrame:
    """Pairs (id_a < id_b) of documents whose word sets have Jaccard similarity >= threshold.

    ``docs`` holds one row per document with a non-empty array of distinct words. Exact
    copies (similarity 1) are always found; other pairs are found with the LSH
    probability above.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.array_sort(F.col(words_col)).alias("words"),
    ).withColumn("set_key", F.sha2(F.array_join("words", " "), 256))
    sets = keyed.groupBy("set_key").agg(F.min("id").alias("set_id"), F.first("words").alias("words"))
    members = keyed.select("id", "set_key").join(sets.select("set_key", "set_id"), "set_key")

    signed = sets.join(_signatures(sets, bands * rows), "set_id")
    banded = signed.select(
        "set_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda j: F.xxhash64(F.slice(F.col("sig"), j * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.set_id") < F.col("b.set_id"))
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
        .distinct()
    )
    words = signed.select("set_id", "words")
    scored = (
        candidates.join(words.withColumnRenamed("set_id", "set_a").withColumnRenamed("words", "words_a"), "set_a")
        .join(words.withColumnRenamed("set_id", "set_b").withColumnRenamed("words", "words_b"), "set_b")
        .select("set_a", "set_b", jaccard(F.col("words_a"), F.col("words_b")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    ma = members.select(F.col("set_id").alias("set_a"), F.col("id").alias("ida"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("id").alias("idb"))
    across = scored.join(ma, "set_a").join(mb, "set_b").select(
        F.least("ida", "idb").alias("id_a"), F.greatest("ida", "idb").alias("id_b"), "jaccard"
    )
    same_a = members.select(F.col("set_id"), F.col("id").alias("id_a"))
    same_b = members.select(F.col("set_id"), F.col("id").alias("id_b"))
    within = (
        same_a.join(same_b, "set_id")
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)
