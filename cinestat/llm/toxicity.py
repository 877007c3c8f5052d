"""Toxicity severity by cumulative-link ordinal regression over sparse text features.

Features are a text's words and the first letters of its words, so unseen endings of a
known stem count too. One weight vector serves all grades; ordered thresholds turn its sum
into P(grade > k) for each k, and their total is the expected severity.

Labels only say whether a text is toxic. The grades of toxic training texts follow from how
many of their words are typical of toxic texts: 1 for one or two, 2 up to five, 3 beyond.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import ALPHANUMERIC, Words, mix, signed, split_words, text_chunks

STEMS = (2, 3, 4, 5, 6)
GRADE_STARTS = (1, 3, 6)


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word number and feature id, for whole words and then for stems of so many bytes."""
    yield np.arange(len(words.hashes)), words.hashes
    sizes, packed = words.end - words.start, np.zeros(len(words.start), np.uint64)
    for n in range(1, max(STEMS) + 1):
        at = np.flatnonzero(sizes >= n)
        packed[at] = (packed[at] << np.uint64(8)) | words.data[words.start[at] + n - 1]
        if n in STEMS:
            yield at, mix(packed[at] | np.uint64(n << 56))


@dataclass
class SeverityModel:
    """Sorted feature ids with their weights, and ascending thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature number and number of occurrences of the known features."""
        rows, found = words.rows, []
        for at, ids in _features(words):
            place = np.minimum(np.searchsorted(self.features, ids), len(self.features) - 1)
            hit = np.flatnonzero(self.features[place] == ids)
            found.append(rows[at[hit]] * len(self.features) + place[hit])
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        return cells // len(self.features), cells % len(self.features), counts

    def judge(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) of each text for each threshold k."""
        rows, features, counts = self.count(split_words(texts, ALPHANUMERIC))
        total = np.bincount(rows, self.weights[features] * np.log1p(counts), len(texts))
        return 1 / (1 + np.exp(self.thresholds - total[:, None]))


#: A model that finds every text clean, for want of anything to learn from.
NOTHING_KNOWN = SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(len(GRADE_STARTS), np.inf))


def _typical(sample: DataFrame, most: int) -> np.ndarray:
    """Ids of the features whose document frequency rises most from clean to toxic texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                words, toxic = split_words(part.column("text"), ALPHANUMERIC), part.column("toxic").to_numpy()
                rows = words.rows
                for at, ids in _features(words):
                    order = np.lexsort((ids, rows[at]))
                    row, own = rows[at][order], ids[order]
                    once = np.flatnonzero((np.diff(own, prepend=own[:1] + np.uint64(1)) != 0) | (np.diff(row, prepend=-1) != 0))
                    found, where = np.unique(own[once], return_inverse=True)
                    bad = np.bincount(where, toxic[row[once]], len(found)).astype(np.int64)
                    both = np.bincount(where, minlength=len(found))
                    arrays = [pa.array(signed(found)), pa.array(bad), pa.array(both - bad)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["feature", "bad", "good"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, np.uint64)
    ratio = sizes[1] / sizes[0]
    counts = sample.select("text", "toxic").mapInArrow(count, "feature long, bad long, good long")
    counts = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    excess = F.col("bad") - ratio * F.col("good")
    strength = excess / F.sqrt(ratio * (F.col("good") + F.col("bad")) + 1)
    # Twenty times as frequent in toxic texts; one clean text must not hide a rare feature.
    chosen = counts.where((F.col("bad") >= 3) & (F.col("bad") >= 20 * ratio * F.col("good")))
    top = chosen.orderBy(strength.desc(), "feature").limit(most).toPandas()["feature"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def _fitted(features: np.ndarray, grades: np.ndarray, cells: tuple, steps: int, penalty: float) -> SeverityModel:
    """Minimise the ordinal log loss by Adam; steps between thresholds stay positive as exponentials."""
    rows, columns, counts = cells
    values, above = np.log1p(counts), grades[:, None] > np.arange(len(GRADE_STARTS))
    x = np.concatenate([np.zeros(len(features)), [1.0], np.zeros(len(GRADE_STARTS) - 1)])
    first = second = np.zeros_like(x)
    cut = len(features)
    for t in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([x[cut : cut + 1], np.exp(x[cut + 1 :])]))
        total = np.bincount(rows, x[columns] * values, len(grades))
        over = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -60, 60)))
        # P(grade = k) = over[k - 1] - over[k]
        upper = np.column_stack([np.ones(len(grades)), over])[np.arange(len(grades)), grades]
        lower = np.column_stack([over, np.zeros(len(grades))])[np.arange(len(grades)), grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope_up, slope_down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_total = (slope_down - slope_up) / len(grades)
        by_threshold = np.array(
            [(slope_up[grades == k + 1].sum() - slope_down[grades == k].sum()) / len(grades) for k in range(len(thresholds))]
        )
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate(
            [
                np.bincount(columns, by_total[rows] * values, cut) + penalty * x[:cut],
                later[:1],
                later[1:] * np.exp(x[cut + 1 :]),
            ]
        )
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        x = x - 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
    return SeverityModel(features, x[:cut], np.cumsum(np.concatenate([x[cut : cut + 1], np.exp(x[cut + 1 :])])))


def fit_severity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 2000, steps: int = 300, penalty: float = 1e-5
) -> SeverityModel:
    """Fit on ``sample`` labelled rows at most, the same ones in every run.

    ``labels`` has doc_id and toxic (0 or 1). The sample's ids are broadcast; the Spark
    driver receives at most ``sample`` times ``features`` counts, in practice a few for each text.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = _typical(rows, features)
    if not len(known):
        return NOTHING_KNOWN
    blank = SeverityModel(known, np.zeros(len(known)), np.zeros(0))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC)
                row, column, count = blank.count(words)
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                whole = np.unique(np.concatenate([at[np.isin(ids, known)] for at, ids in _features(words)]))
                marked = np.bincount(words.rows[whole], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("toxic"),
                        pa.array(marked),
                        pa.ListArray.from_arrays(cuts, pa.array(column)),
                        pa.ListArray.from_arrays(cuts, pa.array(count)),
                    ],
                    names=["toxic", "marked", "columns", "counts"],
                )

    found = rows.select("text", F.col("toxic").cast("int")).mapInArrow(
        cells, "toxic int, marked long, columns array<long>, counts array<long>"
    )
    table = found.toPandas()
    grades = np.searchsorted(GRADE_STARTS, np.maximum(table["marked"].to_numpy(), 1), side="right") * table["toxic"].to_numpy()
    flat = [np.concatenate([np.zeros(0, np.int64), *table[c]]).astype(np.int64) for c in ("columns", "counts")]
    return _fitted(known, grades, (np.repeat(np.arange(len(table)), table["columns"].map(len)), *flat), steps, penalty)


def grade_toxicity(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Expected severity of every text, from 0 to 3, and whether it is more likely toxic than not.

    ``docs`` has doc_id and text; other columns are ignored. ``options`` go to
    ``fit_severity``. Output, one row per input row, repeated rows too: doc_id, severity and
    toxic. Null and empty texts have no features and get the model's base severity. Without
    toxic and clean labelled texts that differ in their words, every text has severity 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    model = docs.sparkSession.sparkContext.broadcast(fit_severity(docs, labels, **options))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                over = model.value.judge(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(over.sum(1)), pa.array(over[:, 0] >= 0.5)], names=["doc_id", "severity", "toxic"]
                )

    return docs.mapInArrow(run, "doc_id long, severity double, toxic boolean")


def without_toxic(docs: DataFrame, labels: DataFrame, training: DataFrame | None = None, **options: float) -> DataFrame:
    """The rows of ``docs`` that ``grade_toxicity`` finds clean, all columns kept, without a shuffle.

    ``training`` holds the labelled texts, for ``docs`` that have lost some of them; by default they are in ``docs``.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_severity(docs if training is None else training, labels, **options))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                yield part.filter(pa.array(model.value.judge(part.column("text"))[:, 0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
