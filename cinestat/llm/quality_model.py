"""Text quality by a regularised quadratic discriminant.

Each class is a normal density over transformed statistics of a text. The class
covariances are shrunk towards their pooled diagonal, which keeps them invertible with few
labelled rows. Training needs only sums of values and of products, so all labelled rows
take part and a fixed number of figures reaches the Spark driver. A score is the difference
of two log densities, from Mahalanobis distances with the cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import Words, split_words, text_chunks
from cinestat.session import cut_lineage

#: Byte classes whose share of a text is a statistic.
CLASSES = (
    frozenset(range(65, 91)),
    frozenset(b"0123456789"),
    frozenset(b"#*$%&|<>@^~_=+\\/{}[]"),
    frozenset(b"!?"),
    frozenset(b".,;:'\"()-"),
    frozenset(b"\n"),
)
FEATURES = 5 + len(CLASSES)
_CLASS_OF = np.zeros(256, np.int64)
for _number, _members in enumerate(CLASSES, 1):
    _CLASS_OF[list(_members)] = _number


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Logit of a share, kept finite by half a count on both sides."""
    return np.log((part + 0.5) / (whole - part + 0.5))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES numbers for each text; null counts as empty."""
    words: Words = split_words(texts)
    raw = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    count, size = np.diff(words.first).astype(float), np.diff(bounds).astype(float)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kinds = len(CLASSES) + 1
    held = np.bincount(rows * kinds + _CLASS_OF[data], minlength=len(texts) * kinds).reshape(-1, kinds)[:, 1:]
    owner = words.rows
    letters = np.bincount(owner, words.end - words.start, len(texts))
    echoed = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
    echoes = np.bincount(owner[echoed], minlength=len(texts))
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
    return np.column_stack(
        [
            np.log1p(count),
            np.log1p(letters / np.maximum(count, 1)),
            _shares(echoes, count),
            _shares(distinct, count),
            _shares(size - letters, size),
            *(_shares(held[:, k], size) for k in range(len(CLASSES))),
        ]
    )


@dataclass
class Discriminant:
    """Two normal densities: means, inverse Cholesky factors, and log prior minus half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
        """Fit from each class's row count, sum of rows and sum of outer products.

        A class with fewer than two rows has no density; then every score is 0.5.
        """
        if (counts < 2).any():
            return cls(np.zeros_like(sums), np.zeros_like(products), np.zeros(len(counts)))
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.diag(np.diag((own * counts[:, None, None]).sum(0) / counts.sum()) + 1e-6)
        lower = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)
        logs = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(lower), np.log(counts / counts.sum()) - logs)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        near = [((rows - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors, strict=True)]
        logs = [o - d.sum(1) / 2 for o, d in zip(self.offsets, near, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                rows = text_statistics(part.column("text"))
                lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, FEATURES, dtype=np.int32), rows.ravel())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit on all rows of ``measured`` with a label (doc_id, label 0 or 1)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + FEATURES + FEATURES**2))
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, FEATURES)
            label = batch.column("label").to_numpy()
            for k in (0, 1):
                x = rows[label == k]
                total[k] += np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "value"])

    labelled = measured.join(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")), "doc_id")
    sums = labelled.select("statistics", "label").mapInArrow(moments, "place long, value double")
    found = sums.groupBy("place").agg(F.sum("value").alias("value")).toPandas().set_index("place")["value"]
    total = found.reindex(range(2 * (1 + FEATURES + FEATURES**2)), fill_value=0.0).to_numpy().reshape(2, -1)
    return Discriminant.from_moments(
        total[:, 0], total[:, 1 : 1 + FEATURES], total[:, 1 + FEATURES :].reshape(2, FEATURES, FEATURES), shrinkage
    )


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> DataFrame:
    """Probability that each text is of good quality.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (1 is good); other columns
    are ignored, and so are labels other than 0 and 1. Output, one row per input row,
    repeated rows too: doc_id and score. Null texts are scored as empty ones. With fewer than
    two labelled rows of a class, every score is 0.5.
    """
    measured = cut_lineage(measure(docs))
    model = measured.sparkSession.sparkContext.broadcast(fit(measured, labels, shrinkage))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.score(rows))], names=["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double")
