"""Log-bilinear language model over a corpus, trained with noise-contrastive estimation.

A word's class is the word itself for the most frequent words, and its ending for all
others. The model predicts a class from the previous one: a context vector is mapped
linearly and multiplied with the vectors of all classes. A context of one word makes the
counts of class pairs sufficient, so Spark counts all training text, and NumPy fits the
bounded table of pairs against the expected noise of every pair, without drawing samples.
One batched matrix product then yields normalised log probabilities for every context.

Inside an ending a word has its smoothed share of the ending's counts, and one unknown word
has the rest, so the probabilities of all words add up to 1. The most frequent words are
broadcast in a table of fixed size; counts of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import Words, mix, signed, split_words, text_chunks
from cinestat.session import cut_lineage

FREQUENT, ENDINGS, LEXICON = 768, 256, 1 << 17
CLASSES = FREQUENT + ENDINGS
#: Identity of the token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, identity and ending (0 to ENDINGS - 1) of every word and of each text's end."""
    rows = np.arange(len(words.first) - 1)
    last = np.zeros(len(words.hashes), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.end - back, words.start)
        last = (last << np.uint64(8)) | words.data[at]
    ending = (mix(last) % np.uint64(ENDINGS)).astype(np.int64)
    ends = words.first[1:]
    return (
        np.insert(words.rows, ends, rows),
        np.insert(words.hashes, ends, END),
        np.insert(ending, ends, 0),
    )


def _positions(known: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Index of each id in a sorted array, -1 where it is missing."""
    if not len(known):
        return np.full(len(ids), -1)
    place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return np.where(known[place] == ids, place, -1)


def count_words(docs: DataFrame) -> DataFrame:
    """Word identity, ending and count over all texts, the end tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                _, ids, endings = _tokens(split_words(part.column("text")))
                found, first, counts = np.unique(ids, return_index=True, return_counts=True)
                arrays = [pa.array(signed(found)), pa.array(endings[first].astype(np.int32)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(arrays, names=["word", "ending", "count"])

    counts = docs.select("text").mapInArrow(run, "word long, ending int, count long")
    return counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _classes(frequent: np.ndarray, ids: np.ndarray, endings: np.ndarray) -> np.ndarray:
    place = _positions(frequent, ids)
    return np.where(place >= 0, place, FREQUENT + endings)


def _previous(rows: np.ndarray, classes: np.ndarray, end: int) -> np.ndarray:
    """Class before each token; a text starts after the end of another."""
    before = np.concatenate([[end], classes[:-1]])[: len(classes)]
    return np.where(np.diff(rows, prepend=-1) != 0, end, before)


def _count_pairs(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Counts of (previous class, class) over all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        end = int(_positions(shared.value, np.array([END]))[0])
        for batch in batches:
            for part in text_chunks(batch, "text"):
                rows, ids, endings = _tokens(split_words(part.column("text")))
                classes = _classes(shared.value, ids, endings)
                total += np.bincount(_previous(rows, classes, end) * CLASSES + classes, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "count"])

    cells = docs.select("text").mapInArrow(run, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toPandas()
    table = np.zeros(CLASSES**2)
    table[cells["cell"].to_numpy(np.int64)] = cells["count"].to_numpy()
    return table.reshape(CLASSES, CLASSES)


def fit_pairs(pairs: np.ndarray, width: int = 32, noise: int = 10, steps: int = 150) -> np.ndarray:
    """log10 P(class | previous class) of a log-bilinear model fitted to a table of pair counts.

    The noise-contrastive loss tells each pair from ``noise`` classes drawn by frequency. Its
    expectation over the noise needs no draws. The softmax over all classes then makes the
    scores exact probabilities.
    """
    n = len(pairs)
    draw = np.random.default_rng(7)
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * n)
    contexts, offset = pairs.sum(1, keepdims=True) / max(pairs.sum(), 1), np.log(noise * share).astype(np.float32)
    pairs = (pairs / max(pairs.sum(), 1)).astype(np.float32)
    expected = (contexts * noise * share).astype(np.float32)
    # Context vectors, their linear map, class vectors and class biases.
    parts = [draw.normal(0, 0.1, (n, width)), np.eye(width), draw.normal(0, 0.1, (n, width)), np.log(share)]
    parts = [p.astype(np.float32) for p in parts]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for t in range(1, steps + 1):
        words, bilinear, targets, bias = parts
        predicted = words @ bilinear
        real = 1 / (1 + np.exp(np.minimum(offset - predicted @ targets.T - bias, 80)))
        slope = (pairs + expected) * real - pairs
        back = slope @ targets
        gradients = [back @ bilinear.T, words.T @ back, slope.T @ predicted, slope.sum(0)]
        rate = 0.1 * (1 - (t - 1) / steps)
        for i, g in enumerate(gradients):
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.99 * second[i] + 0.01 * g * g
            parts[i] = parts[i] - rate * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.99**t)) + 1e-8)
    words, bilinear, targets, bias = (p.astype(np.float64) for p in parts)
    scores = words @ bilinear @ targets.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """Everything a task needs to score texts, of fixed size.

    ``words`` and ``logs`` hold the most frequent words and log10(count + 1); ``frequent``
    the words that are classes; ``chances`` log10 probabilities of classes by context;
    ``inside`` the log10 total of each class, 0 for single words.
    """

    words: np.ndarray
    logs: np.ndarray
    frequent: np.ndarray
    chances: np.ndarray
    inside: np.ndarray


def _most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """Words above a count that ``most`` words reach at most.

    The bound comes from a histogram of counts in steps of 4%, so the Spark driver receives
    the chosen words only, not the best ones of every partition.
    """
    step = F.floor(F.log2("count") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("step", ascending=False)
    fitting = steps["step"][steps["words"].cumsum() <= most]
    return counts.where(step >= int(fitting.min()) if len(fitting) else F.lit(False)).select("word", "count").toPandas()


def fit_language_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit on all texts of ``docs``, whose ``count_words`` table is ``counts``."""
    end = F.col("word") == int(END.astype(np.int64))
    # The end of a text is a class of its own, so its count is needed however rare it is.
    top = pd.concat([_most_frequent(counts.where(~end), LEXICON), counts.where(end).select("word", "count").toPandas()])
    top = top.sort_values(["count", "word"], ascending=[False, True])
    ids, count = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.float64)
    frequent = np.sort(np.append(ids[ids != END][: FREQUENT - 1], END))
    order = np.argsort(ids)
    chances = fit_pairs(_count_pairs(docs, frequent))
    rare = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(int(x),) for x in signed(frequent)], "word long")), "word", "left_anti")
    sizes = rare.groupBy("ending").agg(F.sum(F.col("count") + 1).alias("mass")).toPandas()
    mass = np.ones(ENDINGS)
    mass[sizes["ending"].to_numpy(np.int64)] += sizes["mass"].to_numpy()
    inside = np.concatenate([np.zeros(FREQUENT), np.log10(mass)])
    return LanguageModel(ids[order], np.log10(count[order] + 1), frequent, chances, inside)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probability of every text under a model of the ``training`` texts.

    Both have a column text; ``docs`` also has doc_id, and other columns are ignored. Words
    are runs of anything but ASCII white space, A-Z in lower case; each text ends with one
    more token. Output, one row per input row, repeated rows too: doc_id, n_tokens, n_known
    (tokens that training has), train_tokens, base_score (add-one unigram) and score.

    Null and blank texts consist of their end. Without training texts every token is unknown.
    """
    counts = cut_lineage(count_words(training))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(training, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm = model.value
        end = int(_positions(lm.frequent, np.array([END]))[0])
        for batch in batches:
            for part in text_chunks(batch, "text"):
                rows, ids, endings = _tokens(split_words(part.column("text")))
                n = part.num_rows
                classes = _classes(lm.frequent, ids, endings)
                place = _positions(lm.words, ids)
                logs = np.where(place >= 0, lm.logs[place] if len(lm.logs) else 0.0, 0.0)
                single = classes < FREQUENT
                gain = lm.chances[_previous(rows, classes, end), classes] - lm.inside[classes] + np.where(single, 0, logs)
                other = np.flatnonzero((place < 0) & ~single)
                cuts = np.searchsorted(rows[other], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.bincount(rows, minlength=n)),
                        pa.array(np.bincount(rows, place >= 0, n).astype(np.int64)),
                        pa.array(np.bincount(rows, logs, n)),
                        pa.array(np.bincount(rows, gain, n)),
                        pa.ListArray.from_arrays(cuts, pa.array(signed(ids[other]))),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "logs", "gain", "others"],
                )

    scanned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, logs double, gain double, others array<long>"
    )
    scanned = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()))
    found = scanned.select("row", F.explode("others").alias("word")).join(counts.select("word", "count"), "word")
    more = found.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    more_logs = F.coalesce("more_logs", F.lit(0.0))
    return scanned.drop("others").join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * float(np.log10(total["tokens"] + total["words"] + 1))).alias("base_score"),
        (F.col("gain") + more_logs).alias("score"),
    )
