"""Vectorised word splitting and hashing over Arrow text columns.

Text is read as UTF-8 bytes, a few megabytes at a time, so that one NumPy call handles
many documents and memory stays bounded whatever the batch size. At most A-Z are
lower-cased. A word's identity is a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def _class_of(separators: bytes) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words are runs of anything but ASCII white space.
SPACED = _class_of(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _class_of(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes about half of the output bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int = 0) -> np.ndarray:
    """The first n values of a fixed stream of odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """The words of consecutive texts: row ``r`` owns words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words that lies inside one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for j, key in enumerate(keys(n, seed=n)):
            total += self.hashes[j : j + count] * key
        rows = self.rows
        at = np.flatnonzero(rows[:count] == rows[n - 1 :])
        return at, mix(total[at])


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Split and hash the words of a text column; a null has none. ``lower`` makes A-Z lower case."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = _LOWER[raw] if lower else raw
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    opens, closes = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    # A text's first and last bytes also bound a word when the neighbouring text touches it.
    filled = np.flatnonzero(np.diff(bounds))
    opens[bounds[filled]] = word[1:-1][bounds[filled]]
    closes[bounds[filled + 1] - 1] = word[1:-1][bounds[filled + 1] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(data, start, end, first, np.zeros(0, np.uint64))
    lengths = end - start
    letters = data[word[1:-1]].astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(begins, lengths)
    hashes = mix(np.add.reduceat(letters * keys(int(lengths.max()))[places], begins) + lengths.astype(np.uint64))
    return Words(data, start, end, first, hashes)


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as the signed 64-bit integers that Spark stores."""
    return hashes.astype(np.uint64).view(np.int64)
