"""Fill-in-the-middle examples: texts cut at line ends into prefix, middle and suffix.

A cut is given as a number of lines, so lines must be counted to find it. Texts share long
passages (licences, templates, copies), and these are counted once: a rolling hash over the
last 32 bytes cuts each text into chunks at places that depend on the content alone, so a
shared passage falls into the same chunks wherever it stands. A cache keyed by the chunk's
bytes keeps its summary: where its lines end, in bytes and in characters, and its length in
characters. Summaries add up along a text, and the chunk in which the count of lines passes
the wanted number holds the cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import keys

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the lowest bits of the rolling hash are zero, on average after so many bytes.
CHUNK_BYTES = 2048
WINDOW = 32
CACHE_BYTES = 32 << 20
_GEAR = (keys(256, seed=307) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the content-defined chunks of one text, the text's end included."""
    rolling = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        # Each round doubles the number of bytes that a hash covers.
        rolling[span:] = rolling[span:] + (rolling[:-span] << np.uint32(span))
    ends = np.flatnonzero(rolling[WINDOW - 1 :] >> np.uint32(32 - CHUNK_BYTES.bit_length() + 1) == 0) + WINDOW
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


@dataclass
class Chunk:
    """Number of characters, and for each line end the bytes and characters up to it."""

    chars: int
    ends: np.ndarray
    chars_at_ends: np.ndarray


class ChunkCache:
    """Summaries of chunks by content; emptied when its keys outgrow ``CACHE_BYTES``."""

    def __init__(self) -> None:
        self._known: dict[bytes, Chunk] = {}
        self._size = 0

    def summary(self, chunk: bytes) -> Chunk:
        known = self._known.get(chunk)
        if known is None:
            data = np.frombuffer(chunk, np.uint8)
            chars = np.cumsum(data & 0xC0 != 0x80)
            ends = np.flatnonzero(data == 0x0A)
            known = Chunk(int(chars[-1]), ends + 1, chars[ends])
            if self._size > CACHE_BYTES:
                self._known.clear()
                self._size = 0
            self._known[chunk] = known
            self._size += len(chunk) + 16 * len(ends) + 200
        return known


def cut_lines(text: bytes, draws: tuple[int, int], cache: ChunkCache) -> tuple[int, list[tuple[int, int]]]:
    """Number of lines, and the two cuts in order, each as bytes and characters before it.

    A text of n lines has n + 1 places to cut; ``draws`` choose among them by their remainder.
    """
    bounds = np.concatenate([[0], chunk_ends(np.frombuffer(text, np.uint8))]) if text else np.zeros(1, np.int64)
    chunks = [cache.summary(text[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    lines = np.cumsum([0, *(len(c.ends) for c in chunks)])
    chars = np.cumsum([0, *(c.chars for c in chunks)])
    n = int(lines[-1]) + (len(text) > 0 and not text.endswith(b"\n"))
    cuts = []
    for k in sorted(draw % (n + 1) for draw in draws):
        if k == 0:
            cuts.append((0, 0))
        elif k > lines[-1]:
            cuts.append((len(text), int(chars[-1])))
        else:
            at = int(np.searchsorted(lines, k)) - 1
            line = k - int(lines[at]) - 1
            cuts.append((int(bounds[at] + chunks[at].ends[line]), int(chars[at] + chunks[at].chars_at_ends[line])))
    return n, cuts


def infill_documents(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange texts so that a model learns to fill in their middle.

    ``docs`` has doc_id and text; other columns are ignored. The SHA-256 of seed and doc_id
    decides everything: the two cuts, whether a text is rearranged (``percent`` of them are),
    and whether its suffix comes first. Output, one row per input row, repeated rows too:
    doc_id, n (lines), form, prefix_chars, middle_chars and output. The form is

    - psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    - spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
    - plain: the text itself, with both lengths null. Texts that are null (read as empty),
      empty or hold one of the three markers are always plain.

    ``restored_text`` turns an output back into the text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            rows = []
            for text, (first, second, share, order) in zip(
                batch.column("text").cast(pa.binary()).to_pylist(), batch.column("draws").to_pylist(), strict=True
            ):
                text = text or b""
                n, ((a, a_chars), (b, b_chars)) = cut_lines(text, (first, second), cache)
                if not text or share % 100 >= percent or any(m in text for m in markers):
                    rows.append((n, "plain", None, None, text))
                    continue
                suffix_first = order % 100 < suffix_first_percent
                head, tail = markers[0] + text[:a], markers[1] + text[b:]
                output = b"".join([*((tail, head) if suffix_first else (head, tail)), markers[2], text[a:b]])
                rows.append((n, "spm" if suffix_first else "psm", a_chars, b_chars - a_chars, output))
            n, form, prefix, middle, output = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", draws.alias("draws")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text from which ``infill_documents`` made an output."""

    def part(text: Column | str, marker: str, number: int) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(number))

    head = part(F.col(output), MIDDLE, 1)
    prefix, suffix = part(part(head, PREFIX, 2), SUFFIX, 1), part(part(head, SUFFIX, 2), PREFIX, 1)
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, part(F.col(output), MIDDLE, 2), suffix))
