"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

A text gets one leading space, spaces become the marker U+2581, and the best sequence of
pieces is the one with the highest sum of log scores. Characters without a piece fall back
to their UTF-8 bytes. A marker that the text itself holds is written as bytes too, so
decoding restores every text exactly.

Pieces hold markers only at their front, so a text falls apart into words that are encoded
independently. A task encodes each distinct word of a few megabytes of text once, all words
together: the trie is walked from every byte at the same time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import text_chunks

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
CHUNK_BYTES = 4 << 20
WORDS_AT_ONCE = 8192
REMEMBERED = 400_000


@dataclass
class Trie:
    """Double-array trie: state s moves on byte b to base[s] + b if check there is s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: dict[bytes, int]) -> Trie:
        root: dict = {}
        for key, value in entries.items():
            node = root
            for b in key:
                node = node.setdefault(b, {})
            node[-1] = value
        size = 1 << 20
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        check[0] = 0
        # Single children fill the gaps from the left; for the others the search never turns back.
        queue, lowest, fresh = [(0, root)], 256, 256
        for state, node in queue:
            value[state] = node.get(-1, -1)
            labels = [b for b in node if b >= 0]
            if not labels:
                continue
            if len(labels) == 1:
                while check[lowest] >= 0:
                    lowest += 1
                start = lowest - labels[0]
            while len(labels) > 1:
                starts = np.flatnonzero(check[fresh : fresh + 512] < 0) + fresh - min(labels)
                free = (check[starts[:, None] + labels] < 0).all(axis=1)
                if free.any():
                    start = int(starts[free.argmax()])
                    break
                fresh += 256
            if max(lowest, fresh) + 2048 > len(check):
                base, check, value = (
                    np.concatenate([x, np.full(len(x), fill, np.int32)]) for x, fill in ((base, 0), (check, -1), (value, -1))
                )
            base[state] = start
            for b in labels:
                check[start + b] = state
                queue.append((start + b, node[b]))
        return cls(base, check, value)


@dataclass
class Pieces:
    """A vocabulary: pieces with log scores, the ids of the 256 byte pieces, and what ids decode to."""

    scores: np.ndarray
    byte_ids: np.ndarray
    texts: list[bytes]
    trie: Trie
    pattern: str


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file with byte fallback.

    The scores of merge-ranked (BPE) models are minus the rank. They become log
    probabilities by Zipf's law, minus the log of rank + 1; log scores are kept as they are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = [b""] * len(ids)
    byte_ids = np.zeros(256, np.int32)
    for i in filter(model.is_byte, ids):
        value = int(model.id_to_piece(i)[3:5], 16)
        byte_ids[value], texts[i] = i, bytes([value])
    entries, alphabet = {}, set()
    for i in plain:
        piece = model.id_to_piece(i)
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(f"piece {i} has a marker behind its front; words can't be encoded apart")
        entries[piece.encode()] = i
        texts[i] = piece.replace(MARKER, " ").encode()
        alphabet |= set(piece)
    scores = np.array([model.get_score(i) for i in ids], np.float64)
    if (scores == np.round(scores)).all():
        scores = -np.log1p(-scores)
    known = "".join(map(re.escape, sorted(alphabet - {MARKER, " "})))
    return Pieces(scores, byte_ids, texts, Trie.build(entries), f" *[{known}]+| +|[^ {known}]")


def _edges(pieces: Pieces, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every piece in the data, the longest first; left: bytes to the word's end."""
    trie, at = pieces.trie, np.flatnonzero((data & 0xC0) != 0x80)
    state, depth, found = np.zeros(len(at), np.int64), 0, []
    while len(at):
        inside = left[at] > depth
        at, state = at[inside], state[inside]
        following = trie.base[state] + data[at + depth]
        moved = trie.check[following] == state
        at, state, depth = at[moved], following[moved], depth + 1
        ends = trie.value[state] >= 0
        found.append((at[ends], at[ends] + depth, trie.value[state[ends]]))
    return tuple(np.concatenate(x) for x in zip(*found[::-1], strict=True))


def encode_words(pieces: Pieces, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Best piece ids of all words, one after the other, and how many each word has; spaces stand for markers."""
    raw = [w.encode() if w == MARKER else w.replace(" ", MARKER).encode() for w in words]
    sizes = np.array([len(w) for w in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(first, sizes)
    start, end, ids = _edges(pieces, data, np.repeat(sizes, sizes) - place)
    # A marker of the text's own has no piece.
    own = np.isin(start, first[[w == MARKER for w in words]])
    start, end, ids = start[~own], end[~own], ids[~own]

    letters = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(letters, len(data)))
    whole = np.zeros(len(data) + 1, bool)
    next_letter = np.zeros(len(data) + 1, np.int64)
    next_letter[letters] = letters + width
    whole[start[end == next_letter[start]]] = True
    alone = ~whole[letters]
    start, end = np.append(start, letters[alone]), np.append(end, (letters + width)[alone])
    gain = np.append(pieces.scores[ids], np.full(alone.sum(), pieces.scores[pieces.scores < 0].min() - UNKNOWN_PENALTY))
    ids = np.append(ids, np.full(alone.sum(), -1))

    reach = place[end - 1] + 1
    # By distance from the word's start, then by end; the longest piece stays first. Both sorts
    # are stable: the first merges a few ordered runs, the second is a radix sort for short words.
    order = np.argsort(end, kind="stable")
    order = order[np.argsort(reach[order].astype(np.min_scalar_type(int(reach.max(initial=0)))), kind="stable")]
    start, end, ids, gain, reach = (x[order] for x in (start, end, ids, gain, reach))
    # best[p] and last[p]: score and last edge of the best path to byte p. Word starts score 0.
    best, last = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
    cuts = np.flatnonzero(np.diff(reach, prepend=-1, append=reach[-1] + 1 if len(reach) else 0))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        total = np.where(place[start[a:b]] == 0, 0.0, best[start[a:b]]) + gain[a:b]
        heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
        top = np.maximum.reduceat(total, heads)
        groups = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, b - a)))
        winners = np.flatnonzero(total == top[groups])
        winners = winners[np.diff(groups[winners], prepend=-1) > 0]
        best[end[a:b][heads]], last[end[a:b][heads]] = top, a + winners
    # Follow the best paths of all words back from their ends; edges in data order are in word order.
    at, chosen = first + sizes, []
    heads = first
    while len(at):
        edges = last[at]
        chosen.append(edges)
        at = start[edges]
        going = at > heads
        at, heads = at[going], heads[going]
    edges = np.concatenate(chosen)
    edges = edges[np.argsort(start[edges])]
    spread = np.where(ids[edges] < 0, end[edges] - start[edges], 1)
    source = np.repeat(edges, spread)
    offset = np.arange(len(source)) - np.repeat(np.cumsum(spread) - spread, spread)
    coded = np.where(ids[source] >= 0, ids[source], pieces.byte_ids[data[start[source] + offset]])
    counts = np.add.reduceat(spread, np.searchsorted(start[edges], first))
    return coded.astype(np.int32), counts


class Encoder:
    """Encodes texts and remembers the words it has seen, ``REMEMBERED`` or so at most."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.cut = pieces, re.compile(pieces.pattern)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for null and empty texts."""
        if len(self.index) > REMEMBERED:
            self._forget()
        index, known = self.index, len(self.index)
        words = [[index.setdefault(w, len(index)) for w in self.cut.findall(f" {t}")] if t else [] for t in texts]
        new = list(index)[known:]
        coded = [encode_words(self.pieces, new[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in coded)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in coded)])
        first = np.cumsum(self.sizes) - self.sizes
        out = []
        for numbers in words:
            numbers = np.array(numbers, np.int64)
            own = self.sizes[numbers]
            shift = np.repeat(first[numbers] - (np.cumsum(own) - own), own)
            out.append(self.ids[np.arange(len(shift)) + shift])
        return out


def decode_ids(pieces: Pieces, ids: Sequence[int]) -> str:
    """The text that a sequence of piece ids stands for; byte sequences that aren't UTF-8 become U+FFFD."""
    return b"".join([pieces.texts[i] for i in ids])[1:].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, pieces: Pieces, check: bool = False) -> DataFrame:
    """Encode every text.

    ``docs`` has doc_id and text; other columns are ignored. Output, one row per input row,
    repeated rows too: doc_id, ids (array of piece ids) and, with ``check``, restored (the
    decoded ids equal the text). Null and empty texts have no ids and count as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in text_chunks(batch, "text", CHUNK_BYTES):
                texts = part.column("text").to_pylist()
                ids = encoder.encode(texts)
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
                if check:
                    columns["restored"] = pa.array(
                        [decode_ids(shared.value, x.tolist()) == (t or "") for x, t in zip(ids, texts, strict=True)]
                    )
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", restored boolean" * check
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
