"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` are quoted; more marks mean deeper levels. Each quoted passage
is normalised and hashed, as a whole, by lines and by pairs of lines. Each hash is joined to
the last earlier message of the conversation that wrote it. Of these messages the one that
shares most of the passage is what the message replies to, so a common greeting decides
nothing; the shallowest level that finds a message counts. Reply depths follow by pointer
doubling, so a chain of n replies takes log n joins and no task ever holds a whole
conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.session import cut_lineage

#: Turns that are searched together.
BLOCK = 1024
MARKS = re.compile(r"^(?:[ \t]*>)+ ?")
#: Lines that introduce a quotation, as mail programs write them.
INTRODUCTION = re.compile(r"^(?:On|Am|Le|El)\b.*\b(?:wrote|schrieb.*|a écrit|escribió) ?:\s*$")


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their levels."""
    lines = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    parts = [(level, [x for _, x in group]) for level, group in groupby(lines, key=lambda x: x[0])]
    own, quoted = [], []
    for i, (level, part) in enumerate(parts):
        if level:
            quoted.append((level, "\n".join(part)))
        else:
            if i + 1 < len(parts) and part and INTRODUCTION.match(part[-1]):
                part = part[:-1]
            own += part
    return "\n".join(own).strip(), quoted


def passage_key(text: str) -> int | None:
    """Hash of a passage without regard to case and white space; None if it is blank."""
    plain = " ".join(text.lower().split())
    return int.from_bytes(blake2b(plain.encode(), digest_size=8).digest(), "big", signed=True) if plain else None


def _keys(text: str) -> list[int]:
    """Keys of a passage: its whole text, its lines and its pairs of neighbouring lines."""
    lines = [line for line in text.split("\n") if line.strip()]
    parts = [text, *lines, *(f"{a}\n{b}" for a, b in pairwise(lines))]
    return list(dict.fromkeys(key for key in map(passage_key, parts) if key is not None))


def _parsed(messages: DataFrame) -> DataFrame:
    quote = pa.struct([("level", pa.int32()), ("key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse_quotes(x.as_py() or "") for x in batch.column("text")]
            quoted = [[{"level": level, "key": k} for level, part in quotes for k in _keys(part)] for _, quotes in parsed]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("conv_id", "turn", "role")),
                    pa.array([text for text, _ in parsed], pa.string()),
                    pa.array([_keys(text) for text, _ in parsed], pa.list_(pa.int64())),
                    pa.array(quoted, pa.list_(quote)),
                ],
                names=["conv_id", "turn", "role", "text", "own", "quoted"],
            )

    columns = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "text")
    return columns.mapInArrow(
        run, "conv_id long, turn long, role string, text string, own array<long>, quoted array<struct<level int, key long>>"
    )


def _last_writers(own: DataFrame, asked: DataFrame) -> DataFrame:
    """For each row of ``asked`` (conv_id, turn, key), the last earlier turn (parent) that ``own`` lists for the key.

    Turns are dealt into blocks, and one row a block carries the last turn on, so a line that
    stands in every message of a long conversation is still spread over tasks.
    """
    rows = own.withColumn("wrote", F.col("turn")).unionByName(asked.withColumn("wrote", F.lit(None).cast("long")))
    rows = rows.withColumn("block", F.floor(F.col("turn") / BLOCK))
    earlier_blocks = Window.partitionBy("conv_id", "key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "key", "block").agg(F.max("wrote").alias("last"))
    blocks = blocks.select("conv_id", "key", "block", F.max("last").over(earlier_blocks).alias("before"))
    in_block = Window.partitionBy("conv_id", "key", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("inside", F.max("wrote").over(in_block)).where("wrote is null").join(blocks, ["conv_id", "key", "block"])
    found = found.withColumn("parent", F.coalesce("inside", "before"))
    return found.where("parent is not null").select("conv_id", "turn", "key", "parent")


def _parents(messages: DataFrame) -> DataFrame:
    """conv_id, turn and parent of the messages that quote an earlier one."""
    own = messages.select("conv_id", "turn", F.explode("own").alias("key")).distinct()
    quotes = messages.select("conv_id", "turn", F.explode("quoted").alias("q")).select("conv_id", "turn", "q.*").distinct()
    possible = _last_writers(own, quotes.select("conv_id", "turn", "key").distinct()).select("conv_id", "turn", "parent").distinct()
    shared = quotes.join(possible, ["conv_id", "turn"]).join(own.withColumnRenamed("turn", "parent"), ["conv_id", "parent", "key"])
    shared = shared.groupBy("conv_id", "turn", "level", "parent").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct("level", -F.col("n"), -F.col("parent"), "parent"))
    return shared.groupBy("conv_id", "turn").agg(best.alias("best")).select("conv_id", "turn", "best.parent")


def _depths(parents: DataFrame) -> DataFrame:
    """First message (root) and distance from it (depth) of each message; parent is null for first ones."""
    keys = ["conv_id", "turn"]
    pending = parents.select(*keys, F.coalesce("parent", "turn").alias("up"), F.col("parent").isNotNull().cast("int").alias("depth"))
    while True:
        pending = cut_lineage(pending)
        above = pending.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        # Only messages whose pointer has not arrived at a first message need another jump.
        moving = pending.where("depth > 0").join(above.where("more > 0"), ["conv_id", "up"])
        moved = moving.select(*keys, F.col("top").alias("new_up"), (F.col("depth") + F.col("more")).alias("new_depth"))
        moved = cut_lineage(moved)
        if moved.isEmpty():
            return pending.select(*keys, F.col("up").alias("root"), "depth")
        pending = pending.join(moved, keys, "left").select(
            *keys, F.coalesce("new_up", "up").alias("up"), F.coalesce("new_depth", "depth").alias("depth")
        )


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotations, in reply order.

    ``messages`` has conv_id, turn (order of sending), role and text; other columns are
    ignored. Output, one row per input row, repeated rows too: conv_id, root (turn of the
    first message of its thread), depth (replies between them), turn, reply_to (turn of the
    quoted message; null if none is found), role and text, sorted by the first four.

    A message replies only to earlier ones. Of those that share as much the last one counts. Null
    texts are empty; rows with a null conv_id or turn stay threads of their own.
    """
    rows = cut_lineage(_parsed(messages))
    keyed = rows.where("conv_id is not null and turn is not null")
    parents = cut_lineage(keyed.select("conv_id", "turn").distinct().join(_parents(keyed), ["conv_id", "turn"], "left"))
    placed = rows.join(_depths(parents).join(parents, ["conv_id", "turn"]), ["conv_id", "turn"], "left")
    return placed.select(
        "conv_id",
        F.coalesce("root", "turn").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn",
        F.col("parent").alias("reply_to"),
        "role",
        "text",
    ).orderBy("conv_id", "root", "depth", "turn")
