"""Titles that differ by a few letters, found without comparing all pairs.

A title is cut into three parts. Two changed letters spoil two parts at most, so a misspelt
title still holds one part whole, moved by as many places as letters were added or dropped.
Known titles are listed under their parts, and a new title looks up all its substrings that
could be such a part. Edit distances decide about what it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 3


def allowed_distance(title: Column | str) -> Column:
    """Letters that may differ: an eighth of the title, at most 2."""
    return F.least(F.floor(F.length(title) / 8), F.lit(PARTS - 1)).cast("int")


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of a numbered part of a title; the last part takes what is left over."""
    size = F.floor(length / PARTS).cast("int")
    return number * size, F.when(number == PARTS - 1, length - (PARTS - 1) * size).otherwise(size)


def close_titles(new: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a new and a known title within ``allowed_distance`` of the new one.

    Both inputs have one column, title. Output: title, known, distance, each pair once.
    """
    new, known = new.distinct(), known.select(F.col("title").alias("known")).distinct()
    equal = new.join(known, F.col("title") == F.col("known")).withColumn("distance", F.lit(0))

    numbers = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    parts = known.select("known", F.length("known").alias("size"), numbers.alias("number"))
    start, length = _part(F.col("size"), F.col("number"))
    parts = parts.select("known", "size", "number", F.substr("known", start + 1, length).alias("part"))

    asked = new.withColumn("most", allowed_distance("title")).where("most > 0")
    around = F.sequence(-F.col("most"), F.col("most"))
    asked = asked.select("title", "most", F.explode(F.transform(around, lambda d: F.length("title") + d)).alias("size"))
    asked = asked.select("*", numbers.alias("number")).select("*", F.explode(F.sequence(-F.col("most"), F.col("most"))).alias("moved"))
    start, length = _part(F.col("size"), F.col("number"))
    asked = asked.where((start + F.col("moved") >= 0) & (start + F.col("moved") + length <= F.length("title")))
    asked = asked.select("title", "most", "size", "number", F.substr("title", start + F.col("moved") + 1, length).alias("part"))

    # A title has dozens of substrings, which Spark's size estimate leaves out: without the hint it would broadcast them.
    found = asked.distinct().join(parts.hint("merge"), ["size", "number", "part"]).select("title", "most", "known").distinct()
    near = found.withColumn("distance", F.levenshtein("title", "known")).where("distance BETWEEN 1 AND most")
    return equal.unionByName(near.drop("most"))
