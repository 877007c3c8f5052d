"""Movie counts per genre kept current by a stream of typed records.

The stream keeps each movie's survivor in Spark's state store. A record that replaces it
yields one row for each genre that the movie thereby enters or leaves, so counts change by
what landed and the catalogue is never counted again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cinestat.functions.text import genre_tokens
from cinestat.schema import DEFAULT_SETTINGS, MOVIE_SCHEMA, SURVIVOR_ORDER_HEAD
from cinestat.streaming.landings import RECORD_SCHEMA
from cinestat.streaming.repeats import STATE_STORE

CHANGE_SCHEMA = T.StructType(
    [T.StructField("landed_at", T.TimestampType()), T.StructField("genre", T.StringType()), T.StructField("step", T.IntegerType())]
)
SURVIVOR = T.StructType(
    [*(MOVIE_SCHEMA[c] for c in SURVIVOR_ORDER_HEAD), T.StructField("counted", T.ArrayType(T.StringType()))]
)


def _rank(survivor: tuple) -> tuple:
    """Sort key of the survivor order: greater is better, and NULL is the least value."""
    return tuple((False,) if value is None else (True, value) for value in survivor[:-1])


class SurvivorGenres(StatefulProcessor):
    """Keeps one movie's survivor and yields the genres that a better record adds or removes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.survivor = handle.getValueState("survivor", SURVIVOR)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        best: dict = {}
        for row in rows:
            record = tuple(row[c] for c in SURVIVOR.fieldNames())
            held = best.get(row["landed_at"])
            if held is None or _rank(record) > _rank(held):
                best[row["landed_at"]] = record
        before = current = tuple(self.survivor.get()) if self.survivor.exists() else None
        for time in sorted(best):
            if current is None or _rank(best[time]) > _rank(current):
                old, new = set(current[-1] if current else ()), set(best[time][-1])
                current = best[time]
                for genre in sorted(old ^ new):
                    yield Row(landed_at=time, genre=genre, step=1 if genre in new else -1)
        if current != before:
            self.survivor.update(current)

    def close(self) -> None:
        pass


def genre_steps(records: DataFrame, last_year: int = DEFAULT_SETTINGS.last_year) -> DataFrame:
    """A stream of +1 and -1 (landed_at, genre, step) from a stream of typed records with landed_at.

    A movie counts once in each distinct genre of its survivor, if that has a date, up to
    ``last_year``, and genres.
    """
    counted = F.when(F.year("release_date") <= last_year, F.array_distinct(genre_tokens("genres")))
    counted = F.coalesce(counted, F.array().cast("array<string>"))
    return records.select("id", "landed_at", *SURVIVOR_ORDER_HEAD, counted.alias("counted")).groupBy("id").transformWithState(
        statefulProcessor=SurvivorGenres(), outputStructType=CHANGE_SCHEMA, outputMode="Append", timeMode="None"
    )


def append_genre_steps(spark: SparkSession, records_dir: str, checkpoint: str, table: str) -> StreamingQuery:
    """Append the genre steps of all new records to a table with the columns of ``CHANGE_SCHEMA``.

    ``records_dir`` holds what a landing stream loaded; later files hold later landings. With
    the same checkpoint a later call goes on where this one stopped.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    steps = genre_steps(spark.readStream.schema(RECORD_SCHEMA).parquet(records_dir))
    return steps.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(table)


def genre_count_changes(steps: DataFrame) -> DataFrame:
    """Per landing and genre that changed: movies_added, movies_removed and the genre's movies afterwards."""
    changes = steps.groupBy("landed_at", "genre").agg(
        F.count_if(F.col("step") > 0).alias("movies_added"), F.count_if(F.col("step") < 0).alias("movies_removed")
    )
    so_far = Window.partitionBy("genre").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("movies", F.sum(F.col("movies_added") - F.col("movies_removed")).over(so_far))
