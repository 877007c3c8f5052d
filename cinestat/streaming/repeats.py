"""A stream that drops records which arrive again unchanged, and remembers them for a week only.

Landed files are first parsed into typed records, one folder a micro-batch. A second stream
groups these records by their content and keeps one value of state for each: when it was
last kept. State lives in Spark's state store, survives restarts through the checkpoint, and
is removed by a timer once a record may be kept again, so it never holds more than a week's
distinct records.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cinestat.plans.landing import typed_landed_records
from cinestat.schema import MOVIE_COLUMNS, MOVIE_SCHEMA
from cinestat.session import scratch_folder
from cinestat.streaming.landings import LANDING_SCHEMA, RECORD_SCHEMA

KEPT_SCHEMA = T.StructType([T.StructField("landed_at", T.TimestampType()), *MOVIE_SCHEMA.fields])
# Inside the stateful step times are microseconds since 1970, which no time zone changes.
PASSED_SCHEMA = T.StructType([T.StructField("moment", T.LongType()), *MOVIE_SCHEMA.fields])
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RepeatFilter(StatefulProcessor):
    """Passes a record on unless an equal one was kept less than ``span`` before."""

    def __init__(self, span: timedelta) -> None:
        self.span = span // timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", "moment bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        # Rows of one key differ in their time only.
        values, times = None, set()
        for row in rows:
            values = values or row.asDict()
            times.add(row["moment"])
        before = last = self.kept.get()[0] if self.kept.exists() else None
        for time in sorted(times):
            if last is None or time - last >= self.span:
                last = time
                yield Row(**{c: time if c == "moment" else values[c] for c in PASSED_SCHEMA.fieldNames()})
        if last != before:
            self.kept.update((last,))
            self.handle.registerTimer((last + self.span) // 1000 + 1)

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        # A record kept again since has a later timer of its own.
        last = self.kept.get()[0] if self.kept.exists() else None
        if last is not None and last + self.span <= expiredTimerInfo.getExpiryTimeInMs() * 1000:
            self.kept.clear()
        return iter(())

    def close(self) -> None:
        pass


def distinct_records(records: DataFrame, days: int = 7) -> DataFrame:
    """Records of a stream (landed_at and the base columns) without those kept within the last ``days``.

    A dropped record does not prolong the time. Batches hold later landings than the ones
    before them, up to a day's disorder.
    """
    content = F.to_json(F.struct(*MOVIE_COLUMNS), {"ignoreNullFields": "false"})
    keyed = records.withWatermark("landed_at", "1 day").select(
        "landed_at", F.unix_micros("landed_at").alias("moment"), *MOVIE_COLUMNS, F.sha2(content, 256).alias("content")
    )
    passed = keyed.groupBy("content").transformWithState(
        statefulProcessor=RepeatFilter(timedelta(days=days)),
        outputStructType=PASSED_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )
    return passed.select(F.timestamp_micros("moment").alias("landed_at"), *MOVIE_COLUMNS)


def append_distinct_records(spark: SparkSession, source_dir: str, root: str, table: str) -> StreamingQuery:
    """Append the records of all newly landed files to a table, without repeats of the last seven days.

    ``root`` is this stream's own folder for parsed records and progress; with the same one
    a later call goes on where this one stopped. ``table`` has the columns of
    ``KEPT_SCHEMA``. The query ends when all landed files are done.
    """

    def parse(batch: DataFrame, number: int) -> None:
        with scratch_folder(spark, "landed") as folder:
            typed_landed_records(spark, batch, folder).write.mode("overwrite").parquet(f"{root}/records/batch={number}")

    landed = spark.readStream.schema(LANDING_SCHEMA).parquet(source_dir)
    landed.writeStream.foreachBatch(parse).option("checkpointLocation", f"{root}/parsed").trigger(availableNow=True).start().awaitTermination()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    kept = distinct_records(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{root}/records"))
    return kept.writeStream.option("checkpointLocation", f"{root}/kept").trigger(availableNow=True).toTable(table)
