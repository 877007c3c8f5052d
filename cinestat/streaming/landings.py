"""Structured Streaming ingest of landed export files.

Landed files arrive as rows of (file_name, landed_at, body) in a source folder. One
``foreachBatch`` processor turns each micro-batch into:

- ``ledger/batch=N``: the first landing of every file name not loaded before, with its
  export day and whether it was on time or late;
- ``records/batch=N``: the typed records of those landings;
- ``genre_records/batch=N`` and ``genre_pairs/batch=N``: per-genre record counts and the
  (genre, id) pairs first seen in this batch, from which running counts are read;
- ``latest/batch=N``: one row per id of this batch, read back as current state by landing;
- optionally the three genre report tables, refreshed only when the batch loaded files.

Every output of batch N lives in its own ``batch=N`` folder and is written with overwrite,
and every read of earlier state only looks at batches below N. A batch replayed after a
restart therefore rewrites exactly what it wrote before: no file is lost or loaded twice.
Progress is tracked by the query's checkpoint in shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinestat.functions.text import genre_tokens
from cinestat.operators.clean import dedupe_by_key
from cinestat.plans import movies as mv
from cinestat.plans.incremental import RECORD_SCHEMA
from cinestat.plans.landing import typed_landed_records
from cinestat.schema import MOVIE_COLUMNS, SURVIVOR_ORDER
from cinestat.session import scratch_folder
from cinestat.sources.landed_files import distinct_landings, export_day

LANDING_SCHEMA = "file_name string, landed_at timestamp, body string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all ``batch=N`` folders under a path (only N < before when given)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema + ", batch bigint")
    df = spark.read.option("basePath", path).parquet(path)
    if "batch" not in df.columns:
        return spark.createDataFrame([], schema + ", batch bigint")
    return df.where(F.col("batch") < before) if before is not None else df


@dataclass(frozen=True)
class LandingStore:
    """The folders a landing stream writes under one root (shared storage on a cluster)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


LEDGER_SCHEMA = "file_name string, landed_at timestamp, export_day date, status string"


class LandingBatchProcessor:
    """The ``foreachBatch`` function of a landing stream (see module docstring)."""

    def __init__(
        self,
        store: LandingStore,
        late_after_days: int = 3,
        report_targets: dict[str, str] | None = None,
    ) -> None:
        self.store = store
        self.late_after_days = late_after_days
        self.report_targets = report_targets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self.store
        landings = distinct_landings(batch).persist()
        try:
            ledger = _read_batches(spark, store.path("ledger"), LEDGER_SCHEMA, before=batch_id)
            firsts = dedupe_by_key(
                landings.select("file_name", "landed_at"), ["file_name"], [F.col("landed_at").asc()]
            ).join(ledger.select("file_name"), "file_name", "left_anti")
            entries = self._classify(firsts, ledger)
            entries.write.mode("overwrite").parquet(f"{store.path('ledger')}/batch={batch_id}")
            loaded = spark.read.parquet(f"{store.path('ledger')}/batch={batch_id}")
            late = loaded.where(F.col("status") == "late")
            late.write.mode("overwrite").parquet(f"{store.path('quarantine')}/batch={batch_id}")

            files = landings.join(loaded.select("file_name", "landed_at"), ["file_name", "landed_at"], "left_semi")
            with scratch_folder(spark, "landed") as folder:
                typed = typed_landed_records(spark, files, folder)
                typed.write.mode("overwrite").parquet(f"{store.path('records')}/batch={batch_id}")
            records = spark.read.parquet(f"{store.path('records')}/batch={batch_id}")

            self._genre_increments(spark, records, batch_id)
            latest = dedupe_by_key(records, ["id"], [F.col("landed_at").desc(), *SURVIVOR_ORDER])
            latest.write.mode("overwrite").parquet(f"{store.path('latest')}/batch={batch_id}")
            if self.report_targets is not None and loaded.limit(1).count() > 0:
                self._refresh_reports(spark, batch_id)
        finally:
            landings.unpersist()

    def _classify(self, firsts: DataFrame, ledger: DataFrame) -> DataFrame:
        """Status of each first landing: late when its export day is before the watermark.

        The watermark at a landing is the greatest export day among first landings with a
        strictly earlier landing time, minus the allowed days.
        """
        seen = ledger.agg(F.max("export_day").alias("d")).scalar()
        days = firsts.withColumn("export_day", export_day())
        # One row an hour carries the maximum forward; only landings of the same hour are compared singly.
        days = days.withColumn("hour", F.date_trunc("hour", "landed_at"))
        hours = days.groupBy("hour").agg(F.max("export_day").alias("top"))
        before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = hours.select("hour", F.max("top").over(before).alias("before"))
        days = days.join(hours, "hour")
        earlier = Window.partitionBy("hour").orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
        newest = F.greatest(F.max("export_day").over(earlier), "before", seen)
        watermark = F.date_sub(newest, self.late_after_days)
        status = F.when(watermark.isNotNull() & (F.col("export_day") < watermark), "late").otherwise("accepted")
        return days.select("file_name", "landed_at", "export_day", status.alias("status"))

    def _genre_increments(self, spark: SparkSession, records: DataFrame, batch_id: int) -> None:
        store = self.store
        tokens = records.where(F.col("genres").isNotNull()).select(
            "id", F.explode(genre_tokens("genres")).alias("genre")
        )
        counts = tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("records"))
        counts.write.mode("overwrite").parquet(f"{store.path('genre_records')}/batch={batch_id}")
        seen = _read_batches(spark, store.path("genre_pairs"), "genre string, id bigint", before=batch_id)
        new_pairs = tokens.select("genre", "id").distinct().join(seen.select("genre", "id"), ["genre", "id"], "left_anti")
        new_pairs.write.mode("overwrite").parquet(f"{store.path('genre_pairs')}/batch={batch_id}")

    def _refresh_reports(self, spark: SparkSession, batch_id: int) -> None:
        base = _read_batches(spark, self.store.path("records"), RECORD_SCHEMA).where(F.col("batch") <= batch_id)
        reports = mv.genre_reports(mv.clean_movie_genres(base.select(*MOVIE_COLUMNS)))
        for name, target in self.report_targets.items():
            reports[name].write.mode("overwrite").parquet(target)


def start_landing_stream(
    spark: SparkSession,
    source_dir: str,
    store: LandingStore,
    checkpoint: str,
    report_targets: dict[str, str] | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    late_after_days: int = 3,
) -> StreamingQuery:
    """Start the landing stream over a source folder of landing rows (Parquet files).

    Landings within a batch may come in any order, but later batches must hold later
    landings. A batch therefore takes all new files, unless ``files_per_batch`` limits it for
    a source whose files arrive in landing order.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(LandingBatchProcessor(store, late_after_days, report_targets)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Every typed record loaded by the stream, with its file name and landing time."""
    return _read_batches(spark, store.path("records"), RECORD_SCHEMA).drop("batch")


def landing_ledger(spark: SparkSession, store: LandingStore) -> DataFrame:
    """One row per loaded file name: its first landing, export day and on-time status."""
    return _read_batches(spark, store.path("ledger"), LEDGER_SCHEMA).drop("batch")


def genre_counts(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Running per-genre record counts and distinct movies over everything loaded so far."""
    records = _read_batches(spark, store.path("genre_records"), "genre string, records bigint")
    pairs = _read_batches(spark, store.path("genre_pairs"), "genre string, id bigint")
    totals = records.groupBy("genre").agg(F.sum("records").alias("records"))
    movies = pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    return totals.join(movies, "genre", "full").select(
        "genre",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
    )


def quarantined_files(spark: SparkSession, store: LandingStore) -> DataFrame:
    """First landings that arrived too late, as written to the quarantine table."""
    return _read_batches(spark, store.path("quarantine"), LEDGER_SCHEMA).drop("batch")


def latest_movie_state(spark: SparkSession, store: LandingStore) -> DataFrame:
    """One current row per movie: its record from the latest landing holding it."""
    latest = _read_batches(spark, store.path("latest"), RECORD_SCHEMA).drop("batch")
    current = dedupe_by_key(latest, ["id"], [F.col("landed_at").desc(), *SURVIVOR_ORDER])
    return current.select("landed_at", *MOVIE_COLUMNS)
