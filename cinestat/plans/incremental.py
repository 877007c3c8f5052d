"""Incremental maintenance of the movie tables: merges, change sets and resumable loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.clean import dedupe_by_key
from cinestat.plans import movies as mv
from cinestat.plans.cleaning import base_table
from cinestat.plans.ingest import typed_export, work_database
from cinestat.plans.landing import catalog_files, typed_landed_records
from cinestat.schema import MOVIE_COLUMNS, MOVIE_SCHEMA
from cinestat.session import cut_lineage, scratch_folder, work_path
from cinestat.sources.landed_files import LANDING_COLUMNS, distinct_landings, export_day
from cinestat.sources.tables import table_scan

RECORD_SCHEMA = "file_name string, landed_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in MOVIE_SCHEMA.fields
)


def merge_latest(current: DataFrame, today: DataFrame) -> DataFrame:
    """Upsert today's rows into a current-state table keyed by id.

    Today's rows are first reduced to one per id by the survivor order. An id present
    today takes today's row entirely; other ids keep their current row; nothing is
    deleted. Merging the same rows again changes nothing.
    """
    incoming = mv.dedupe_movies(today).select(*MOVIE_COLUMNS)
    kept = current.select(*MOVIE_COLUMNS).join(incoming.select("id"), "id", "left_anti")
    return kept.unionByName(incoming)


def upsert_latest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's export merged into the current movie table (deduplicated base table)."""
    current = mv.dedupe_movies(base_table(spark, data_dir))
    return merge_latest(current, typed_export(spark, data_dir))


def change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids inserted, deleted or updated between two one-row-per-id tables.

    Updated ids list the differing non-id columns, sorted; NULL equals NULL.
    """
    others = [c for c in MOVIE_COLUMNS if c != "id"]
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in others]).withColumn("_in_old", F.lit(True))
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in others]).withColumn("_in_new", F.lit(True))
    both = o.join(n, "id", "full")
    diffs = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in others]),
            lambda x: x.isNotNull(),
        )
    )
    change = (
        F.when(F.col("_in_old").isNull(), "inserted")
        .when(F.col("_in_new").isNull(), "deleted")
        .when(F.size(diffs) > 0, "updated")
    )
    empty = F.array().cast("array<string>")
    return both.select(
        "id",
        change.alias("change"),
        F.when(change == "updated", diffs).otherwise(empty).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


def export_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies inserted, deleted or changed between the base table and today's export."""
    old = mv.dedupe_movies(base_table(spark, data_dir))
    new = mv.dedupe_movies(typed_export(spark, data_dir))
    return change_set(old, new)


# ---------------------------------------------------------------------------------------------
# Resumable loading of landed files


class FileLoadLedger:
    """A folder-based load of landed files that can stop at any point and be rerun.

    Each run writes the records of the files it loads to ``records/run=R`` and only then
    commits the file names to ``ledger/run=R``. Readers see records of committed runs only,
    so a run stopped before its commit leaves nothing visible, and a rerun loads the files
    again under a new run. Files already in the ledger are skipped.

    ``withdraw`` takes files back by naming them in ``withdrawn/run=R``. Their records then no
    longer show, no other file is touched, and a later load may deliver them anew.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _runs(self, name: str) -> list[int]:
        path = f"{self.root}/{name}"
        if not self._exists(path):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        runs = []
        for status in fs.listStatus(p):
            name_ = status.getPath().getName()
            if status.isDirectory() and name_.startswith("run="):
                if self._exists(f"{status.getPath().toString()}/_SUCCESS"):
                    runs.append(int(name_.split("=", 1)[1]))
        return sorted(runs)

    def ledger(self) -> DataFrame:
        """Committed files that were not withdrawn since: file_name, landed_at, run."""
        return self._standing(self._read("ledger", "file_name string, landed_at timestamp"))

    def _read(self, name: str, schema: str) -> DataFrame:
        """Rows of all complete runs of one of the folders, with their run."""
        runs = self._runs(name)
        if not runs:
            return self.spark.createDataFrame([], f"{schema}, run int")
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*[f"{self.root}/{name}/run={r}" for r in runs])

    def _standing(self, rows: DataFrame) -> DataFrame:
        """Rows of files that no later run withdrew."""
        if not self._runs("withdrawn"):
            return rows
        gone = self._read("withdrawn", "file_name string").groupBy("file_name").agg(F.max("run").alias("_until"))
        return rows.join(gone, "file_name", "left").where("_until IS NULL OR run > _until").drop("_until")

    def records(self) -> DataFrame:
        """Typed records of committed runs only, without those of withdrawn files."""
        runs = self._runs("ledger")
        if not runs:
            return self.spark.createDataFrame([], f"{RECORD_SCHEMA}, run int")
        return self._standing(
            self.spark.read.option("basePath", f"{self.root}/records").parquet(
                *[f"{self.root}/records/run={r}" for r in runs if self._exists(f"{self.root}/records/run={r}")]
            )
        )

    def load(self, files: DataFrame, before_commit: Callable[[], None] | None = None) -> int:
        """Load every file name not yet committed, from its earliest landing; returns the run number.

        ``before_commit`` runs after the records are written and before the commit, for
        callers that need to act (or stop) at that point.
        """
        run = self._next_run()
        firsts = dedupe_by_key(
            files.select(*LANDING_COLUMNS), ["file_name"], [F.col("landed_at").asc()]
        ).join(self.ledger().select("file_name"), "file_name", "left_anti")
        # Written once, so that the commit names exactly the files whose records were written.
        firsts.write.parquet(f"{self.root}/chosen/run={run}")
        firsts = self.spark.read.parquet(f"{self.root}/chosen/run={run}")
        chosen = distinct_landings(files).join(firsts, list(LANDING_COLUMNS), "left_semi")
        with scratch_folder(self.spark, "landed") as folder:
            typed = typed_landed_records(self.spark, chosen, folder)
            typed.write.mode("overwrite").parquet(f"{self.root}/records/run={run}")
        if before_commit is not None:
            before_commit()
        firsts.write.mode("overwrite").parquet(f"{self.root}/ledger/run={run}")
        return run

    def withdraw(self, files: DataFrame) -> int:
        """Take back all files named in ``files`` (file_name); returns the run number.

        The names take effect together when their folder is complete, so a stopped run
        withdraws nothing. Names that are not loaded are ignored.
        """
        run = self._next_run()
        loaded = self.ledger().join(files, "file_name", "left_semi").select("file_name")
        loaded.write.parquet(f"{self.root}/withdrawn/run={run}")
        return run

    def _next_run(self) -> int:
        return max([r for name in ("ledger", "records", "chosen", "withdrawn") for r in self._runs_any(name)] + [0]) + 1

    def _runs_any(self, name: str) -> list[int]:
        path = f"{self.root}/{name}"
        if not self._exists(path):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [
            int(s.getPath().getName().split("=", 1)[1])
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith("run=")
        ]

    def loaded_files(self) -> DataFrame:
        """Per committed file name: the landing used and the records loaded."""
        counts = self.records().groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("records_loaded"))
        return (
            self.ledger()
            .select(*LANDING_COLUMNS)
            .join(counts, list(LANDING_COLUMNS), "left")
            .select(*LANDING_COLUMNS, F.coalesce("records_loaded", F.lit(0)).cast("bigint").alias("records_loaded"))
        )


def resume_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files with a ledger; a rerun would load nothing new."""
    ledger = FileLoadLedger(spark, work_path(spark, "file-load"))
    ledger.load(catalog_files(spark, data_dir))
    return ledger.loaded_files()


def withdraw_newest_delivery(ledger: FileLoadLedger, targets: Mapping[str, str], locations: Mapping[str, str] | None = None) -> DataFrame:
    """Take back all loaded files of the newest export day and publish the reports as if they had never landed.

    Files count by the day in their name, whenever they landed. Survivors, means and outlier
    bounds are computed anew, so any genre may change. Output: each genre's figures in the
    published distribution before and after; NULL where it is absent.
    """
    spark, name = ledger.spark, targets["genre_distribution"]
    before = cut_lineage(table_scan(spark, name))
    files = ledger.ledger().select("file_name", export_day().alias("day"))
    ledger.withdraw(files.where(F.col("day") == files.agg(F.max("day")).scalar()))
    mv.publish_reports(ledger.records(), targets, locations)
    figures = [c for c in before.columns if c != "genre"]
    old, new = [
        df.select("genre", *[F.col(c).alias(f"{c}_{side}") for c in figures])
        for df, side in ((before, "before"), (table_scan(spark, name), "after"))
    ]
    return old.join(new, "genre", "full")


def withdraw_last_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, publish the reports, and withdraw the newest day's files; what this changed per genre."""
    root = work_path(spark, "withdrawal")
    ledger, database = FileLoadLedger(spark, f"{root}/files"), work_database(spark, root)
    ledger.load(catalog_files(spark, data_dir))
    targets = {name: f"{database}.{name}" for name in mv.REPORT_NAMES}
    mv.publish_reports(ledger.records(), targets)
    return withdraw_newest_delivery(ledger, targets)
