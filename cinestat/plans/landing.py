"""Jobs over landed export files (``catalog_files``): parsing, loading and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.functions.coerce import is_missing, is_number
from cinestat.operators.clean import dedupe_by_key
from cinestat.plans import movies as mv
from cinestat.plans.ingest import create_base_table
from cinestat.schema import MOVIE_COLUMNS, SURVIVOR_ORDER
from cinestat.session import read_table, scratch_folder, work_path
from cinestat.sources.landed_files import (
    LANDING_COLUMNS,
    bind_columns,
    has_bom,
    header_names,
    parse_landings,
)
from cinestat.sources.tables import table_append

STANDARD_HEADER = list(MOVIE_COLUMNS)
#: Values that the version history shows.
HISTORY_COLUMNS = ("vote_count", "popularity", "genres", "release_date")


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_files")


def landed_records(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Records of every landing bound to the 23 export columns as text.

    Over-long records (more fields than the header) are rejected; short ones are padded
    with NULL. Columns: file_name, landed_at and the 23 export columns. ``folder`` receives
    one CSV file per landing (see ``parse_landings``).
    """
    records = parse_landings(spark, files, folder)
    kept = records.where(F.col("field_count") <= F.col("width"))
    return bind_columns(kept).select(*LANDING_COLUMNS, *MOVIE_COLUMNS)


def typed_landed_records(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Landed records typed by the export rules: file_name, landed_at and the 23 typed columns."""
    return mv.type_export(landed_records(spark, files, folder), keep=LANDING_COLUMNS)


def first_landings(files: DataFrame) -> DataFrame:
    """The earliest landing of every file name, with its body; later deliveries of a name are left out."""
    firsts = dedupe_by_key(files.select(*LANDING_COLUMNS), ["file_name"], [F.col("landed_at").asc()])
    return files.join(firsts, list(LANDING_COLUMNS), "left_semi")


def parse_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file parsed as CSV into records of 23 text fields, bound by header name."""
    return landed_records(spark, catalog_files(spark, data_dir), work_path(spark, "landed"))


def load_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type all landed records, append them to a base table, and return them with their file.

    The typed records are written once to a staging folder; the base table append and
    the returned rows both read that folder.
    """
    root = work_path(spark, "landed-load")
    with scratch_folder(spark, "landed") as folder:
        typed_landed_records(spark, catalog_files(spark, data_dir), folder).write.parquet(f"{root}/typed")
    staged = spark.read.parquet(f"{root}/typed")
    table = create_base_table(spark, root)
    table_append(staged.select(*MOVIE_COLUMNS), table)
    return staged.select("file_name", *MOVIE_COLUMNS)


def file_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: records, short and over-long records, and unreadable ids."""
    files = catalog_files(spark, data_dir)
    records = parse_landings(spark, files, work_path(spark, "landed"))
    kept = F.col("field_count") <= F.col("width")
    bound = bind_columns(records.withColumn("_kept", kept), ("id",))
    per_landing = bound.groupBy(*LANDING_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("field_count") < F.col("width")).alias("short_records"),
        F.count_if(F.col("field_count") > F.col("width")).alias("long_records"),
        F.count_if(F.col("_kept") & (is_missing("id") | ~is_number("id"))).alias("bad_ids"),
    )
    landings = files.select(*LANDING_COLUMNS).distinct()
    return landings.join(per_landing, list(LANDING_COLUMNS), "left").select(
        *LANDING_COLUMNS,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "short_records", "long_records", "bad_ids")],
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file name: byte-order mark, missing and extra columns, and column order drift."""
    files = catalog_files(spark, data_dir)
    first = dedupe_by_key(
        files.select("file_name", "landed_at", has_bom("body").alias("has_bom"), header_names("body").alias("header")),
        ["file_name"],
        [F.col("landed_at").asc()],
    )
    standard = F.array(*[F.lit(c) for c in STANDARD_HEADER])
    known = F.filter(F.col("header"), lambda x: F.array_contains(standard, x))
    expected_order = F.filter(standard, lambda x: F.array_contains(F.col("header"), x))
    return first.select(
        "file_name",
        "has_bom",
        F.array_sort(F.array_except(standard, F.col("header"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("header"), standard)).alias("extra_columns"),
        (known != expected_order).alias("reordered"),
    )


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file name: distinct landings, recorded rows, first and last landing, distinct bodies."""
    files = catalog_files(spark, data_dir)
    return files.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.count(F.lit(1)).alias("recorded_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct(F.sha2("body", 256)).alias("bodies"),
    )


def version_history(records: DataFrame) -> DataFrame:
    """Slowly changing history of each movie across landings.

    ``records`` holds typed records with landed_at. One record is kept per (id, landing)
    by the survivor order; a new version starts at the first landing and whenever the kept
    record differs from the previous landing's in any non-id column (NULL equals NULL).
    """
    kept = dedupe_by_key(records, ["id", "landed_at"], SURVIVOR_ORDER)
    # A digest stands for the content, so that an id with very many landings sorts narrow rows.
    content = F.to_json(F.struct(*[F.col(c) for c in MOVIE_COLUMNS if c != "id"]), {"ignoreNullFields": "false"})
    by_landing = Window.partitionBy("id").orderBy("landed_at")
    narrow = kept.select("id", "landed_at", F.sha2(content, 256).alias("_content"), *HISTORY_COLUMNS)
    changes = narrow.withColumn("_prev", F.lag("_content").over(by_landing))
    starts = changes.where(F.col("_prev").isNull() | (F.col("_content") != F.col("_prev")))
    return starts.select(
        "id",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_landing).alias("valid_to"),
        *HISTORY_COLUMNS,
    ).select("id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *HISTORY_COLUMNS)


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each movie's versions across the landed files."""
    typed = typed_landed_records(spark, catalog_files(spark, data_dir), work_path(spark, "landed"))
    return version_history(typed.drop("file_name"))
