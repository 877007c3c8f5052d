"""Jobs over today's export: typing, data-quality profiles, snapshots and base-table loads.

The export arrives as ``movie_rows``: one row per CSV record, every field text, columns
named by the export header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.coerce import (
    coerce_float,
    coerce_int,
    is_bad_bool,
    is_bad_date,
    is_bad_float,
    is_bad_int,
    is_missing,
)
from cinestat.plans import movies as mv
from cinestat.schema import (
    BOOLEAN_COLUMNS,
    DATE_COLUMNS,
    FLOAT_COLUMNS,
    INTEGER_COLUMNS,
    MISSING_MARKERS,
    MOVIE_COLUMNS,
    MOVIE_SCHEMA,
    NULLABLE_INTEGER_COLUMNS,
)
from cinestat.session import read_table, work_path
from cinestat.sources.tables import ensure_table, parquet_snapshot, table_append


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's export as text columns bound by header name."""
    raw = read_table(spark, data_dir, "movie_rows")
    mv.require_columns(raw, MOVIE_COLUMNS)
    return raw


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's export typed into the base schema, one row per export row."""
    return mv.type_export(export_rows(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Field checks


def bad_field(c: str) -> Column:
    """True when the field is present but unreadable for its column's type; False for text."""
    if c in INTEGER_COLUMNS or c in NULLABLE_INTEGER_COLUMNS:
        return is_bad_int(c)
    if c in FLOAT_COLUMNS:
        return is_bad_float(c)
    if c in DATE_COLUMNS:
        return is_bad_date(c)
    if c in BOOLEAN_COLUMNS:
        return is_bad_bool(c)
    return F.lit(False)


def zero_field(c: str) -> Column:
    """True when the field reads as a number equal to 0 (numeric columns only)."""
    if c in INTEGER_COLUMNS or c in NULLABLE_INTEGER_COLUMNS:
        return F.coalesce(coerce_int(c, default=None) == 0, F.lit(False))
    if c in FLOAT_COLUMNS:
        return F.coalesce(coerce_float(c, default=None) == 0, F.lit(False))
    return F.lit(False)


def bad_fields(raw: DataFrame) -> DataFrame:
    """One row per present-but-unreadable field: id text, column_name and raw_value."""
    checked = [c for c in MOVIE_COLUMNS if c not in _text_columns()]
    entries = F.array(
        *[
            F.when(bad_field(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c in checked
        ]
    )
    return raw.select(F.col("id"), F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("bad")).select(
        "id", "bad.column_name", "bad.raw_value"
    )


def _text_columns() -> tuple[str, ...]:
    typed = INTEGER_COLUMNS + NULLABLE_INTEGER_COLUMNS + FLOAT_COLUMNS + DATE_COLUMNS + BOOLEAN_COLUMNS
    return tuple(c for c in MOVIE_COLUMNS if c not in typed)


def quarantine_counts(raw: DataFrame) -> DataFrame:
    """Distinct bad fields of an export with the number of rows carrying each."""
    return bad_fields(raw).groupBy("id", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside unreadable export fields with their raw text, in a quarantine table.

    The quarantine rows are written to a table of their own; the load itself proceeds with
    the coerced values. Output: the quarantine table.
    """
    path = work_path(spark, "quarantine")
    quarantine_counts(export_rows(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: rows, missing values, unreadable values and zeros, in one pass."""
    raw = export_rows(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in MOVIE_COLUMNS:
        aggs += [
            F.count_if(is_missing(c)).alias(f"missing_{c}"),
            F.count_if(bad_field(c)).alias(f"bad_{c}"),
            F.count_if(zero_field(c)).alias(f"zero_{c}"),
        ]
    wide = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("total_rows").alias("total_rows"),
            F.col(f"missing_{c}").cast("bigint").alias("missing_rows"),
            F.col(f"bad_{c}").cast("bigint").alias("unreadable_rows"),
            F.col(f"zero_{c}").cast("bigint").alias("zero_rows"),
        )
        for c in MOVIE_COLUMNS
    ]
    return wide.select(F.inline(F.array(*entries)))


def missing_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column and missing-value marker (empty string and NULL included): rows."""
    raw = export_rows(spark, data_dir)
    markers = ("",) + MISSING_MARKERS
    entries = F.array(
        *[
            F.when(
                F.col(c).isNull() | F.col(c).isin(*markers),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("marker")),
            )
            for c in MOVIE_COLUMNS
        ]
    )
    found = raw.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("m")).select("m.*")
    return found.groupBy("column_name", "marker").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------------------------
# Snapshots and loads


def ingest_movie_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type today's export, replace its snapshot and append it to a base table.

    The base table is created if absent in a fresh work database. Output: the typed rows
    as stored in the snapshot.
    """
    root = work_path(spark, "ingest")
    database = work_database(spark, root)
    mv.ingest_movies(spark, export_rows(spark, data_dir), f"{root}/snapshot", f"{database}.movie", f"{root}/movie")
    return spark.read.parquet(f"{root}/snapshot")


def write_movie_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed export to one Parquet snapshot folder twice; the second write replaces the first."""
    path = f"{work_path(spark, 'snapshot')}/movies"
    for _ in range(2):
        parquet_snapshot(typed_export(spark, data_dir), path)
    return spark.read.parquet(path)


def partitioned_snapshot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the typed export partitioned by release year; rows per partition read back."""
    path = f"{work_path(spark, 'snapshot')}/movies_by_year"
    typed = typed_export(spark, data_dir).withColumn("release_year", F.year("release_date"))
    for _ in range(2):
        parquet_snapshot(typed, path, partition_by=["release_year"])
    back = spark.read.parquet(path)
    return back.groupBy(F.col("release_year").cast("int").alias("release_year")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def work_database(spark: SparkSession, root: str) -> str:
    """Create (if absent) the database of a work folder; returns its name."""
    name = "movies_" + root.rsplit("-", 1)[-1][:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{root}/db'")
    return name


def create_base_table(spark: SparkSession, root: str) -> str:
    """Create (if absent) the base movie table in a database under a work folder; returns its name."""
    table = f"{work_database(spark, root)}.movie"
    ensure_table(spark, table, MOVIE_SCHEMA, f"{root}/movie")
    return table


def load_base_table(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Append typed rows to the base table; returns the rows appended."""
    return table_append(mv.conform_schema(rows), table)
