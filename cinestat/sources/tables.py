"""Snapshots and catalog tables: where typed movie rows are stored and published."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


REQUIRED_PROPERTY = "required_columns"


def parquet_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write rows as a Parquet snapshot folder that replaces the previous snapshot."""
    if partition_by:
        # Gathers a partition's rows in few tasks, so it gets few files; large ones are split.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _ddl_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    fmt: str = "parquet",
    buckets: int | None = None,
    bucket_column: str = "id",
) -> None:
    """Create the namespace and the table if absent; an existing table is never altered.

    With ``buckets`` the table is bucketed (and sorted) by ``bucket_column``: every append
    places rows by key, so jobs that group or rank by that key read it already
    partitioned and skip their shuffle.
    """
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{'`.`'.join(parts[:-1])}`")
    columns = ", ".join(
        f"`{f.name}` {_ddl_type(f.dataType)}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
    )
    where = f" LOCATION '{location}'" if location else ""
    # File-based tables do not keep NOT NULL, so required columns are also recorded as a
    # table property; conform_schema enforces them on every load.
    required = ",".join(f.name for f in schema.fields if not f.nullable)
    clustered = (
        f" CLUSTERED BY (`{bucket_column}`) SORTED BY (`{bucket_column}`) INTO {buckets} BUCKETS" if buckets else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quoted(name)} ({columns}) USING {fmt}{clustered}{where} "
        f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
    )


def _quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def required_columns(spark: SparkSession, name: str) -> set[str]:
    """Columns declared required when the table was created."""
    props = spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").collect()
    value = next((r["value"] for r in props if r["key"] == REQUIRED_PROPERTY), "")
    return {c for c in value.split(",") if c}


def table_schema(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a table: position, column_name, data_type, required."""
    fields = spark.table(_quoted(name)).schema.fields
    required = required_columns(spark, name)
    rows = [
        (i + 1, f.name, _ddl_type(f.dataType), (not f.nullable) or f.name in required) for i, f in enumerate(fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, required boolean"
    )


def table_append(df: DataFrame, name: str) -> int:
    """Append rows to a table by column name and return the number of rows written.

    The count is observed during the write itself, so the rows are computed only once.
    """
    spark = df.sparkSession
    target = spark.table(_quoted(name))
    ordered = df.select(*[F.col(c) for c in target.columns])
    observation = Observation("append")
    ordered.observe(observation, F.count(F.lit(1)).alias("rows")).write.insertInto(_quoted(name))
    return int(observation.get["rows"])


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds a table's files."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").where("col_name = 'Location'")
    return details.first()["data_type"]


def table_replace(df: DataFrame, name: str) -> str:
    """Replace a table's rows by those of ``df``, which may read the table itself; returns its former folder.

    The rows are written to a new folder, with the table's own format and buckets, and then
    the table is pointed at it in one step of the catalog. A run stopped at any moment
    leaves either all old rows or all new ones. The former folder stays, since running jobs
    may still read it; remove it once they have ended. Rows that another job appends
    meanwhile would be lost, so new files in the table raise an error and nothing changes.
    """
    spark = df.sparkSession
    before, run = set(spark.table(_quoted(name)).inputFiles()), uuid.uuid4().hex
    former, staged = table_location(spark, name), f"{name}_{run}"
    folder = f"{re.sub('-[0-9a-f]{32}$', '', former.rstrip('/'))}-{run}"
    spark.sql(f"CREATE TABLE {_quoted(staged)} LIKE {_quoted(name)} LOCATION '{folder}'")
    try:
        table_append(df, staged)
        spark.catalog.refreshTable(_quoted(name))
        if set(spark.table(_quoted(name)).inputFiles()) != before:
            raise RuntimeError(f"{name} changed while its rows were being replaced")
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(_quoted(name))
    finally:
        # The staged table is external: dropping it leaves its files in place.
        spark.sql(f"DROP TABLE {_quoted(staged)}")
    return former


def table_scan(spark: SparkSession, name: str, fmt: str | None = None, **options: str) -> DataFrame:
    """Read a whole table: a catalog table by name, or any source format with its options."""
    if fmt is None:
        return spark.table(_quoted(name))
    reader = spark.read.format(fmt).options(**options)
    return reader.load() if "path" in options or "table" in options else reader.load(name)


def table_overwrite(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet", **options: str) -> int:
    """Replace a result table with the rows of a DataFrame; returns the number of rows written.

    With a path the table stays external at that location on every overwrite.
    """
    observation = Observation("overwrite")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.options(**options).saveAsTable(_quoted(name))
    return int(observation.get["rows"])


def source_overwrite(df: DataFrame, fmt: str, **options: str) -> int:
    """Replace the rows of a destination outside the catalog; returns the number of rows written.

    The format's options name the destination, such as ``path`` for files or ``table`` for a
    warehouse connector.
    """
    observation = Observation("overwrite")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").format(fmt).options(**options).save()
    return int(observation.get["rows"])
