"""Checks today's export against the base table before it may change the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinestat.operators.ranking import compare_distributions
from cinestat.plans import movies as mv
from cinestat.schema import MOVIE_SCHEMA
from cinestat.session import cut_lineage
from cinestat.sources.tables import ensure_table, parquet_snapshot, table_append, table_scan

AUDITED_COLUMNS = ("release_date", "genres", "runtime", "budget", "revenue", "vote_count", "vote_average")
#: Most by which a column's missing share may grow, and most distance between its old and new values.
MOST_MISSING, MOST_DISTANCE = 0.1, 0.1


class DeliveryRefused(RuntimeError):
    """An export failed its audit, which ``audit`` holds; neither base table nor reports have changed."""

    def __init__(self, audit: DataFrame) -> None:
        super().__init__("the export differs too much from the base table; nothing was loaded")
        self.audit = audit


def _known_value(name: str) -> Column:
    """A column's value in a form that sorts for every type; NULL if it is missing or 0."""
    kind, c = MOVIE_SCHEMA[name].dataType, F.col(name)
    whole = F.unix_date(c).cast("bigint") if isinstance(kind, T.DateType) else c if isinstance(kind, T.LongType) else F.lit(None)
    real = c if isinstance(kind, T.DoubleType) else F.lit(None)
    text = c if isinstance(kind, T.StringType) else F.lit(None)
    known = c.isNotNull() if isinstance(kind, (T.DateType, T.StringType)) else c != 0
    return F.when(known, F.struct(whole.cast("bigint").alias("whole"), real.cast("double").alias("real"), text.cast("string").alias("text")))


def audit_delivery(base: DataFrame, export: DataFrame) -> DataFrame:
    """Compare each analytic column of a typed export with the base table, one row per movie on both sides.

    A column passes unless it lacks values much more often than before or their distribution
    has moved. The export is accepted if all columns pass and it has at least 90% as many
    movies. Output: column_name, old_missing, new_missing, distance, passed, accepted.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _known_value(c).alias("value")) for c in AUDITED_COLUMNS]))
    old, new = [
        mv.dedupe_movies(rows, AUDITED_COLUMNS).select(entries.alias("entry")).select("entry.*", F.lit(1 - i).alias("old"), F.lit(i).alias("new"))
        for i, rows in enumerate((base, export))
    ]
    compared = compare_distributions(old.unionByName(new), ["column_name"], "value", ("old", "new"))
    names = base.sparkSession.createDataFrame([(c,) for c in AUDITED_COLUMNS], "column_name string")
    failed = (F.col("new_missing") - F.col("old_missing") > MOST_MISSING) | (F.col("distance") > MOST_DISTANCE)
    audit = cut_lineage(names.join(compared, "column_name", "left").withColumn("passed", ~F.coalesce(failed, F.lit(False))))
    enough = 10 * F.coalesce(F.col("new_rows"), F.lit(0)) >= 9 * F.coalesce(F.col("old_rows"), F.lit(0))
    accepted = audit.agg(F.bool_and(F.col("passed") & enough)).scalar()
    return audit.select("column_name", "old_missing", "new_missing", "distance", "passed", accepted.alias("accepted"))


def audited_refresh(
    spark: SparkSession,
    raw: DataFrame,
    snapshot_path: str,
    table: str,
    targets: Mapping[str, str],
    table_location: str | None = None,
    locations: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The nightly refresh for exports that pass ``audit_delivery``; returns the audit.

    A refused export raises ``DeliveryRefused`` and changes neither the base table nor the
    reports; its snapshot stays for inspection. The first load into an empty base table has
    nothing to be compared with and passes.
    """
    parquet_snapshot(mv.type_export(raw), snapshot_path)
    export = spark.read.parquet(snapshot_path)
    ensure_table(spark, table, MOVIE_SCHEMA, table_location, buckets=buckets)
    audit = cut_lineage(audit_delivery(table_scan(spark, table), export))
    if not audit.first()["accepted"]:
        raise DeliveryRefused(audit)
    table_append(export, table)
    mv.publish_reports(table_scan(spark, table), targets, locations, fmt=fmt, options=options)
    return audit
