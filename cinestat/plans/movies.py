"""The movie pipelines: type an export, clean the base table, publish the genre reports.

``ingest_movies`` turns a text export into typed rows, snapshots them and appends them to
the base table. ``clean_movie_genres`` turns the base table into cleaned movie-genre rows.
``publish_reports`` builds the three genre reports from one shared set of cleaned rows and
replaces the published tables. ``nightly_refresh`` runs ingest, then publish.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinestat.functions.coerce import coerce_bool, coerce_date, coerce_float, coerce_int, null_tokens
from cinestat.operators.clean import (
    dedupe_by_key,
    derive_year,
    drop_missing,
    impute_mean,
    measure_stats,
    sigma_filter,
    split_explode,
    stats_scalar,
    year_cutoff,
    zero_to_null,
)
from cinestat.operators.summaries import (
    distribution_from_partials,
    roi_from_partials,
    trend_from_partials,
    year_genre_partials,
)
from cinestat.schema import (
    ANALYTIC_COLUMNS,
    BOOLEAN_COLUMNS,
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    DEFAULT_SETTINGS,
    FLOAT_COLUMNS,
    INTEGER_COLUMNS,
    MEASURE_COLUMNS,
    MOVIE_COLUMNS,
    MOVIE_SCHEMA,
    NULLABLE_INTEGER_COLUMNS,
    SIGMA_COLUMNS,
    SURVIVOR_ORDER,
    SURVIVOR_ORDER_HEAD,
    CleaningSettings,
)
from cinestat.session import cut_lineage
from cinestat.sources.tables import (
    ensure_table,
    parquet_snapshot,
    source_overwrite,
    table_append,
    table_overwrite,
    table_replace,
    table_scan,
)

REPORT_NAMES = ("genre_distribution", "time_trend_analysis", "average_roi_by_genre")


# ---------------------------------------------------------------------------------------------
# Typing an export


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise a ValueError naming every absent column."""
    absent = [c for c in names if c not in df.columns]
    if absent:
        raise ValueError(f"input lacks columns: {', '.join(absent)}")


def type_export(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the 23 text fields of an export by header name into the base schema.

    Missing-value markers become NULL in every column; numbers, flags and dates are read
    leniently (see ``cinestat.functions.coerce``); extra columns are dropped, except those
    named in ``keep``, which lead the output unchanged; an absent column is an error. One
    output row per input row.
    """
    require_columns(raw, MOVIE_COLUMNS)
    typed = []
    for c in MOVIE_COLUMNS:
        if c in INTEGER_COLUMNS:
            expr = coerce_int(c, default=0)
        elif c in NULLABLE_INTEGER_COLUMNS:
            expr = coerce_int(c, default=None)
        elif c in FLOAT_COLUMNS:
            expr = coerce_float(c, default=0.0)
        elif c in BOOLEAN_COLUMNS:
            expr = coerce_bool(c, default=True)
        elif c in DATE_COLUMNS:
            expr = coerce_date(c)
        else:
            expr = null_tokens(c)
        typed.append(expr.alias(c))
    return conform_schema(raw.select(*keep, *typed), MOVIE_SCHEMA, keep)


def conform_schema(df: DataFrame, schema: T.StructType = MOVIE_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """Fit rows to a schema by column name: cast each field, drop extras, enforce required fields.

    Columns named in ``keep`` lead the output unchanged. An absent column raises a
    ValueError; a NULL in a required field fails the job when the row is computed.
    """
    require_columns(df, schema.fieldNames())
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.try_cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*keep, *cols)


# ---------------------------------------------------------------------------------------------
# Cleaning the base table


def dedupe_movies(base: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id with the survivor's columns: most votes, then newest, then the rest.

    With ``columns`` only the id and these are returned. Rows are then ranked up to the last
    of them in the survivor order, since rows that tie there agree on all of them; columns
    further down, such as long texts, are neither read nor shuffled.
    """
    if columns is None:
        return dedupe_by_key(base, ["id"], SURVIVOR_ORDER)
    order = SURVIVOR_ORDER[: max(SURVIVOR_ORDER.index(c) for c in columns) + 1]
    return dedupe_by_key(base.select("id", *order), ["id"], order).select("id", *columns)


def dated_movies(
    base: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS, deduped: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicated movies with a date and genres, released by the last year, with their year.

    Only the eight analytic columns are read: they are exactly the key plus the head of the
    survivor order, so ranking on that head picks the same values as the full order. With
    ``deduped`` the input already holds one survivor per id, and columns in ``keep`` stay.
    """
    narrow = base.select(*keep, *ANALYTIC_COLUMNS)
    movies = narrow if deduped else dedupe_by_key(narrow, ["id"], SURVIVOR_ORDER_HEAD)
    movies = drop_missing(movies, ["release_date", "genres"])
    movies = year_cutoff(derive_year(movies), settings.last_year)
    return movies.select(*keep, "id", "release_date", "year", "genres", *MEASURE_COLUMNS)


def prepared_movies(
    base: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS, deduped: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """``dated_movies`` with zeros in the five measures read as missing."""
    return zero_to_null(dated_movies(base, settings, deduped, keep), MEASURE_COLUMNS)


@dataclass(frozen=True)
class CleanedMovies:
    """Cleaned movies (one row per id, genres unsplit) and the statistics that cleaned them."""

    movies: DataFrame
    stats: DataFrame

    def genre_rows(self) -> DataFrame:
        """One row per genre token: the cleaned movie-genre rows."""
        return split_explode(self.movies, "genres", "genre").select(*CLEAN_COLUMNS)


def clean_movies(
    base: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS, deduped: bool = False, flags: bool = False
) -> CleanedMovies:
    """Impute and outlier-filter the prepared movies with statistics computed once.

    With ``flags`` the movies carry ``imputed_<measure>`` columns telling which values were
    filled in rather than read.
    """
    prepared = prepared_movies(base, settings, deduped)
    if flags:
        prepared = prepared.withColumns({f"imputed_{c}": F.col(c).isNull() for c in MEASURE_COLUMNS})
    stats = measure_stats(prepared, MEASURE_COLUMNS, SIGMA_COLUMNS, settings.sigma)
    # The statistics enter the rows once, as one struct column, so the plan carries a single
    # scalar subquery however many expressions read it.
    with_stats = prepared.withColumn("_stats", stats_scalar(stats))
    imputed = impute_mean(with_stats, MEASURE_COLUMNS, F.col("_stats"))
    screened = sigma_filter(imputed, SIGMA_COLUMNS, settings.sigma, F.col("_stats")).drop("_stats")
    return CleanedMovies(screened, stats)


def clean_prepared_groups(prepared: DataFrame, by: str, settings: CleaningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned movie-genre rows of several catalogues at once, each with statistics of its own.

    ``prepared`` holds rows of ``prepared_movies`` and names their catalogue in column ``by``,
    such as a month or a variant. The statistics have one row per catalogue and are
    broadcast, so there must be few of them, however many movies each holds.
    """
    stats = measure_stats(prepared, MEASURE_COLUMNS, SIGMA_COLUMNS, settings.sigma, by=[by])
    with_stats = prepared.join(F.broadcast(stats.select(by, F.struct(*stats.columns).alias("_stats"))), by)
    imputed = impute_mean(with_stats, MEASURE_COLUMNS, F.col("_stats"))
    screened = sigma_filter(imputed, SIGMA_COLUMNS, settings.sigma, F.col("_stats"))
    return split_explode(screened, "genres", "genre").select(by, *CLEAN_COLUMNS)


def clean_movies_from_survivors(
    survivors: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS
) -> CleanedMovies:
    """``clean_movies`` over rows already reduced to one survivor per id."""
    return clean_movies(survivors, settings, deduped=True)


def clean_movie_genres(base: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The base table as cleaned movie-genre rows."""
    return clean_movies(base, settings).genre_rows()


def compact_base_table(spark: SparkSession, table: str) -> str:
    """Keep only each movie's survivor in the base table, which grows by a full copy with every load.

    Later loads are appended as before. Since the survivor order is total, compacting early
    or late leaves the same rows, and no report changes. Returns the table's former folder
    (see ``table_replace``).
    """
    return table_replace(dedupe_movies(table_scan(spark, table)), table)


# ---------------------------------------------------------------------------------------------
# Publishing


def genre_reports(rows: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The three genre reports from one aggregate pass over the cleaned rows.

    The per-(year, genre) partial sums are materialised once, in the checkpoint folder, and
    each report is rolled up from them, so the catalogue is cleaned and scanned once.
    """
    partials = cut_lineage(year_genre_partials(rows, settings.roi_low, settings.roi_high))
    return {
        "genre_distribution": distribution_from_partials(partials),
        "time_trend_analysis": trend_from_partials(partials, settings.trend_first_year, settings.trend_last_year),
        "average_roi_by_genre": roi_from_partials(partials),
    }


def publish_reports(
    base: DataFrame,
    targets: Mapping[str, str],
    locations: Mapping[str, str] | None = None,
    settings: CleaningSettings = DEFAULT_SETTINGS,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Replace each published report table and return the rows written per report.

    ``targets`` maps each of ``REPORT_NAMES`` to a table name; ``locations`` optionally
    maps it to a storage path, which keeps the table external across overwrites. ``fmt``
    and ``options`` go to the writer unchanged (for example a warehouse connector and its
    options). Any failure propagates; the three overwrites are separate writes.
    """
    reports = genre_reports(clean_movie_genres(base, settings), settings)
    locations = locations or {}
    return {
        name: table_overwrite(reports[name], targets[name], path=locations.get(name), fmt=fmt, **dict(options or {}))
        for name in REPORT_NAMES
    }


def export_reports(
    base: DataFrame,
    fmt: str,
    destinations: Mapping[str, Mapping[str, str]],
    settings: CleaningSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Replace each report at a destination outside the catalog; rows written per report.

    ``destinations`` maps each of ``REPORT_NAMES`` to the writer options that name its
    destination, such as a warehouse connector's table and temporary bucket.
    """
    reports = genre_reports(clean_movie_genres(base, settings), settings)
    return {name: source_overwrite(reports[name], fmt, **destinations[name]) for name in REPORT_NAMES}


# ---------------------------------------------------------------------------------------------
# Ingest


@dataclass(frozen=True)
class IngestResult:
    rows_read: int
    rows_appended: int


def ingest_movies(
    spark: SparkSession,
    raw: DataFrame,
    snapshot_path: str,
    table: str,
    table_location: str | None = None,
    buckets: int | None = None,
) -> IngestResult:
    """Type an export, replace its Parquet snapshot and append it to the base table.

    The export is typed once into the snapshot; the append then reads the snapshot, so the
    text is parsed a single time. The base table is created if absent and never altered;
    with ``buckets`` a new table is bucketed by id, so cleaning reads it without a shuffle.
    """
    observation = Observation("ingest")
    typed = type_export(raw).observe(observation, F.count(F.lit(1)).alias("rows"))
    parquet_snapshot(typed, snapshot_path)
    rows_read = int(observation.get["rows"])
    ensure_table(spark, table, MOVIE_SCHEMA, table_location, buckets=buckets)
    appended = table_append(spark.read.parquet(snapshot_path), table)
    return IngestResult(rows_read, appended)


def nightly_refresh(
    spark: SparkSession,
    raw: DataFrame,
    snapshot_path: str,
    table: str,
    targets: Mapping[str, str],
    table_location: str | None = None,
    locations: Mapping[str, str] | None = None,
    settings: CleaningSettings = DEFAULT_SETTINGS,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> dict[str, int]:
    """Ingest the export into the base table, then publish the reports from the grown table.

    Publishing starts only after the append has completed; any failure propagates, so a
    failed run reports no success.
    """
    ingest_movies(spark, raw, snapshot_path, table, table_location, buckets)
    base = spark.table(".".join(f"`{p}`" for p in table.split(".")))
    return publish_reports(base, targets, locations, settings, fmt, options)
