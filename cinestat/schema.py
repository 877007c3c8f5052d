"""The movie catalogue's data model: the typed base schema, its column groups and settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 23 fields of the base table, in table order, with their Spark types.
MOVIE_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("vote_average", T.DoubleType()),
    ("vote_count", T.LongType()),
    ("status", T.StringType()),
    ("release_date", T.DateType()),
    ("revenue", T.LongType()),
    ("runtime", T.LongType()),
    ("adult", T.BooleanType()),
    ("backdrop_path", T.StringType()),
    ("budget", T.LongType()),
    ("homepage", T.StringType()),
    ("imdb_id", T.StringType()),
    ("original_language", T.StringType()),
    ("original_title", T.StringType()),
    ("overview", T.StringType()),
    ("popularity", T.DoubleType()),
    ("poster_path", T.StringType()),
    ("tagline", T.StringType()),
    ("genres", T.StringType()),
    ("production_companies", T.StringType()),
    ("production_countries", T.StringType()),
    ("spoken_languages", T.StringType()),
]

MOVIE_COLUMNS: list[str] = [name for name, _ in MOVIE_FIELDS]

# Only the key is required; every other field may be NULL.
REQUIRED_COLUMNS: tuple[str, ...] = ("id",)

MOVIE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, name not in REQUIRED_COLUMNS) for name, dtype in MOVIE_FIELDS]
)

# The export file carries every field as text.
EXPORT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in MOVIE_COLUMNS])

# How raw export text is typed.
INTEGER_COLUMNS = ("id", "vote_count", "revenue", "runtime")  # bad or missing -> 0
NULLABLE_INTEGER_COLUMNS = ("budget",)  # bad or missing -> NULL
FLOAT_COLUMNS = ("vote_average", "popularity")  # bad or missing -> 0.0
BOOLEAN_COLUMNS = ("adult",)  # anything but 'false' -> true
DATE_COLUMNS = ("release_date",)  # not a real yyyy-MM-dd date in range -> NULL
TEXT_COLUMNS = tuple(
    c
    for c in MOVIE_COLUMNS
    if c not in INTEGER_COLUMNS + NULLABLE_INTEGER_COLUMNS + FLOAT_COLUMNS + BOOLEAN_COLUMNS + DATE_COLUMNS
)
NUMERIC_COLUMNS = INTEGER_COLUMNS + NULLABLE_INTEGER_COLUMNS + FLOAT_COLUMNS

# The five measures where 0 means "unknown" and that cleaning imputes.
MEASURE_COLUMNS = ("runtime", "budget", "revenue", "vote_count", "vote_average")

# The measures screened for outliers.
SIGMA_COLUMNS = ("budget", "revenue", "vote_count")

# The survivor order among rows of one id: these first, each descending with NULLs last,
# then every remaining column in table order.
SURVIVOR_ORDER_HEAD = ("vote_count", "release_date", "genres", "vote_average", "revenue", "budget", "runtime")
SURVIVOR_ORDER = SURVIVOR_ORDER_HEAD + tuple(
    c for c in MOVIE_COLUMNS if c != "id" and c not in SURVIVOR_ORDER_HEAD
)

# The columns the genre analysis reads: the key plus the survivor order head.
ANALYTIC_COLUMNS = ("id", "release_date", "genres", "runtime", "budget", "revenue", "vote_count", "vote_average")

# Cleaned movie-genre rows.
CLEAN_COLUMNS = ("id", "release_date", "year", "genre", "runtime", "budget", "revenue", "vote_count", "vote_average")

# Text values the export uses for a missing field, compared exactly and case-sensitively.
# These are the default missing-value markers of the pandas CSV reader; the empty string is
# also missing.
MISSING_MARKERS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Release dates outside this window are not representable in the export's tooling and read
# as missing.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"


@dataclass(frozen=True)
class CleaningSettings:
    """Thresholds of the cleaning and reporting steps."""

    last_year: int = 2023
    sigma: float = 3.0
    roi_low: float = -2.0
    roi_high: float = 20.0
    trend_first_year: int = 2000
    trend_last_year: int = 2023


DEFAULT_SETTINGS = CleaningSettings()
