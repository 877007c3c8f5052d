"""Reference SQL for DuckDB: an independent statement of what each job returns.

Each constant is one query over the catalogue tables registered as views under their own
names (``movie_loads``, ``movie_rows``, ``catalog_files``). The tests run them on DuckDB
and compare with the Spark jobs. They spell out the rules directly (window ranking, two-pass
statistics, explicit nearest-rank positions), not the way the Spark jobs compute them.
"""

from __future__ import annotations

_SURVIVOR_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "vote_count", "release_date", "genres", "vote_average", "revenue", "budget", "runtime",
        "title", "status", "adult", "backdrop_path", "homepage", "imdb_id", "original_language",
        "original_title", "overview", "popularity", "poster_path", "tagline",
        "production_companies", "production_countries", "spoken_languages",
    )
)

_GENRE_SPLIT = r"string_split_regex(lower(trim(genres, ' ')), ',[ \t\n\x0B\f\r]*')"

# One row per id: the survivor of the full order.
SURVIVORS_CTE = f"""
survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SURVIVOR_ORDER}) AS rn FROM movie_loads
  ) WHERE rn = 1
)"""

# The cleaning chain, each step a CTE.
CLEAN_CTES = SURVIVORS_CTE + f""",
dated AS (
  SELECT id, release_date, CAST(year(release_date) AS INTEGER) AS year, genres,
         runtime, budget, revenue, vote_count, vote_average
  FROM survivors
  WHERE release_date IS NOT NULL AND genres IS NOT NULL AND year(release_date) <= 2023
),
prepared AS (
  SELECT id, release_date, year, genres,
         nullif(runtime, 0) AS runtime, nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue,
         nullif(vote_count, 0) AS vote_count, nullif(vote_average, 0) AS vote_average
  FROM dated
),
imputed AS (
  SELECT id, release_date, year, genres,
         coalesce(runtime, (SELECT CAST(trunc(avg(runtime)) AS BIGINT) FROM prepared)) AS runtime,
         coalesce(budget, (SELECT CAST(trunc(avg(budget)) AS BIGINT) FROM prepared)) AS budget,
         coalesce(revenue, (SELECT CAST(trunc(avg(revenue)) AS BIGINT) FROM prepared)) AS revenue,
         coalesce(vote_count, (SELECT CAST(trunc(avg(vote_count)) AS BIGINT) FROM prepared)) AS vote_count,
         coalesce(vote_average, (SELECT avg(vote_average) FROM prepared)) AS vote_average
  FROM prepared
),
bounds AS (
  SELECT avg(budget) - 3 * stddev_samp(budget) AS lo_budget, avg(budget) + 3 * stddev_samp(budget) AS hi_budget,
         avg(revenue) - 3 * stddev_samp(revenue) AS lo_revenue, avg(revenue) + 3 * stddev_samp(revenue) AS hi_revenue,
         avg(vote_count) - 3 * stddev_samp(vote_count) AS lo_vote_count,
         avg(vote_count) + 3 * stddev_samp(vote_count) AS hi_vote_count
  FROM imputed
),
screened AS (
  SELECT i.* FROM imputed i, bounds b
  WHERE (i.budget IS NULL OR b.lo_budget IS NULL OR i.budget BETWEEN b.lo_budget AND b.hi_budget)
    AND (i.revenue IS NULL OR b.lo_revenue IS NULL OR i.revenue BETWEEN b.lo_revenue AND b.hi_revenue)
    AND (i.vote_count IS NULL OR b.lo_vote_count IS NULL OR i.vote_count BETWEEN b.lo_vote_count AND b.hi_vote_count)
),
clean AS (
  SELECT id, release_date, year, unnest({_GENRE_SPLIT}) AS genre,
         runtime, budget, revenue, vote_count, vote_average
  FROM screened
),
roi_rows AS (
  SELECT * FROM (
    SELECT *, CAST(revenue - budget AS DOUBLE) / nullif(budget, 0) AS roi FROM clean
  ) WHERE roi BETWEEN -2 AND 20
),
trend AS (
  SELECT year, genre, count(id) AS movie_count, avg(vote_average) AS average_rating,
         CAST(sum(revenue) AS BIGINT) AS total_revenue
  FROM clean WHERE year BETWEEN 2000 AND 2023 GROUP BY year, genre
)"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_CTES}\n{body}"


DEDUPE_MOVIES_BY_ID_SQL = f"WITH {SURVIVORS_CTE}\nSELECT * FROM survivors"

DROP_MISSING_DATE_GENRE_SQL = (
    f"WITH {SURVIVORS_CTE}\nSELECT * FROM survivors WHERE release_date IS NOT NULL AND genres IS NOT NULL"
)

RELEASE_YEAR_CUTOFF_SQL = _with("SELECT * FROM dated")

ZERO_MEASURES_TO_NULL_SQL = _with("SELECT * FROM prepared")

MEASURE_MEANS_SQL = _with(
    """SELECT avg(runtime) AS mean_runtime, avg(budget) AS mean_budget, avg(revenue) AS mean_revenue,
       avg(vote_count) AS mean_vote_count, avg(vote_average) AS mean_vote_average FROM prepared"""
)

IMPUTE_MEASURE_MEANS_SQL = _with("SELECT * FROM imputed")

SIGMA_BOUNDS_SQL = _with(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       avg({c}) - 3 * stddev_samp({c}) AS lower, avg({c}) + 3 * stddev_samp({c}) AS upper,
       (SELECT count(*) FROM imputed, bounds WHERE {c} < lo_{c} OR {c} > hi_{c}) AS rows_outside
FROM imputed"""
        for c in ("budget", "revenue", "vote_count")
    )
)

SIGMA_OUTLIER_FILTER_SQL = _with("SELECT * FROM screened")

EXPLODE_GENRE_TOKENS_SQL = f"""
SELECT id, CAST(unnest(generate_series(1, len(tokens))) AS INTEGER) AS position, unnest(tokens) AS genre
FROM (SELECT id, {_GENRE_SPLIT} AS tokens FROM movie_loads WHERE genres IS NOT NULL)"""

CLEAN_MOVIE_GENRES_SQL = _with("SELECT * FROM clean")

MOVIE_ROI_SQL = _with("SELECT id, genre, budget, revenue, roi FROM roi_rows")

GENRE_DISTRIBUTION_SQL = _with(
    """SELECT genre, count(id) AS movie_count, avg(vote_average) AS average_rating,
       CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM clean GROUP BY genre"""
)

TIME_TREND_ANALYSIS_SQL = _with("SELECT * FROM trend")

AVERAGE_ROI_BY_GENRE_SQL = _with('SELECT genre, avg(roi) AS "average_ROI" FROM roi_rows GROUP BY genre')

RUNTIME_PROFILE_BY_GENRE_SQL = _with(
    """SELECT genre, min(runtime) AS min_runtime, max(runtime) AS max_runtime, avg(runtime) AS mean_runtime
FROM clean GROUP BY genre"""
)

VOTE_WEIGHTED_RATING_BY_GENRE_SQL = _with(
    """SELECT genre, CAST(sum(vote_count) AS BIGINT) AS total_votes,
       sum(vote_average * vote_count) / nullif(sum(vote_count), 0) AS weighted_rating,
       avg(vote_average) AS average_rating
FROM clean GROUP BY genre"""
)

GENRE_MEASURE_PERCENTILES_SQL = _with(
    """, stacked AS (
  SELECT genre, 'budget' AS measure, budget AS value FROM clean
  UNION ALL SELECT genre, 'revenue' AS measure, revenue AS value FROM clean
), ranked AS (
  SELECT genre, measure, value,
         row_number() OVER (PARTITION BY genre, measure ORDER BY value) AS pos,
         count(*) OVER (PARTITION BY genre, measure) AS n
  FROM stacked WHERE value IS NOT NULL
)
SELECT g.genre,
  max(CASE WHEN measure = 'budget' AND pos = greatest(CAST(ceil(0.5 * n) AS BIGINT), 1) THEN value END) AS median_budget,
  max(CASE WHEN measure = 'budget' AND pos = greatest(CAST(ceil(0.9 * n) AS BIGINT), 1) THEN value END) AS p90_budget,
  max(CASE WHEN measure = 'revenue' AND pos = greatest(CAST(ceil(0.5 * n) AS BIGINT), 1) THEN value END) AS median_revenue,
  max(CASE WHEN measure = 'revenue' AND pos = greatest(CAST(ceil(0.9 * n) AS BIGINT), 1) THEN value END) AS p90_revenue
FROM (SELECT DISTINCT genre FROM clean) g LEFT JOIN ranked r ON g.genre = r.genre
GROUP BY g.genre"""
)

REPORT_CONSISTENCY_CHECK_SQL = _with(
    """SELECT genre, count(*) AS distribution_count, count(*) AS all_years_count,
       CAST(count(*) FILTER (WHERE year BETWEEN 2000 AND 2023) AS BIGINT) AS window_count
FROM clean GROUP BY genre"""
)

GENRE_SHARE_BY_DECADE_SQL = _with(
    """SELECT decade, genre, rows, rows / sum(rows) OVER (PARTITION BY decade) AS share FROM (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, genre, count(*) AS rows FROM clean GROUP BY ALL)"""
)

GENRE_COOCCURRENCE_SQL = _with(
    """, tokens AS (SELECT DISTINCT id, genre FROM clean)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM tokens a JOIN tokens b ON a.id = b.id AND a.genre < b.genre
GROUP BY ALL"""
)

TOP_GENRES_PER_YEAR_SQL = _with(
    """SELECT * FROM (
  SELECT year, genre, movie_count, CAST(rank() OVER (PARTITION BY year ORDER BY movie_count DESC) AS INTEGER) AS rank
  FROM trend) WHERE rank <= 3"""
)

YEAR_OVER_YEAR_GENRE_GROWTH_SQL = _with(
    """SELECT year, genre, movie_count, prev_year, prev_count, movie_count - prev_count AS change,
       CAST(movie_count - prev_count AS DOUBLE) / prev_count AS growth
FROM (
  SELECT year, genre, movie_count,
         lag(year) OVER (PARTITION BY genre ORDER BY year) AS prev_year,
         lag(movie_count) OVER (PARTITION BY genre ORDER BY year) AS prev_count
  FROM trend)"""
)

CUMULATIVE_GENRE_COUNTS_SQL = _with(
    """SELECT year, genre, movie_count,
       CAST(sum(movie_count) OVER (PARTITION BY genre ORDER BY year) AS BIGINT) AS cumulative_count
FROM (SELECT year, genre, count(*) AS movie_count FROM clean GROUP BY ALL)"""
)

TOP_POPULAR_MOVIES_PER_GENRE_SQL = _with(
    """SELECT * FROM (
  SELECT t.genre, t.id, s.title, s.popularity,
         CAST(rank() OVER (PARTITION BY t.genre ORDER BY s.popularity DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT id, genre FROM clean) t JOIN survivors s USING (id)
) WHERE rank <= 10"""
)

BUDGET_BAND_ROI_SQL = _with(
    """SELECT CASE WHEN budget < 1 THEN 'negative' WHEN budget < 1000000 THEN 'under_1m'
            WHEN budget < 10000000 THEN '1m_10m' WHEN budget < 50000000 THEN '10m_50m'
            WHEN budget < 100000000 THEN '50m_100m' ELSE 'over_100m' END AS band,
       count(*) AS rows, count(DISTINCT id) AS movies, avg(roi) AS "average_ROI"
FROM roi_rows GROUP BY ALL"""
)

ROI_BY_YEAR_GENRE_SQL = _with(
    """SELECT year, genre, count(*) AS rows, avg(roi) AS "average_ROI"
FROM roi_rows WHERE year BETWEEN 2000 AND 2023 GROUP BY ALL"""
)

STATUS_BREAKDOWN_BY_YEAR_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    "SELECT CAST(year(release_date) AS INTEGER) AS release_year, status, count(*) AS movies FROM survivors GROUP BY ALL"
)

RELEASE_MONTH_CALENDAR_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    """SELECT CAST(year(release_date) AS INTEGER) AS release_year, CAST(month(release_date) AS INTEGER) AS release_month,
       count(*) AS movies, count(*) FILTER (WHERE revenue > 0) AS with_revenue
FROM survivors WHERE release_date IS NOT NULL GROUP BY ALL"""
)

ADULT_SHARE_BY_GENRE_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    f"""SELECT genre, count(*) AS movies, count(*) FILTER (WHERE adult) AS adult_movies FROM (
  SELECT DISTINCT id, adult, unnest({_GENRE_SPLIT}) AS genre FROM survivors WHERE genres IS NOT NULL)
GROUP BY genre"""
)


def _names(col: str) -> str:
    return (
        f"list_distinct(list_filter(list_transform(string_split({col}, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))"
    )


COMPANY_DISTRIBUTION_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    f"""SELECT company, count(*) AS movies, CAST(coalesce(sum(revenue) FILTER (WHERE revenue > 0), 0) AS BIGINT) AS total_revenue
FROM (SELECT id, revenue, unnest({_names('production_companies')}) AS company FROM survivors) GROUP BY company"""
)

COUNTRY_DISTRIBUTION_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    f"""SELECT country, count(*) AS movies, count(*) FILTER (WHERE revenue > 0) AS movies_with_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE revenue > 0), 0) AS BIGINT) AS total_revenue
FROM (SELECT id, revenue, unnest({_names('production_countries')}) AS country FROM survivors) GROUP BY country"""
)

SPOKEN_LANGUAGE_DISTRIBUTION_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    f"""SELECT language, count(*) AS movies, avg(vote_average) FILTER (WHERE vote_count > 0) AS average_rating
FROM (SELECT id, vote_count, vote_average, unnest({_names('spoken_languages')}) AS language FROM survivors)
GROUP BY language"""
)

ORIGINAL_LANGUAGE_SHARE_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    """SELECT original_language, count(*) AS movies, count(*) / (SELECT count(*) FROM survivors) AS share
FROM survivors GROUP BY original_language"""
)

IMDB_ID_CONFLICTS_SQL = """
SELECT imdb_id, list_sort(list(id)) AS ids, count(*) AS movies
FROM (SELECT DISTINCT imdb_id, id FROM movie_loads WHERE imdb_id IS NOT NULL)
GROUP BY imdb_id HAVING count(*) >= 2"""

IMPUTED_SHARE_BY_GENRE_SQL = _with(
    """SELECT genre, count(*) AS rows,
       avg(CASE WHEN p.budget IS NULL THEN 1.0 ELSE 0.0 END) AS imputed_budget_share,
       avg(CASE WHEN p.revenue IS NULL THEN 1.0 ELSE 0.0 END) AS imputed_revenue_share,
       avg(CASE WHEN p.vote_average IS NULL THEN 1.0 ELSE 0.0 END) AS imputed_rating_share
FROM clean c JOIN prepared p USING (id)
GROUP BY genre"""
)

GENRE_TOKEN_VARIANTS_SQL = f"""
SELECT variant_key, list_sort(list(genre)) AS spellings, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT regexp_replace(lower(genre), '[\\s\\x0B\u00a0\u2000-\u200a\u202f\u205f\u3000\u1680\u2028\u2029]+', '', 'g') AS variant_key,
         genre, count(*) AS n
  FROM (SELECT unnest({_GENRE_SPLIT}) AS genre FROM movie_loads WHERE genres IS NOT NULL)
  GROUP BY ALL)
GROUP BY variant_key HAVING count(*) > 1"""

BUDGET_REVENUE_RELATIONSHIP_SQL = _with(
    """SELECT genre, count(*) AS rows,
       CASE WHEN min(c.budget) < max(c.budget) AND min(c.revenue) < max(c.revenue) THEN corr(c.revenue, c.budget) END AS correlation,
       count(*) FILTER (known) AS known_rows,
       CASE WHEN min(c.budget) FILTER (known) < max(c.budget) FILTER (known)
             AND min(c.revenue) FILTER (known) < max(c.revenue) FILTER (known)
            THEN corr(c.revenue, c.budget) FILTER (known) END AS known_correlation,
       CASE WHEN min(c.budget) FILTER (known) < max(c.budget) FILTER (known)
            THEN regr_slope(c.revenue, c.budget) FILTER (known) END AS known_slope
FROM clean c JOIN (SELECT id, budget IS NOT NULL AND revenue IS NOT NULL AS known FROM prepared) USING (id)
GROUP BY genre"""
)


def _strategy(name: str, imputed: str) -> str:
    """The genre reports with the imputation step of the cleaning CTEs replaced."""
    before, rest = CLEAN_CTES.split("imputed AS (", 1)
    after = rest.split("\n),\nbounds AS (", 1)[1]
    return f"""SELECT '{name}' AS strategy, * FROM (
WITH {before}imputed AS ({imputed}),
bounds AS ({after}
SELECT c.genre, count(id) AS movie_count, avg(vote_average) AS average_rating, CAST(sum(revenue) AS BIGINT) AS total_revenue,
       (SELECT avg(roi) FROM roi_rows r WHERE r.genre = c.genre) AS "average_ROI"
FROM clean c GROUP BY c.genre)"""


_MEASURES = ("runtime", "budget", "revenue", "vote_count", "vote_average")

IMPUTATION_STRATEGY_COMPARISON_SQL = "\nUNION ALL\n".join(
    [
        _strategy("mean", CLEAN_CTES.split("imputed AS (", 1)[1].split("\n),\nbounds AS (", 1)[0]),
        _strategy(
            "median",
            "SELECT id, release_date, year, genres, "
            + ", ".join(f"coalesce({c}, (SELECT quantile_disc({c}, 0.5) FROM prepared)) AS {c}" for c in _MEASURES)
            + " FROM prepared",
        ),
        _strategy("removal", "SELECT * FROM prepared WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _MEASURES)),
    ]
)

LANDING_DUPLICATES_SQL = """
SELECT file_name, count(DISTINCT landed_at) AS landings, count(*) AS recorded_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(DISTINCT body) AS bodies
FROM catalog_files GROUP BY file_name"""

_STANDARD = "[" + ", ".join(f"'{c}'" for c in (
    "id", "title", "vote_average", "vote_count", "status", "release_date", "revenue", "runtime", "adult",
    "backdrop_path", "budget", "homepage", "imdb_id", "original_language", "original_title", "overview",
    "popularity", "poster_path", "tagline", "genres", "production_companies", "production_countries",
    "spoken_languages",
)) + "]"

HEADER_DRIFT_REPORT_SQL = f"""
WITH firsts AS (
  SELECT file_name, body FROM (
    SELECT file_name, body, row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS rn FROM catalog_files
  ) WHERE rn = 1
), headers AS (
  SELECT file_name, starts_with(body, chr(65279)) AS has_bom,
         string_split(rtrim(split_part(ltrim(body, chr(65279)), chr(10), 1), chr(13)), ',') AS header
  FROM firsts
)
SELECT file_name, has_bom,
       list_sort(list_filter({_STANDARD}, lambda c: NOT list_contains(header, c))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda c: NOT list_contains({_STANDARD}, c)))) AS extra_columns,
       list_filter(header, lambda c: list_contains({_STANDARD}, c))
         <> list_filter({_STANDARD}, lambda c: list_contains(header, c)) AS reordered
FROM headers"""

ENSURE_MOVIE_TABLE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{name}', '{dtype}', {'true' if name == 'id' else 'false'})"
    for i, (name, dtype) in enumerate([
        ("id", "bigint"), ("title", "string"), ("vote_average", "double"), ("vote_count", "bigint"),
        ("status", "string"), ("release_date", "date"), ("revenue", "bigint"), ("runtime", "bigint"),
        ("adult", "boolean"), ("backdrop_path", "string"), ("budget", "bigint"), ("homepage", "string"),
        ("imdb_id", "string"), ("original_language", "string"), ("original_title", "string"),
        ("overview", "string"), ("popularity", "double"), ("poster_path", "string"), ("tagline", "string"),
        ("genres", "string"), ("production_companies", "string"), ("production_countries", "string"),
        ("spoken_languages", "string"),
    ])
) + ") AS t(position, column_name, data_type, required)"

INGEST_ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM movie_rows) AS rows_read, (SELECT count(*) FROM movie_rows) AS rows_appended,
       (SELECT count(*) FROM movie_loads) + (SELECT count(*) FROM movie_rows) AS base_rows"""

_MARKERS = ", ".join(
    f"'{m}'" for m in ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                       "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
)

PARTITIONED_SNAPSHOT_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS release_year, count(*) AS rows FROM (
  SELECT CASE WHEN release_date IS NOT NULL AND release_date NOT IN ({_MARKERS})
               AND regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               AND TRY_CAST(release_date AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
              THEN TRY_CAST(release_date AS DATE) END AS d
  FROM movie_rows)
GROUP BY ALL"""

STREAM_LATE_FILE_QUARANTINE_SQL = """
WITH firsts AS (
  SELECT file_name, min(landed_at) AS landed_at FROM catalog_files GROUP BY file_name
), days AS (
  SELECT file_name, landed_at, strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d')::DATE AS export_day
  FROM firsts
)
SELECT a.file_name, a.export_day, a.landed_at,
       CASE WHEN max(b.export_day) IS NOT NULL AND a.export_day < max(b.export_day) - INTERVAL 3 DAY
            THEN 'late' ELSE 'accepted' END AS status
FROM days a LEFT JOIN days b ON b.landed_at < a.landed_at
GROUP BY a.file_name, a.export_day, a.landed_at"""


# The export typing rules over movie_rows, as one CTE named typed_export.
_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_PLAIN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_MARKERS}))"


def _int(c: str, default: str) -> str:
    return f"""coalesce(CASE WHEN {_missing(c)} THEN NULL
        WHEN regexp_full_match({c}, '{_PLAIN}')
          THEN coalesce(TRY_CAST(regexp_extract({c}, '^ *([+-]?[0-9]*)', 1) AS BIGINT),
                        CASE WHEN regexp_full_match({c}, '^ *[+-]?\\..*') THEN 0 END)
        WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT)
        END, {default})"""


def _float(c: str) -> str:
    return f"""coalesce(CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '{_NUMBER}')
        THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0.0)"""


def _date(c: str) -> str:
    return f"""CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               AND TRY_CAST({c} AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
              THEN TRY_CAST({c} AS DATE) END"""


def _text(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN NULL ELSE {c} END"


_TYPED_COLUMNS = {
    "id": _int("id", "0"), "title": _text("title"), "vote_average": _float("vote_average"),
    "vote_count": _int("vote_count", "0"), "status": _text("status"), "release_date": _date("release_date"),
    "revenue": _int("revenue", "0"), "runtime": _int("runtime", "0"),
    "adult": f"NOT coalesce(NOT {_missing('adult')} AND lower(adult) = 'false', false)",
    "backdrop_path": _text("backdrop_path"), "budget": _int("budget", "NULL"), "homepage": _text("homepage"),
    "imdb_id": _text("imdb_id"), "original_language": _text("original_language"),
    "original_title": _text("original_title"), "overview": _text("overview"),
    "popularity": _float("popularity"), "poster_path": _text("poster_path"), "tagline": _text("tagline"),
    "genres": _text("genres"), "production_companies": _text("production_companies"),
    "production_countries": _text("production_countries"), "spoken_languages": _text("spoken_languages"),
}

TYPED_EXPORT_CTE = "typed_export AS (SELECT " + ",\n  ".join(
    f"{expr} AS {name}" for name, expr in _TYPED_COLUMNS.items()
) + " FROM movie_rows)"

INGEST_MOVIE_EXPORT_SQL = f"WITH {TYPED_EXPORT_CTE}\nSELECT * FROM typed_export"

WRITE_MOVIE_SNAPSHOT_SQL = INGEST_MOVIE_EXPORT_SQL

APPEND_MOVIE_LOAD_SQL = (
    f"WITH {TYPED_EXPORT_CTE}\nSELECT * FROM movie_loads UNION ALL SELECT * FROM typed_export"
)

_TODAY_CTE = f""",
today AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SURVIVOR_ORDER}) AS rn FROM typed_export
  ) WHERE rn = 1
)"""

UPSERT_LATEST_MOVIES_SQL = (
    f"WITH {TYPED_EXPORT_CTE}{_TODAY_CTE},{SURVIVORS_CTE}\n"
    "SELECT * FROM survivors WHERE id NOT IN (SELECT id FROM today) UNION ALL SELECT * FROM today"
)


def _clean_over(source: str) -> str:
    """The cleaning CTEs with the base table replaced by another relation."""
    return CLEAN_CTES.replace("FROM movie_loads", f"FROM {source}")


NIGHTLY_REFRESH_SQL = (
    f"WITH {TYPED_EXPORT_CTE}, grown AS (SELECT * FROM movie_loads UNION ALL SELECT * FROM typed_export),"
    f"{_clean_over('grown')}\n"
    """SELECT genre, count(id) AS movie_count, avg(vote_average) AS average_rating,
       CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM clean GROUP BY genre"""
)

RESTART_NIGHTLY_REFRESH_SQL = (
    f"WITH {TYPED_EXPORT_CTE}, grown AS (SELECT * FROM movie_loads UNION ALL SELECT * FROM typed_export"
    f" UNION ALL SELECT * FROM typed_export),{_clean_over('grown')}\nSELECT * FROM trend"
)


COMPACT_BASE_TABLE_SQL = (
    f"WITH {TYPED_EXPORT_CTE}, grown AS (SELECT * FROM movie_loads UNION ALL SELECT * FROM typed_export),"
    f"{SURVIVORS_CTE.replace('FROM movie_loads', 'FROM grown')}\nSELECT * FROM survivors"
)

# Line ends inside text fields become LF when an export is read from CSV files.
INGEST_CSV_EXPORT_SQL = (
    f"WITH {TYPED_EXPORT_CTE}\nSELECT * REPLACE ("
    + ", ".join(
        f"replace(replace({c}, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS {c}"
        for c in ("title", "original_title", "overview", "tagline", "genres")
    )
    + ") FROM typed_export"
)

PUBLISH_REPORTS_TO_WAREHOUSE_SQL = _with(
    """SELECT 'genre_distribution' AS report, CAST(NULL AS INTEGER) AS year, genre, count(id) AS movie_count,
       avg(vote_average) AS average_rating, CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(NULL AS DOUBLE) AS "average_ROI"
FROM clean GROUP BY genre
UNION ALL SELECT 'time_trend_analysis', year, genre, movie_count, average_rating, total_revenue, NULL FROM trend
UNION ALL SELECT 'average_roi_by_genre', NULL, genre, NULL, NULL, NULL, avg(roi) FROM roi_rows GROUP BY genre"""
)

_INT_COLUMNS = ("id", "vote_count", "revenue", "runtime", "budget")
_FLOAT_COLUMNS = ("vote_average", "popularity")


def _bad(c: str) -> str:
    """Present but unreadable for the column's type; false for text columns."""
    if c in _INT_COLUMNS:
        return f"(NOT {_missing(c)} AND {_int(c, 'NULL')} IS NULL)"
    if c in _FLOAT_COLUMNS:
        return f"(NOT {_missing(c)} AND NOT regexp_full_match({c}, '{_NUMBER}'))"
    if c == "release_date":
        return f"(NOT {_missing(c)} AND {_date(c)} IS NULL)"
    if c == "adult":
        return f"(NOT {_missing(c)} AND lower({c}) NOT IN ('true', 'false'))"
    return "false"


def _zero(c: str) -> str:
    if c in _INT_COLUMNS:
        return f"coalesce({_int(c, 'NULL')} = 0, false)"
    if c in _FLOAT_COLUMNS:
        return f"coalesce(CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END = 0, false)"
    return "false"


QUARANTINE_BAD_RECORDS_SQL = "SELECT id, column_name, raw_value, count(*) AS row_count FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM movie_rows WHERE {_bad(c)}"
    for c in _TYPED_COLUMNS
    if _bad(c) != "false"
) + "\n) GROUP BY ALL"

COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {_missing(c)}) AS missing_rows,
       count(*) FILTER (WHERE {_bad(c)}) AS unreadable_rows, count(*) FILTER (WHERE {_zero(c)}) AS zero_rows
FROM movie_rows"""
    for c in _TYPED_COLUMNS
)

MISSING_MARKER_PROFILE_SQL = "SELECT column_name, marker, count(*) AS row_count FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS marker FROM movie_rows WHERE {_missing(c)}" for c in _TYPED_COLUMNS
) + "\n) GROUP BY ALL"
