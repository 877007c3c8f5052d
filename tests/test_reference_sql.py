"""Each job against its DuckDB reference SQL, on the regular and the odd-rows tables."""

from __future__ import annotations

import pytest

from cinestat.plans import cleaning, imputation, incremental, ingest, landing, reports
from cinestat.plans import reference_sql as R
from tests.compare import assert_frame_matches_sql

CASES = {
    "dedupe_movies_by_id": (cleaning.dedupe_movies_by_id, R.DEDUPE_MOVIES_BY_ID_SQL),
    "drop_missing_date_genre": (cleaning.drop_missing_date_genre, R.DROP_MISSING_DATE_GENRE_SQL),
    "release_year_cutoff": (cleaning.release_year_cutoff, R.RELEASE_YEAR_CUTOFF_SQL),
    "zero_measures_to_null": (cleaning.zero_measures_to_null, R.ZERO_MEASURES_TO_NULL_SQL),
    "measure_means": (cleaning.measure_means, R.MEASURE_MEANS_SQL),
    "impute_measure_means": (cleaning.impute_measure_means, R.IMPUTE_MEASURE_MEANS_SQL),
    "sigma_bounds": (cleaning.sigma_bounds, R.SIGMA_BOUNDS_SQL),
    "sigma_outlier_filter": (cleaning.sigma_outlier_filter, R.SIGMA_OUTLIER_FILTER_SQL),
    "explode_genre_tokens": (cleaning.explode_genre_tokens, R.EXPLODE_GENRE_TOKENS_SQL),
    "clean_movie_genres": (cleaning.clean_movie_genres, R.CLEAN_MOVIE_GENRES_SQL),
    "movie_roi": (cleaning.movie_roi, R.MOVIE_ROI_SQL),
    "genre_distribution": (reports.genre_distribution, R.GENRE_DISTRIBUTION_SQL),
    "time_trend_analysis": (reports.time_trend_analysis, R.TIME_TREND_ANALYSIS_SQL),
    "average_roi_by_genre": (reports.average_roi_by_genre, R.AVERAGE_ROI_BY_GENRE_SQL),
    "runtime_profile_by_genre": (reports.runtime_profile_by_genre, R.RUNTIME_PROFILE_BY_GENRE_SQL),
    "vote_weighted_rating_by_genre": (reports.vote_weighted_rating_by_genre, R.VOTE_WEIGHTED_RATING_BY_GENRE_SQL),
    "genre_measure_percentiles": (reports.genre_measure_percentiles, R.GENRE_MEASURE_PERCENTILES_SQL),
    "report_consistency_check": (reports.report_consistency_check, R.REPORT_CONSISTENCY_CHECK_SQL),
    "genre_share_by_decade": (reports.genre_share_by_decade, R.GENRE_SHARE_BY_DECADE_SQL),
    "genre_cooccurrence": (reports.genre_cooccurrence, R.GENRE_COOCCURRENCE_SQL),
    "top_genres_per_year": (reports.top_genres_per_year, R.TOP_GENRES_PER_YEAR_SQL),
    "year_over_year_genre_growth": (reports.year_over_year_genre_growth, R.YEAR_OVER_YEAR_GENRE_GROWTH_SQL),
    "cumulative_genre_counts": (reports.cumulative_genre_counts, R.CUMULATIVE_GENRE_COUNTS_SQL),
    "top_popular_movies_per_genre": (reports.top_popular_movies_per_genre, R.TOP_POPULAR_MOVIES_PER_GENRE_SQL),
    "budget_band_roi": (reports.budget_band_roi, R.BUDGET_BAND_ROI_SQL),
    "roi_by_year_genre": (reports.roi_by_year_genre, R.ROI_BY_YEAR_GENRE_SQL),
    "status_breakdown_by_year": (reports.status_breakdown_by_year, R.STATUS_BREAKDOWN_BY_YEAR_SQL),
    "release_month_calendar": (reports.release_month_calendar, R.RELEASE_MONTH_CALENDAR_SQL),
    "adult_share_by_genre": (reports.adult_share_by_genre, R.ADULT_SHARE_BY_GENRE_SQL),
    "company_distribution": (reports.company_distribution, R.COMPANY_DISTRIBUTION_SQL),
    "country_distribution": (reports.country_distribution, R.COUNTRY_DISTRIBUTION_SQL),
    "spoken_language_distribution": (reports.spoken_language_distribution, R.SPOKEN_LANGUAGE_DISTRIBUTION_SQL),
    "original_language_share": (reports.original_language_share, R.ORIGINAL_LANGUAGE_SHARE_SQL),
    "imdb_id_conflicts": (reports.imdb_id_conflicts, R.IMDB_ID_CONFLICTS_SQL),
    "imputed_share_by_genre": (reports.imputed_share_by_genre, R.IMPUTED_SHARE_BY_GENRE_SQL),
    "genre_token_variants": (reports.genre_token_variants, R.GENRE_TOKEN_VARIANTS_SQL),
    "budget_revenue_relationship": (reports.budget_revenue_relationship, R.BUDGET_REVENUE_RELATIONSHIP_SQL),
    "imputation_strategy_comparison": (imputation.imputation_strategy_comparison, R.IMPUTATION_STRATEGY_COMPARISON_SQL),
    "landing_duplicates": (landing.landing_duplicates, R.LANDING_DUPLICATES_SQL),
    "header_drift_report": (landing.header_drift_report, R.HEADER_DRIFT_REPORT_SQL),
    "partitioned_snapshot_by_year": (ingest.partitioned_snapshot_by_year, R.PARTITIONED_SNAPSHOT_BY_YEAR_SQL),
    "ingest_movie_export": (ingest.ingest_movie_export, R.INGEST_MOVIE_EXPORT_SQL),
    "write_movie_snapshot": (ingest.write_movie_snapshot, R.WRITE_MOVIE_SNAPSHOT_SQL),
    "upsert_latest_movies": (incremental.upsert_latest_movies, R.UPSERT_LATEST_MOVIES_SQL),
    "quarantine_bad_records": (ingest.quarantine_bad_records, R.QUARANTINE_BAD_RECORDS_SQL),
    "column_quality_profile": (ingest.column_quality_profile, R.COLUMN_QUALITY_PROFILE_SQL),
    "missing_marker_profile": (ingest.missing_marker_profile, R.MISSING_MARKER_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_frame_matches_sql(job(spark, data_dir), data_dir, sql)
