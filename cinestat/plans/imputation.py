"""The genre reports under other ways to treat missing measures than filling in their means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.measures import roi
from cinestat.operators.ranking import nearest_rank_quantiles
from cinestat.plans import movies as mv
from cinestat.plans.cleaning import base_table
from cinestat.schema import DEFAULT_SETTINGS, MEASURE_COLUMNS, CleaningSettings
from cinestat.session import cut_lineage


def measure_medians(movies: DataFrame) -> DataFrame:
    """One row with the exact lower median of each measure; NULL for a measure without values.

    All measures are ranked together in one distributed sort. Whole numbers and decimals keep
    their own fields in it, so that no large number is rounded.
    """
    whole = {c: dtype == "bigint" for c, dtype in movies.dtypes}
    entries = [
        F.struct(
            F.lit(c).alias("measure"),
            F.struct(
                (F.col(c) if whole[c] else F.lit(None).cast("bigint")).alias("whole"),
                (F.lit(None).cast("double") if whole[c] else F.col(c)).alias("decimal"),
            ).alias("value"),
        )
        for c in MEASURE_COLUMNS
    ]
    values = movies.select(F.inline(F.array(*entries))).where("coalesce(value.whole, value.decimal) IS NOT NULL")
    medians = nearest_rank_quantiles(values, ["measure"], "value", {"median": 0.5})
    return medians.agg(
        *[F.max(F.when(F.col("measure") == c, F.col("median.whole" if whole[c] else "median.decimal"))).alias(c) for c in MEASURE_COLUMNS]
    )


def imputation_variants(prepared: DataFrame) -> DataFrame:
    """Every prepared movie once for each strategy that keeps it, with column ``strategy``.

    - mean: missing measures stay NULL, for the cleaning step to fill with their means;
    - median: they take their column's median;
    - removal: movies that miss any measure are left out.
    """
    medians = measure_medians(prepared)
    filled = prepared.withColumn("_median", medians.select(F.struct(*medians.columns)).scalar())
    others = [c for c in prepared.columns if c not in MEASURE_COLUMNS]
    as_read = F.struct(*MEASURE_COLUMNS)
    by_median = F.struct(*[F.coalesce(c, F.col("_median").getField(c)).alias(c) for c in MEASURE_COLUMNS])
    complete = F.lit(True)
    for c in MEASURE_COLUMNS:
        complete &= F.col(c).isNotNull()
    variants = F.array(
        F.struct(F.lit("mean").alias("strategy"), as_read.alias("m")),
        F.struct(F.lit("median").alias("strategy"), by_median.alias("m")),
        F.when(complete, F.struct(F.lit("removal").alias("strategy"), as_read.alias("m"))),
    )
    rows = filled.select(*others, F.explode(F.array_compact(variants)).alias("v"))
    return rows.select("v.strategy", *others, "v.m.*")


def compare_imputation(base: DataFrame, settings: CleaningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per strategy of ``imputation_variants`` and genre: movie_count, average_rating, total_revenue, average_ROI.

    Means, medians and outlier bounds come from each strategy's own rows. The rows of
    strategy 'mean' are those of the published reports.
    """
    prepared = cut_lineage(mv.prepared_movies(base, settings))
    rows = mv.clean_prepared_groups(imputation_variants(prepared), "strategy", settings)
    return rows.groupBy("strategy", "genre").agg(
        F.count("id").alias("movie_count"),
        F.avg("vote_average").alias("average_rating"),
        F.sum("revenue").alias("total_revenue"),
        F.avg(F.when(roi().between(settings.roi_low, settings.roi_high), roi())).alias("average_ROI"),
    )


def imputation_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre reports under mean imputation, median imputation and removal of incomplete movies."""
    return compare_imputation(base_table(spark, data_dir))
