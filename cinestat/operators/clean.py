"""Cleaning operators: deduplication, filters, zero handling, imputation and outliers.

Every operator is a lazy ``DataFrame -> DataFrame`` function over named columns. Global
statistics are one-row aggregates that enter the row plan as a scalar subquery: Spark runs
the aggregate once (map-side partial aggregation, one tiny final task) and inlines its
result, so no statistics frame is joined to the rows and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.text import genre_tokens
from cinestat.schema import MEASURE_COLUMNS, SIGMA_COLUMNS


def _order_column(c: Column | str) -> Column:
    return F.col(c).desc_nulls_last() if isinstance(c, str) else c


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one row per key.

    With ``order_by`` the survivor is the first row in that order (names sort descending with
    NULLs last); without it any row survives. The ranking is a ``row_number() == 1`` window,
    which Spark plans with a partial per-partition group limit before the shuffle, so even a
    key holding a large share of all rows sends at most one row per map task.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    window = Window.partitionBy(*keys).orderBy(*[_order_column(c) for c in order_by])
    return df.withColumn("_survivor", F.row_number().over(window)).where("_survivor = 1").drop("_survivor")


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is NULL."""
    return df.dropna(how="any", subset=list(cols))


def derive_year(df: DataFrame, date_col: str = "release_date", into: str = "year") -> DataFrame:
    """Add the calendar year of a date column."""
    return df.withColumn(into, F.year(date_col))


def year_cutoff(df: DataFrame, last: int, col: str = "year") -> DataFrame:
    """Keep rows whose year is at most ``last``; there is no lower bound."""
    return df.where(F.col(col) <= F.lit(last))


def zero_to_null(df: DataFrame, cols: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Turn a value equal to 0 into NULL; negative values stay."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in cols})


def column_means(df: DataFrame, cols: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """One row: the mean of each column over its non-NULL values (NULL when there are none)."""
    return df.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


_INTEGRAL_TYPES = ("bigint", "int", "smallint", "tinyint")


def measure_stats(
    df: DataFrame,
    cols: Sequence[str] = MEASURE_COLUMNS,
    screened: Sequence[str] = SIGMA_COLUMNS,
    sigma: float = 3.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row of cleaning statistics from a single aggregate pass; with ``by``, one row per group.

    For each column ``c`` of ``cols``: ``present_c``, ``mean_c`` (over non-NULL values) and
    ``fill_c`` (the imputation value). For each screened column: ``imputed_mean_c``,
    ``imputed_stddev_c`` (sample), ``lower_c`` and ``upper_c``, the moments of the values
    after imputation. These follow from the pre-imputation count, mean and population
    variance plus the fill value, by the parallel-variance combination of the present values
    with ``n - present`` copies of the fill, so imputed values never need a second pass.

    The expressions are written as SQL text: the many nested terms then cost one parse each
    instead of one round trip per term while the plan is built.
    """
    types = dict(df.dtypes)
    aggs = ["count(1) AS n"]
    for c in cols:
        fill = (
            f"sum(cast(`{c}` AS decimal(38,0))) div nullif(count(`{c}`), 0)"
            if types[c] in _INTEGRAL_TYPES
            else f"avg(`{c}`)"
        )
        aggs += [f"count(`{c}`) AS present_{c}", f"avg(`{c}`) AS mean_{c}", f"{fill} AS fill_{c}"]
        if c in screened:
            aggs.append(f"var_pop(`{c}`) AS var_{c}")
    raw = df.groupBy(*by).agg(*[F.expr(a) for a in aggs])

    out = [*by, "n"] + [f"{kind}_{c}" for c in cols for kind in ("present", "mean", "fill")]
    for c in screened:
        m, f = f"cast(present_{c} AS double)", f"cast(fill_{c} AS double)"
        mean_after = f"(({m} * mean_{c} + (n - {m}) * {f}) / n)"
        m2 = (
            f"({m} * var_{c} + {m} * (mean_{c} - {mean_after}) * (mean_{c} - {mean_after})"
            f" + (n - {m}) * ({f} - {mean_after}) * ({f} - {mean_after}))"
        )
        mean_c = f"CASE WHEN present_{c} > 0 THEN {mean_after} END"
        stddev_c = f"CASE WHEN present_{c} > 0 AND n >= 2 THEN sqrt({m2} / (n - 1)) END"
        out += [
            f"{mean_c} AS imputed_mean_{c}",
            f"{stddev_c} AS imputed_stddev_{c}",
            f"({mean_c}) - {sigma!r} * ({stddev_c}) AS lower_{c}",
            f"({mean_c}) + {sigma!r} * ({stddev_c}) AS upper_{c}",
        ]
    return raw.selectExpr(*out)


def sigma_bounds(df: DataFrame, cols: Sequence[str] = SIGMA_COLUMNS, sigma: float = 3.0) -> DataFrame:
    """One row: mean, sample deviation and mean +- sigma deviations of each column.

    Columns ``imputed_mean_c``, ``imputed_stddev_c``, ``lower_c`` and ``upper_c``; over
    columns without NULLs these are the plain moments of the values.
    """
    stats = measure_stats(df, cols, screened=cols, sigma=sigma)
    return stats.select(
        *[F.col(f"{kind}_{c}") for c in cols for kind in ("imputed_mean", "imputed_stddev", "lower", "upper")]
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def stats_scalar(stats: DataFrame) -> Column:
    """The one-row statistics as a struct-valued scalar subquery for use in row expressions.

    Attach it once as a column and read its fields from that column: each direct use adds
    another subquery expression to the plan, which slows planning.
    """
    return stats.select(F.struct(*stats.columns).alias("stats")).scalar()


def impute_mean(df: DataFrame, cols: Sequence[str] = MEASURE_COLUMNS, stats: Column | None = None) -> DataFrame:
    """Fill NULLs with the column mean, truncated toward zero for integer columns.

    Column types do not change. A column whose mean is NULL (no values) keeps its NULLs.
    """
    if stats is None:
        with_stats = df.withColumn("_fill", stats_scalar(measure_stats(df, cols, screened=())))
        return impute_mean(with_stats, cols, F.col("_fill")).drop("_fill")
    types = {c: df.schema[c].dataType for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), stats.getField(f"fill_{c}").cast(types[c])) for c in cols})


def sigma_filter(
    df: DataFrame,
    cols: Sequence[str] = SIGMA_COLUMNS,
    sigma: float = 3.0,
    stats: Column | None = None,
) -> DataFrame:
    """Keep rows whose columns all lie within mean +- sigma sample deviations, inclusive.

    The bounds are computed once from the same rows. A NULL bound or a NULL value imposes
    no constraint.
    """
    if stats is None:
        with_stats = df.withColumn("_bounds", stats_scalar(measure_stats(df, cols, screened=cols, sigma=sigma)))
        return sigma_filter(with_stats, cols, sigma, F.col("_bounds")).drop("_bounds")
    keep = F.lit(True)
    for c in cols:
        lo, hi = stats.getField(f"lower_{c}"), stats.getField(f"upper_{c}")
        value = F.col(c).cast("double")
        keep = keep & (F.col(c).isNull() | lo.isNull() | ((value >= lo) & (value <= hi)))
    return df.where(keep)


def split_explode(
    df: DataFrame,
    col: str = "genres",
    into: str = "genre",
    position: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """One row per genre token of ``col`` (see ``genre_tokens``); NULL text gives no row.

    With ``position`` the 1-based token position is added; with ``distinct`` a token repeated
    within one row is emitted once.
    """
    tokens = genre_tokens(col)
    if distinct:
        tokens = F.array_distinct(tokens)
    others = [c for c in df.columns if c != col]
    if position:
        exploded = df.select(*others, F.posexplode(tokens).alias("_pos", into))
        return exploded.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*others, F.explode(tokens).alias(into))
