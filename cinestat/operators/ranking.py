"""Ranking, running totals and exact quantiles over grouped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.session import cut_lineage


def top_ranked(df: DataFrame, groups: Sequence[str], order: Column, k: int, into: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most k; ties share a rank, so more may pass.

    ``rank() <= k`` is planned with a partial per-partition group limit ahead of the
    shuffle, so each map task forwards at most its own top k (plus ties) per group.
    """
    window = Window.partitionBy(*groups).orderBy(order)
    return df.withColumn(into, F.rank().over(window)).where(F.col(into) <= k)


def running_total(df: DataFrame, groups: Sequence[str], order: str, value: str, into: str) -> DataFrame:
    """Add the running sum of ``value`` over ``order`` within each group, current row included."""
    window = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(into, F.sum(value).over(window))


def previous_in_group(df: DataFrame, groups: Sequence[str], order: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's columns (by ``order``) within each group; NULL for the first."""
    window = Window.partitionBy(*groups).orderBy(order)
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(window) for c in cols})


def nearest_rank_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at position ceil(p * n) of the sorted values.

    The sort is distributed: values are first counted per (group, value), so repeats
    collapse map-side; the distinct values are range-partitioned on (group, value), so a
    large group spreads over many tasks; each partition's per-group counts give offsets,
    and a running count inside each partition then yields every value's rank range. No
    task ever holds more than one range partition, whatever the size of a group.

    Output: one row per group of ``df`` with one column per entry of ``probabilities``;
    NULL values are ignored, and a group with no values gets NULL quantiles.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_count"))
    materialised = cut_lineage(
        counts.repartitionByRange(*groups, value).withColumn("_part", F.spark_partition_id())
    )
    ordered = materialised.where(F.col(value).isNotNull())
    blocks = ordered.groupBy(*groups, "_part").agg(F.sum("_count").alias("_block"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_block").over(before), F.lit(0)))
    sizes = blocks.groupBy(*groups).agg(F.sum("_block").alias("_n"))
    inside = Window.partitionBy(*groups, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        ordered.join(blocks.select(*groups, "_part", "_offset"), [*groups, "_part"])
        .withColumn("_last", F.col("_offset") + F.sum("_count").over(inside))
        .withColumn("_first", F.col("_last") - F.col("_count") + 1)
        .join(sizes, list(groups))
    )
    picks = []
    for name, p in probabilities.items():
        # Exact decimal product, so p * n never lands just above an integer.
        target = F.greatest(F.ceil(F.lit(str(p)).cast("decimal(20,10)") * F.col("_n")), F.lit(1))
        hit = (F.col("_first") <= target) & (target <= F.col("_last"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    every_group = materialised.select(*groups).distinct()
    return every_group.join(ranked.groupBy(*groups).agg(*picks), list(groups), "left")


def compare_distributions(df: DataFrame, groups: Sequence[str], value: str, sides: tuple[str, str]) -> DataFrame:
    """How far the values of two sets of rows lie apart, per group.

    Each row of ``df`` counts towards the sides whose columns hold 1 instead of 0. Output per
    group and side: ``<side>_rows`` and ``<side>_missing``, the share of its rows whose value
    is NULL (NULL for a side without rows); and ``distance``, the greatest difference, over
    all values x, between the sides' shares of non-NULL values up to x (the two-sample
    Kolmogorov-Smirnov statistic; NULL if a side has none).

    Distinct values are counted first and then sorted across tasks by range, so no task holds
    a whole group.
    """
    counts = df.groupBy(*groups, value).agg(*[F.sum(s).alias(s) for s in sides])
    dealt = cut_lineage(counts.repartitionByRange(*groups, value).withColumn("_part", F.spark_partition_id()))
    known = dealt.where(F.col(value).isNotNull())
    blocks = known.groupBy(*groups, "_part").agg(*[F.sum(s).alias(f"_block_{s}") for s in sides])
    by_part = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    blocks = blocks.select(
        *groups,
        "_part",
        *[F.coalesce(F.sum(f"_block_{s}").over(by_part), F.lit(0)).alias(f"_before_{s}") for s in sides],
        *[F.sum(f"_block_{s}").over(whole).alias(f"_all_{s}") for s in sides],
    )
    inside = Window.partitionBy(*groups, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = known.select(*groups, "_part", *[F.sum(s).over(inside).alias(s) for s in sides]).join(blocks, [*groups, "_part"])
    first, second = [F.try_divide(F.col(f"_before_{s}") + F.col(s), F.col(f"_all_{s}")) for s in sides]
    distances = upto.groupBy(*groups).agg(F.max(F.abs(first - second)).alias("distance"))
    missing = lambda s: F.coalesce(F.sum(F.when(F.col(value).isNull(), F.col(s))), F.lit(0))
    sizes = dealt.groupBy(*groups).agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.try_divide(missing(s), F.sum(s)).alias(f"{s}_missing") for s in sides],
    )
    return sizes.join(distances, list(groups), "left")
