"""What the genre report said in the past, computed from the landed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.operators.summaries import genre_summary
from cinestat.plans import movies as mv
from cinestat.plans.landing import catalog_files, first_landings, typed_landed_records
from cinestat.schema import ANALYTIC_COLUMNS, SURVIVOR_ORDER_HEAD
from cinestat.session import work_path


def utc_month(time: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")), "month")


def survivors_by_month(records: DataFrame, last: Column) -> DataFrame:
    """Each month's survivor of every id among the records landed so far, from its first month to ``last``.

    ``records`` holds typed records with landed_at. A survivor stands until a better record
    lands, so an id is ranked once for each month in which it landed, and its rows are then
    repeated for the months in between inside the task that ranked it.
    """
    # The greatest struct is the survivor: fields compare in order, and NULL is the least value.
    best = F.max(F.struct(*SURVIVOR_ORDER_HEAD))
    landed = records.groupBy("id", utc_month("landed_at").alias("since")).agg(best.alias("best"))
    so_far = Window.partitionBy("id").orderBy("since")
    standing = landed.select(
        "id",
        "since",
        F.max("best").over(so_far).alias("best"),
        F.coalesce(F.add_months(F.lead("since").over(so_far), -1), last).alias("until"),
    )
    months = F.explode(F.sequence("since", "until", F.expr("interval 1 month")))
    return standing.select(months.alias("month"), "id", "best.*").select("month", *ANALYTIC_COLUMNS)


def monthly_genre_distribution(records: DataFrame, landings: DataFrame) -> DataFrame:
    """The genre distribution as of the end of each month, with that month's survivors, means and outlier bounds.

    ``landings`` has the landed_at of every loaded file, also of files without records. A
    month in which nothing landed repeats the one before it. Output: month, genre,
    movie_count, average_rating, total_revenue.
    """
    last = landings.agg(F.max(utc_month("landed_at"))).scalar()
    survivors = survivors_by_month(records, last)
    rows = mv.clean_prepared_groups(mv.prepared_movies(survivors, deduped=True, keep=("month",)), "month")
    return genre_summary(rows, ["month", "genre"])


def report_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the genre distribution report said at the end of each month of deliveries."""
    files = first_landings(catalog_files(spark, data_dir))
    path = work_path(spark, "history")
    # The statistics and the report both read the records, which are parsed once.
    analytic = typed_landed_records(spark, files, f"{path}/landed").select("landed_at", *ANALYTIC_COLUMNS)
    analytic.write.parquet(f"{path}/records")
    return monthly_genre_distribution(spark.read.parquet(f"{path}/records"), files.select("landed_at"))
