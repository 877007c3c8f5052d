"""Command line: run the catalogue pipelines with spark-submit.

    spark-submit --py-files cinestat.zip cinestat/__main__.py nightly \\
        --export 's3a://bucket/exports/2026/12/22/*.csv' \\
        --snapshot s3a://bucket/snapshots/movies --table movie.movie \\
        --table-location s3a://bucket/tables/movie --reports movie

``ingest`` loads an export into the base table, ``publish`` rebuilds the three genre
reports from it, and ``nightly`` runs both in order; with ``--audit`` it first compares the
export with the base table and fails, changing neither table nor reports, if they differ too much. Reports go to ``<reports>.<name>``
tables; ``--format`` and repeated ``--option key=value`` pass a writer format and its
options through (for example a warehouse connector). The session's
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from cinestat.plans import movies as mv
from cinestat.plans.audit import audited_refresh
from cinestat.sources.csv import csv_scan


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _targets(args: argparse.Namespace) -> tuple[dict[str, str], dict[str, str] | None]:
    targets = {name: f"{args.reports}.{name}" for name in mv.REPORT_NAMES}
    locations = {name: f"{args.report_location}/{name}" for name in mv.REPORT_NAMES} if args.report_location else None
    return targets, locations


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinestat", description="Movie catalogue pipelines on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "publish", "nightly"):
        p = sub.add_parser(name)
        p.add_argument("--table", required=True, help="base table name, e.g. movie.movie")
        p.add_argument("--table-location", help="storage path of the base table when it is created")
        p.add_argument("--buckets", type=int, help="bucket a newly created base table by id into this many buckets")
        if name in ("ingest", "nightly"):
            p.add_argument("--export", required=True, nargs="+", help="CSV export files or globs")
            p.add_argument("--snapshot", required=True, help="Parquet snapshot folder to replace")
        if name == "nightly":
            p.add_argument("--audit", action="store_true", help="refuse an export that differs too much from the base table")
        if name in ("publish", "nightly"):
            p.add_argument("--reports", required=True, help="namespace of the three report tables")
            p.add_argument("--report-location", help="folder holding the report tables")
            p.add_argument("--format", default="parquet", help="writer format of the report tables")
            p.add_argument("--option", action="append", default=[], help="writer option key=value")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cinestat-{args.command}").getOrCreate()
    if args.command == "ingest":
        result = mv.ingest_movies(
            spark, csv_scan(spark, args.export), args.snapshot, args.table, args.table_location, args.buckets
        )
        print(json.dumps({"rows_read": result.rows_read, "rows_appended": result.rows_appended}))
    elif args.command == "publish":
        targets, locations = _targets(args)
        base = spark.table(args.table)
        print(json.dumps(mv.publish_reports(base, targets, locations, fmt=args.format, options=_options(args.option))))
    else:
        targets, locations = _targets(args)
        refresh = audited_refresh if args.audit else mv.nightly_refresh
        written = refresh(
            spark,
            csv_scan(spark, args.export),
            args.snapshot,
            args.table,
            targets,
            args.table_location,
            locations,
            fmt=args.format,
            options=_options(args.option),
            buckets=args.buckets,
        )
        print(json.dumps([row.asDict() for row in written.collect()] if args.audit else written))
    return 0


if __name__ == "__main__":
    sys.exit(main())
