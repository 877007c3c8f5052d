"""Reading catalogue exports written as CSV text."""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options for the export dialect: a header line, quotes escaped by doubling, quoted
# fields that may span lines, values kept exactly as written.
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def _first_line(spark: SparkSession, file: str) -> str:
    """First line of a text file, compressed or not; nothing beyond it is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = codec.createInputStream(stream) if codec else stream
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return lines.readLine() or ""
    finally:
        lines.close()


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """Paths of the files by header line, with characters of path patterns escaped; empty files are left out."""
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda file: _first_line(spark, file), files), strict=True):
            if header:
                groups.setdefault(header, []).append(re.sub(r"([\\\[\]{}*?])", r"\\\1", file))
    return groups


def _text_schema(header: str, separator: str) -> T.StructType:
    """One text column for each name of a header line; unnamed and repeated ones get their position."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header.removeprefix("\ufeff")], delimiter=separator))):
        names.append(f"{name}{i}" if name in names else name or f"_c{i}")
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def csv_scan(spark: SparkSession, path: str | list[str], mode: str = "PERMISSIVE", **options: str) -> DataFrame:
    """Read headered CSV export files as text columns named by the header.

    Every column is a string; callers select by name, never by position. Files may order
    their columns differently or lack some: files with one header line are read together,
    and the groups are united by name. Only the first line of a file is read to find its
    header. CRLF and lone CR inside values become LF.

    ``mode="FAILFAST"`` rejects malformed records instead of padding or truncating them. A
    multi-line CSV file cannot be split, so each file is read by one task: land exports as
    many files for parallelism.
    """
    reader = spark.read.options(**{**EXPORT_CSV_OPTIONS, "mode": mode, **options})
    separator = options.get("sep", options.get("delimiter", ","))
    groups = _files_by_header(spark, path)
    parts = [reader.schema(_text_schema(header, separator)).csv(files) for header, files in groups.items()]
    if not parts:
        return spark.createDataFrame([], T.StructType())
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return df.select(*[F.regexp_replace(F.col(f"`{c}`"), "\r\n?", "\n").alias(c) for c in df.columns])
