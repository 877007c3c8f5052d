"""Document quality rules with cross-document line frequency, in DataFrame functions only.

Basic rules reject texts that are very short or mostly repeat themselves. Then lines are
normalised and hashed, and each line's documents are counted per host: a line on more than
``line_limit`` pages of one host is page furniture and is removed from their texts. A
document that keeps too few of its words is rejected.

Copies of one document are not pages of a template. A page counts only if a tenth of its
words are its own, which means in lines that hardly another document of the host has, not
even with an edit; two texts that differ less are near copies. Lines are alike if they share
one of their ``SKETCH`` smallest window hashes. Pages with the same smallest hash among their
own lines are copies of each other and count once.

Tables of lines hold a few for each host. They are measured, and while they are small, they go
to where the texts are read, so that no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
REPEATED = 3
SKETCH = 4
#: Share of its words that tells a page from a near copy.
OWN_PERCENT = 10
#: A table of lines is sent to all tasks up to so many lines in all, and on one host.
SENT_LINES, SENT_LINES_OF_HOST = 1 << 18, 1 << 12


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, given the hash of each position's window.

    Sorting hashes with the position in their low bits brings equal windows together.
    """
    bits = F.ceil(F.log2(F.size(windows) + 1)).cast("int")
    packed = F.transform(windows, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))

    def twice(ordered: Column) -> Column:
        window = lambda i: F.call_function("shiftright", F.get(ordered, i), bits)
        return F.filter(ordered, lambda _, i: (window(i) == window(i - 1)) | (window(i) == window(i + 1)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(REPEATED)), F.lit(REPEATED)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, x: n + x)

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    bound = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return bound(
        F.sort_array(packed),
        lambda ordered: bound(F.sort_array(F.transform(twice(ordered), lambda x: x.bitwiseAND(mask))), covered),
    )


def _normal(line: Column) -> Column:
    """A line without case and repeated white space."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _windows(words: Column) -> Column:
    """Hash of each run of REPEATED words; empty for fewer words."""
    window = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(REPEATED)))
    at = F.sequence(F.lit(0), F.size(words) - REPEATED)
    return F.when(F.size(words) >= REPEATED, F.transform(at, window)).otherwise(F.array().cast("array<long>"))


def _host() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _with_listed(rows: DataFrame, marks: str, table: DataFrame, into: str, sent: int, sent_of_host: int) -> DataFrame:
    """Add those of a row's ``marks`` that ``table`` (host, mark) lists for its host.

    Rows have host and row, a key that only repeated rows share. Both ways give the same result.
    """
    sizes = table.groupBy("host").agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n").alias("all"), F.max("n").alias("most")).first()
    if (sizes["all"] or 0) <= sent and (sizes["most"] or 0) <= sent_of_host:
        lists = table.groupBy("host").agg(F.collect_list("mark").alias("listed"))
        found = F.coalesce(F.array_intersect(marks, "listed"), F.array().cast("array<long>"))
        return rows.join(F.broadcast(lists), "host", "left").withColumn(into, found).drop("listed")
    found = rows.select("row", "host", F.explode(marks).alias("mark")).join(table, ["host", "mark"])
    found = found.groupBy("row").agg(F.collect_set("mark").alias("found"))
    found = rows.join(found, "row", "left").withColumn(into, F.coalesce("found", F.array().cast("array<long>")))
    return found.drop("found")


def furniture_lines(docs: DataFrame, line_limit: int = 20, sent: int = SENT_LINES, sent_of_host: int = SENT_LINES_OF_HOST) -> DataFrame:
    """Lines (host, mark) on more than ``line_limit`` pages of a host; the mark is the hash of the normalised line."""
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)), _normal)
    split = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.split(x, " ").alias("words")))
    sketched = F.transform(
        split,
        lambda x: F.struct(
            x["line"].alias("line"),
            F.size(x["words"]).alias("words"),
            F.slice(F.sort_array(_windows(x["words"])), 1, SKETCH).alias("sketch"),
        ),
    )
    # Equal texts on a host are one document here.
    texts = docs.where("text is not null").select(F.xxhash64(_host(), "text").alias("row"), _host().alias("host"), sketched.alias("lines"))
    texts = cut_lineage(texts)
    each = texts.select("host", "row", F.explode("lines").alias("x")).select("host", "row", "x.line", "x.sketch")
    spread = each.groupBy("host", "line", "row").agg(F.first("sketch").alias("sketch"))
    spread = spread.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"), F.first("sketch").alias("sketch"))
    common = cut_lineage(spread.where(F.col("texts") > line_limit).select("host", "line", "sketch"))

    marks = common.select("host", F.explode(F.concat(F.array("line"), "sketch")).alias("mark")).distinct()
    texts = texts.withColumn("marks", F.flatten(F.transform("lines", lambda x: F.concat(F.array(x["line"]), x["sketch"]))))
    texts = _with_listed(texts, "marks", marks, "shared", sent, sent_of_host)
    texts = texts.where(F.size("shared") > 0).withColumn(
        "own", F.filter("lines", lambda x: ~F.array_contains("shared", x["line"]) & ~F.arrays_overlap(x["sketch"], F.col("shared")))
    )
    words = lambda lines: F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"])
    pages = texts.where(100 * words("own") >= OWN_PERCENT * words("lines")).select(
        "host",
        F.array_min(F.flatten(F.transform("own", lambda x: F.concat(F.array(x["line"]), x["sketch"])))).alias("page"),
        F.explode(F.array_intersect("shared", F.col("lines.line"))).alias("mark"),
    )
    counts = pages.distinct().groupBy("host", "mark").agg(F.count(F.lit(1)).alias("pages"))
    return cut_lineage(counts.where(F.col("pages") > line_limit).select("host", "mark"))


def _judged(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    line_limit: int = 20,
    min_left_percent: int = 30,
    sent: int = SENT_LINES,
    sent_of_host: int = SENT_LINES_OF_HOST,
) -> DataFrame:
    """Per row: the document itself (doc), its measures, its verdict and its text without page furniture (left)."""
    furniture = furniture_lines(docs, line_limit, sent, sent_of_host)
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(
        F.struct("*").alias("doc"),
        F.xxhash64(F.col("doc_id").cast("long"), "text", _host()).alias("row"),
        _host().alias("host"),
        F.transform(F.split("text", "\n"), lambda x: F.xxhash64(_normal(x))).alias("hashes"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
    )
    measured = lines.select(
        "doc",
        "row",
        "host",
        "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    measured = measured.withColumn("n_repeat_words", F.when(repeats, _repeated_words(F.col("windows"))).otherwise(0)).drop("windows")
    listed = _with_listed(measured, "hashes", furniture, "removed", sent, sent_of_host)
    # The lines left keep their order and white space.
    kept_lines = F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("removed", F.get("hashes", i)))
    untouched = F.size("removed") == 0
    cleaned = listed.withColumn("left", F.when(untouched, F.col("doc.text")).otherwise(F.array_join(kept_lines, "\n")))
    judged = cleaned.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
            "n_left_words": F.when(untouched, F.col("n_words")).otherwise(F.regexp_count("left", F.lit(WORD)).cast("long")),
        }
    )
    kept = ~F.col("base_failed") & (100 * F.col("n_left_words") >= min_left_percent * F.col("n_words"))
    return judged.withColumn("kept", kept)


def quality_rules(docs: DataFrame, **options: int) -> DataFrame:
    """Judge every document by its own measures and by how much of it is page furniture, and remove the furniture.

    ``docs`` has doc_id, text and source (the host; null counts as one host of its own);
    other columns are ignored. Output, one row per input row, repeated rows too: doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_left_words
    (words outside removed lines), kept and text (without the removed lines).

    Null and blank texts have no words, so they fail the minimum. Lines are compared
    without case and repeated white space; a line repeated in one document counts once for
    it but is removed everywhere. ``options`` are the limits of ``_judged``.
    """
    return _judged(docs.select("doc_id", "text", "source"), **options).select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_left_words", "kept"),
        F.col("left").alias("text"),
    )


def without_furniture(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, all columns kept, their texts without removed lines."""
    columns = F.struct(*[F.col("left" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
    # A filter would be moved below the measures and compute them over and over; a generator stays above.
    return _judged(docs, **options).select(F.inline(F.when(F.col("kept"), F.array(columns))))
