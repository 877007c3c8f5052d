"""Text jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.decontaminate import benchmark_hits
from cinestat.llm.fingerprints import fingerprint_duplicates
from cinestat.llm.infilling import infill_documents, restored_text
from cinestat.llm.language_model import score_texts
from cinestat.llm.line_rules import quality_rules
from cinestat.llm.main_text import extract_main_text
from cinestat.llm.near_duplicates import near_duplicates
from cinestat.llm.periodic_runs import periodic_runs
from cinestat.llm.pieces import encode_documents, load_pieces
from cinestat.llm.quality_model import score_quality
from cinestat.llm.toxicity import grade_toxicity
from cinestat.llm.url_rules import judge_urls, rule_table
from cinestat.session import read_table

GOOD_QUALITY = 0.3


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one fold in seven."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scores.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85).drop("row_key", "leads")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and a digest of the items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count and id digest of every document, and whether decoding restores its text."""
    docs = encode_documents(read_table(spark, data_dir, "documents"), load_pieces(piece_model_path()), check=True)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        "restored",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, learnt from four folds in five."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = score_quality(read_table(spark, data_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    predicted = (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", predicted)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    return grade_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of the default rules for every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line measures of every document and whether the quality rules keep it."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic word runs of every document: their number, the one with the most repeats, and digests.

    The digests cover all runs, one line each, and the text without its repetitions.
    """
    repeats = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs come by start and period, so the first of several equal ones stays.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(repeats(x, best), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and part lengths of every document's fill-in-the-middle example, with digests of it and of the restored text."""
    examples = infill_documents(read_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def fingerprint_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return fingerprint_duplicates(read_table(spark, data_dir, "documents"))
