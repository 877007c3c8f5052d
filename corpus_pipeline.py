"""A corpus pipeline: filter, deduplicate, decontaminate and encode documents.

Each stage takes the documents that the stage before it kept and returns those that it
keeps, with the columns of the input. The last stage returns piece ids for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.decontaminate import benchmark_hits
from cinestat.llm.jobs import piece_model_path
from cinestat.llm.line_rules import without_furniture
from cinestat.llm.near_duplicates import near_duplicates, row_key
from cinestat.llm.pieces import encode_documents, load_pieces
from cinestat.llm.toxicity import without_toxic
from cinestat.session import read_table, remove_folder, work_path


def _with_key(docs: DataFrame) -> DataFrame:
    """Each document as a struct beside its row key, so that no column name can clash."""
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key is not in ``rejected`` (row_key)."""
    return _with_key(docs).join(rejected.distinct(), "row_key", "left_anti").select("doc.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with the row key for an id, so that repeated and missing ids get verdicts of their own."""
    return docs.withColumn("doc_id", row_key())


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or hold little but page furniture; remove it from the others."""
    left = without_furniture(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learnt from all labelled documents, dropped ones too."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"), read_table(spark, data_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles; repeated rows go too."""
    single = _without(docs, near_duplicates(docs).where("not leads").select("row_key"))
    return _with_key(single).dropDuplicates(["row_key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    hits = benchmark_hits(_keyed(docs), read_table(spark, data_dir, "benchmark"))
    return _without(docs, hits.where("n_hit > 0").select(F.col("doc_id").alias("row_key")))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every remaining document."""
    return encode_documents(docs, load_pieces(piece_model_path()))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again, then removed."""
    docs, read = read_table(spark, data_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if read:
            remove_folder(spark, read)
        read = path
    return docs
