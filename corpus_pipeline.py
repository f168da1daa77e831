"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that the stage before it kept, stored as Parquet, and returns those it keeps, with the
columns of ``documents``. The last returns the pieces of the packed sequences. Rows are told apart by their place in the
stored files, so ``doc_id`` may be missing, or shared by several texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.encoding import tokenizer_file
from candlelab.llm.near_duplicates import near_duplicates
from candlelab.llm.packing import pack_documents
from candlelab.llm.personal_data import scan_personal_data
from candlelab.llm.phrases import match_benchmark
from candlelab.llm.quality import judge_quality
from candlelab.llm.staging import number_rows, stage


ROW = "stored_row"


def keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` returns the ``doc_id`` of.

    ``judge`` gets the rows with their number as ``doc_id``, and the id they came with as ``given_id``.
    """
    numbered = number_rows(docs, ROW)
    kept = judge(numbered.withColumnRenamed("doc_id", "given_id").withColumnRenamed(ROW, "doc_id"))
    return numbered.join(kept.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(*docs.columns)


def first_of_groups(rows: DataFrame) -> DataFrame:
    """The row with the smallest ``given_id`` of each group of near duplicates; rows without one come last."""
    groups = near_duplicates(rows, width=5, percent=80).join(rows.select("doc_id", "given_id"), "doc_id")
    first = F.min(F.struct(F.col("given_id").isNull().alias("unnamed"), "given_id", "doc_id"))
    return groups.groupBy("component_id").agg(first.alias("first")).select("first.doc_id")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or do not read like their language."""
    return keep(docs, lambda rows: judge_quality(rows, tokenizer_file("piece_bpe_32k.model")).where("kept"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return keep(docs, first_of_groups)


def benchmark_phrases(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return keep(docs, lambda rows: match_benchmark(rows, items).where("n_hit = 0"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = scan_personal_data(docs, masked=True, carried=others).withColumnRenamed("masked", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens in which every source keeps its share."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("benchmark phrases", benchmark_phrases),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
