"""Token counts of whole texts through a digest cache that outlives a run.

Every text is reduced to a digest of its normal form. Counts already stored for that digest and tokenizer version
are reused; each distinct missing text is encoded once, and its count is appended to the cache.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.encoding import read_tokenizer, token_counter, tokenizer_file
from candlelab.llm.staging import map_slices, number_rows, stage, stage_path

CACHE_SCHEMA = "digest binary, n_tokens long"


def _digest(text, keep_spacing: bool):
    """SHA-256 of the text, with ASCII white space made single spaces where the tokenizer drops it anyway."""
    normal = text if keep_spacing else F.regexp_replace(text, r"[ \t\n\r]+", " ")
    return F.unhex(F.sha2(normal, 256))


def count_tokens(docs: DataFrame, tokenizer: str, cache_dir: str, keep_spacing: bool = True) -> DataFrame:
    """Bytes and tokens of every text, as ``doc_id, n_bytes, n_tokens``, one row per row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` file. ``cache_dir`` is a folder in shared storage; counts are
    kept there under the digest of that file, so a changed vocabulary starts a cache of its own. A null text
    counts as empty, with no tokens. Repeated rows are all returned, and extra columns are ignored.
    """
    spark = docs.sparkSession
    content = read_tokenizer(tokenizer)
    path = f"{cache_dir.rstrip('/')}/{hashlib.sha256(content).hexdigest()[:16]}"
    texts = number_rows(docs, "text_row").select("text_row", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", _digest(F.col("text"), keep_spacing))
    sizes = stage(texts.select("text_row", "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    # An empty append creates the cache on first use.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(path)
    # One row stands for each missing digest, so that copies are not encoded again.
    missing = sizes.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("text_row").alias("text_row"))
    chosen = texts.select("text_row", "text").join(missing, "text_row")
    shipped = spark.sparkContext.broadcast(content)

    def step():
        count = token_counter(shipped.value)

        def counted(rows: pa.RecordBatch) -> dict:
            return {"digest": rows.column("digest"), "n_tokens": [count(t) for t in rows.column("text").to_pylist()]}

        return counted

    fresh = map_slices(chosen.select("digest", "text"), step, CACHE_SCHEMA)
    fresh.write.mode("append").parquet(path)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return sizes.join(counts, "digest", "left").select("doc_id", "n_bytes", "n_tokens")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens.

    Each run fills a cache of its own, so its cost is that of encoding every distinct text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json"), stage_path(docs, "token-cache"), keep_spacing=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
