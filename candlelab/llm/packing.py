"""Packing documents into full training sequences with a controlled mixture of sources.

Each source is a queue of its documents' tokens, served by deficit round robin: a turn delivers one quantum, and the
next turn goes to the source furthest behind its target share. A quantum's turn follows from its place in its queue
alone (place divided by target share), so turns are sorted by that number across all partitions, and no deficit is
lost at a window's or a partition's end. Running token totals over the turns then give every quantum its place in
the sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlelab.llm.encoding import byte_level_encoder, read_tokenizer, tokenizer_file
from candlelab.llm.staging import map_slices, stage

END_ID = 0
# Running totals are taken per stretch and then over the totals of all stretches. There are at least so many, and more
# where a stretch would hold more tokens than this.
STRETCHES = 4096
STRETCH_TOKENS = 50_000_000


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``row, doc_id, source, n, ids``: each text's token ids as packed 32-bit numbers, with ``END_ID`` last."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    shipped = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def step():
        encode = byte_level_encoder(shipped.value)

        def encoded(batch: pa.RecordBatch) -> dict:
            ids = [np.append(encode(t or ""), END_ID).astype("<u4").tobytes() for t in batch.column("text").to_pylist()]
            return {c: batch.column(c) for c in ("row", "doc_id", "source")} | {"n": [len(i) // 4 for i in ids], "ids": ids}

        return encoded

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, step, f"row long, doc_id {id_type}, source string, n long, ids binary")


def with_running_total(df: DataFrame, queue: list[str], stretch: str, order: list[str], size: str, name: str) -> DataFrame:
    """Add the sum of ``size`` over all earlier rows of the same ``queue``, ordered by ``stretch`` and then ``order``.

    No task sorts a whole queue: stretches are summed apart, and one row per stretch carries the sums on.
    """
    totals = df.groupBy(*queue, stretch).agg(F.sum(size).alias("total"))
    earlier = Window.partitionBy(*queue).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*queue, stretch, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy(*queue, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return summed.join(totals, [*queue, stretch]).withColumn(name, F.col("carried") + F.col("inside")).drop("carried", "inside")


def lay_out(texts: DataFrame, length: int, quantum: int, targets: dict[str, float] | None = None) -> DataFrame:
    """``row, start, length, sequence_id, offset``: where each piece of each text lies.

    ``texts`` has ``row, source, n``. ``targets`` gives sources their token shares; others, and all without it, get the
    share they have in ``texts``. A source that runs out leaves its turns to the rest, and one with a target of 0 comes last.
    """
    rates = texts.groupBy("source").agg(F.sum("n").cast("double").alias("tokens"))
    whole = rates.agg(F.sum("tokens")).first()[0] or 1.0
    stretches = max(STRETCHES, int(whole // STRETCH_TOKENS))
    placed = texts.withColumn("stretch", F.pmod(F.xxhash64("row"), F.lit(stretches // 16)))
    placed = with_running_total(placed, ["source"], "stretch", ["row"], "n", "place")
    share = F.col("tokens") / whole
    for source, target in (targets or {}).items():
        share = F.when(F.col("source") == source, F.lit(float(target))).otherwise(share)
    rates = rates.select("source", "tokens", share.alias("share"))
    last = rates.where("share > 0").agg(F.max(F.col("tokens") / F.col("share"))).first()[0] or 1.0

    turns = placed.join(rates, "source").select("row", "source", "n", "place", "share", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(quantum).cast("long"))).alias("start"))
    place = F.col("place") + F.col("start")
    turn = F.when(F.col("share") > 0, place / F.col("share") / last).otherwise(1 + place / F.col("tokens"))
    turns = turns.select("row", "source", "start", F.least(F.lit(quantum), F.col("n") - F.col("start")).alias("size"), turn.alias("turn"))
    turns = turns.withColumn("stretch", F.floor(F.col("turn") * stretches)).withColumn("all", F.lit(0))
    turns = with_running_total(turns, ["all"], "stretch", ["turn", "source", "row"], "size", "at")

    first, final = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("size") - 1) / length)
    cut = turns.withColumn("sequence_id", F.explode(F.sequence(first, final)))
    low = F.greatest("at", F.col("sequence_id") * length)
    high = F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * length)
    return cut.select("row", (F.col("start") + low - F.col("at")).alias("start"), (high - low).alias("length"), "sequence_id", (low - F.col("sequence_id") * length).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, quantum: int = 256, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id, text, source``) into sequences of ``length`` tokens; only the last is short.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``, the ids being
    packed 32-bit numbers. Every token lies in exactly one piece. Null and empty texts are their end token alone, a
    null source is a source of its own, repeated rows are packed each, and extra columns are ignored.
    """
    texts = stage(encode_texts(docs, tokenizer), "token-ids")
    pieces = lay_out(texts.select("row", "source", "n"), length, quantum, targets)
    pieces = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    joined = texts.select("row", "doc_id", "n", "ids").join(pieces, "row").select("doc_id", "n", "ids", "pieces")

    def step():
        def cut(batch: pa.RecordBatch) -> dict:
            out = {c: [] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")}
            for doc_id, n, ids, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids", "pieces"))):
                for p in places:
                    part = ids[4 * p["start"] : 4 * (p["start"] + p["length"])]
                    row = (doc_id, p["start"], p["length"], zlib.crc32(part), n, p["sequence_id"], p["offset"], part)
                    for values, value in zip(out.values(), row):
                        values.append(value)
            return out

        return cut

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_slices(joined, step, schema)


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1,024 tokens, each source keeping its share throughout."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json")).drop("ids")
