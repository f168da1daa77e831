"""Text quality from how a public vocabulary splits it, with rejection bands per language and text length.

Natural prose of one language has a typical number of characters per token, few byte fallbacks and a typical spread
of tokens. Markup debris, shouting and symbol noise do not. The bands come from all documents of a language that are
about as long, as the measures depend on length, so no language needs thresholds of its own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.encoding import piece_encoder, read_tokenizer, tokenizer_file
from candlelab.llm.staging import map_slices, stage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
# Beyond this length a text's entropy no longer grows with its number of tokens.
_ENTROPY_TOKENS = 500
# Length classes per doubling of the number of words.
_CLASSES = 4
# Two standard errors of a band's limit, relative to its margin, if it were taken from one text; for normal scatter.
_SAMPLING_ERROR = 3.3

SCRIPTS = {
    "Latin": r"\p{IsLatin}", "Cyrillic": r"\p{IsCyrillic}", "Greek": r"\p{IsGreek}", "Arabic": r"\p{IsArabic}",
    "Han": r"\p{IsHan}", "Devanagari": r"\p{IsDevanagari}", "Hebrew": r"\p{IsHebrew}", "Hangul": r"\p{IsHangul}",
}


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a run of three that occurs at least twice in the text, its first occurrence included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.fromiter((times[r] > 1 for r in runs), bool, len(runs)))
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def text_counts(text: str, words: list[bytes]) -> list[int]:
    """The values of ``COUNTS`` for one text."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return [
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    ]


def fertility(words: list[bytes], chars: int, word_ids, is_byte: np.ndarray) -> list[float | None]:
    """Characters per token of words that have ``chars`` characters, byte-fallback share, and entropy relative to the length's most."""
    ids = np.frombuffer(b"".join(map(word_ids, words)), "<u2")
    if len(ids) < 2:
        return [None, None, None]
    share = np.bincount(ids)
    share = share[share > 0] / len(ids)
    entropy = -(share * np.log2(share)).sum() / np.log2(min(len(ids), _ENTROPY_TOKENS))
    return [chars / len(ids), float(is_byte[ids].mean()), float(entropy)]


def measure_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``language``, ``COUNTS`` and ``MEASURES`` of every row; texts are read once and whole.

    ``language`` is ``lang``, or the name of the text's first known script where ``lang`` is null.
    """
    script = F.coalesce(*[F.when(F.col("text").rlike(p), F.lit(name)) for name, p in SCRIPTS.items()], F.lit("none"))
    rows = docs.select("doc_id", F.coalesce("lang", script).alias("language"), "text")
    shipped = docs.sparkSession.sparkContext.broadcast(read_tokenizer(vocabulary))

    def step():
        word_ids, is_byte = piece_encoder(shipped.value)

        def measured(batch: pa.RecordBatch) -> dict:
            out = []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode("utf-8", "replace").split()
                counts = text_counts(text or "", words)
                out.append(counts + fertility(words, counts[1], word_ids, is_byte))
            columns = dict(zip(COUNTS + MEASURES, zip(*out))) if out else dict.fromkeys(COUNTS + MEASURES, [])
            return {"doc_id": batch.column("doc_id"), "language": batch.column("language")} | columns

        return measured

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, language string, " + ", ".join(f"{c} long" for c in COUNTS)
    return map_slices(rows, step, schema + ", " + ", ".join(f"{m} double" for m in MEASURES))


def judge_quality(docs: DataFrame, vocabulary: str, min_words: int = 50, spread: float = 2.0, least_width: float = 0.01) -> DataFrame:
    """Counts, measures and verdicts of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated runs. ``kept``: not so, and every
    measure lies in the band of its language and length, which reaches ``spread`` interquartile ranges beyond both
    quartiles, or ``least_width`` of the median if that is more. Bands are taken over all texts of the same and the two
    neighbouring length classes that pass the base rules; the fewer there are, the wider is the band. Null and empty
    texts have no words and fail. Repeated rows are judged each; extra columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stage(measure_texts(docs, vocabulary).withColumn("base_failed", failed), "text-quality")
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"{m}_q") for m in MEASURES]
    length = F.floor(_CLASSES * F.log2("n_words"))
    near = F.explode(F.array(length - 1, length, length + 1)).alias("length")
    passed = measured.where(~F.col("base_failed")).select("language", *MEASURES, near)
    # Stored first, so that Spark knows how few rows there are and need not shuffle by language.
    bands = stage(passed.groupBy("language", "length").agg(F.count("*").alias("n_texts"), *quartiles), "language-bands")

    def inside(m: str):
        low, mid, high = (F.col(f"{m}_q")[i] for i in range(3))
        margin = F.greatest(spread * (high - low), least_width * mid, F.lit(0.01))
        margin = margin * (1 + _SAMPLING_ERROR / F.sqrt("n_texts"))
        return F.col(m).between(low - margin, high + margin)

    in_bands = inside(MEASURES[0]) & inside(MEASURES[1]) & inside(MEASURES[2])
    judged = measured.withColumn("length", length).join(bands, ["language", "length"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(in_bands, F.lit(False)))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "language", *MEASURES)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, fertility measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
