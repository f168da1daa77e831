"""Text quality as a short list of rules, learnt from labelled documents.

Trees grown on text statistics propose rules: every path from a root is a conjunction such as "few letters per word and
many symbols". A logistic regression with an L1 penalty keeps the few that matter, and these become one Spark column
expression, so scoring a corpus needs neither Python nor a model file.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.boosting import BoostedTrees

# Labelled rows that a model is fitted on at most; which ones are taken follows from a hash of their ids.
LABELLED_ROWS = 20_000
_SYMBOLS = "#*$%&|<>{}[]\\^~=_@+/"
STATISTICS = [
    "log_words", "word_length", "distinct_words", "distinct_lines", "line_words",
    "capitals", "digits", "symbols", "stops", "shouts",
]
# The characters that the last five statistics count.
_COUNTED = [string.ascii_uppercase, string.digits, _SYMBOLS, ".,;:", "!?"]


def text_statistics(text: str) -> list[Column]:
    """``STATISTICS`` of the column ``text``; those of a null, empty or blank text are all 0."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "")
    lines = F.array_remove(F.split(value, r"\x20*\n\s*"), "")
    of_text, of_words = F.greatest(F.length(value), F.lit(1)), F.greatest(F.size(words), F.lit(1))

    # A short rest of the text, so that not every count goes through all of it.
    counted = F.regexp_replace(value, f"[^{re.escape(''.join(_COUNTED))}]+", "")

    def share(characters: str) -> Column:
        return (F.length(counted) - F.length(F.translate(counted, characters, ""))) / of_text

    values = [
        F.log1p(F.size(words)), F.length(F.array_join(words, "")) / of_words, F.size(F.array_distinct(words)) / of_words,
        F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)), F.log1p(F.size(words) / F.greatest(F.size(lines), F.lit(1))),
        *map(share, _COUNTED),
    ]
    return [v.cast("double").alias(name) for name, v in zip(STATISTICS, values)]


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds ``(statistic, above, bound)``, and its weight in the log-odds of good quality."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        met = F.lit(True)
        for name, above, bound in self.bounds:
            met &= F.col(name) > bound if above else F.col(name) <= bound
        return met

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if " + " and ".join(f"{n} {'>' if above else '<='} {b:.4g}" for n, above, b in self.bounds)


def tree_paths(trees: BoostedTrees) -> list[Rule]:
    """Every distinct path from a root to an inner node or leaf, with at most one bound per statistic and side."""
    rules = {}
    for features, bounds in zip(trees.features, trees.bounds):
        paths = {0: {}}
        for at, (feature, bound) in enumerate(zip(features, bounds)):
            for above in (False, True):
                path = dict(paths[at])
                # An infinite bound splits nothing.
                if np.isfinite(bound):
                    key = (STATISTICS[feature], above)
                    path[key] = (max if above else min)(path.get(key, bound), bound)
                paths[2 * at + 1 + above] = path
                if path:
                    rules[tuple(sorted((n, a, float(b)) for (n, a), b in path.items()))] = None
    return [Rule(bounds) for bounds in rules]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over ``STATISTICS``."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The chance of good quality, from 0 to 1, as an expression over the columns ``STATISTICS``."""
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds += F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit an ensemble on a bounded table of ``STATISTICS`` and ``label`` (1 is good).

    Without rows the score is 0.5 everywhere, and with one label alone it is that label's.
    """
    rows = labelled.select(*STATISTICS, F.col("label").cast("double").alias("label")).toPandas()
    y = rows["label"].to_numpy()
    if len(set(y)) < 2:
        return RuleEnsemble(0.0 if not len(y) else 20.0 * (2 * float(y[0]) - 1), ())
    rules = tree_paths(BoostedTrees(trees, depth).fit(rows[STATISTICS].to_numpy(), y))
    table = labelled.sparkSession.createDataFrame(rows).coalesce(1)
    met = table.select("label", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features")).cache()
    # An elastic net that is all L1 sets most weights to exactly 0.
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(met)
    met.unpersist()
    weighted = [Rule(r.bounds, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(sorted(weighted, key=lambda r: -abs(r.weight))))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, told by a checksum of their id, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> RuleEnsemble:
    """Fit an ensemble on at most ``rows`` labelled documents (``doc_id, quality``) that are not held out."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.min("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # ``rows`` bounds what is broadcast here, and again what repeated documents can make of it.
    return fit_rules(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", *text_statistics("text")).limit(rows))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, least: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and ``STATISTICS`` of every row of ``docs`` (``doc_id``, ``text``).

    ``predicted`` is 1 for scores of at least ``least``. Null and empty texts are scored by statistics of 0, repeated rows
    are scored each, a row without ``doc_id`` is not held out, and extra columns are ignored.
    """
    measured = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), *text_statistics("text"))
    scored = measured.withColumn("score", ensemble.score())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= least).cast("int").alias("predicted"), *STATISTICS)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with rules learnt from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, learn_quality(docs, labels))
