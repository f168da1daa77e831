"""What each of several text filters removes, for every order in which they could be applied.

A document's outcome depends only on which filters it fails, so documents are first counted by that set. Each set is then
folded across all orders at once with higher-order functions, and the weighted results are added up per part of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
# Documents with a set of failures, and those among them that are labelled good or toxic.
WEIGHTS = ["docs", "good", "toxic"]


def text_failures() -> dict[str, Column]:
    """Conditions under which a ``text`` fails: too short, repetitive, shouting, or with symbols. Null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], repeats: str) -> DataFrame:
    """``part, fails, docs, good, toxic``: how many documents of each source fail exactly which filters.

    ``fails`` holds the names of the failed filters, with ``repeats`` for texts that a document with a smaller id has too.
    Equal texts fail the same other filters, so all copies of a text are counted as repeats, and two correction rows put
    the first of them right. No copy is ever joined to its original.
    """
    fails = F.concat(*[F.when(failed, name).otherwise("") for name, failed in failures.items()])
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), fails.alias("fails"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    marked = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    groups = marked.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("docs"), F.min("doc_id").alias("doc_id"), F.max(F.col("doc_id").isNull()).alias("unnamed"))
    first = F.min(F.struct((~F.col("unnamed")).alias("named"), "doc_id", "part", "fails", "good", "toxic")).alias("first")
    texts = groups.groupBy("digest").agg(first, F.collect_list(F.struct("part", "fails", "good", "toxic", "docs")).alias("groups"))

    def row(of: Column, fails: Column, n: Column) -> Column:
        return F.struct(of["part"].alias("part"), fails.alias("fails"), n.alias("docs"), (of["good"] * n).alias("good"), (of["toxic"] * n).alias("toxic"))

    one, first = F.lit(1).cast("long"), F.col("first")
    copies = F.transform("groups", lambda g: row(g, F.concat(g["fails"], F.lit(repeats)), g["docs"]))
    counted = F.concat(copies, F.array(row(first, F.concat(first["fails"], F.lit(repeats)), -one), row(first, first["fails"], one)))
    cells = texts.select(F.explode(counted).alias("cell")).groupBy("cell.part", "cell.fails")
    return cells.agg(*[F.sum(f"cell.{w}").alias(w) for w in WEIGHTS])


def all_orders(names: str) -> Column:
    """All orders of the one-letter ``names``, as one constant array of strings."""
    return F.split(F.lit(" ".join(map("".join, permutations(names)))), " ")


def fold_orders(names: str) -> Column:
    """For a row of ``count_failures``: its ``COUNTS`` at every step of every order of the filters ``names``, as one array."""
    step_type = "array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(True).alias("alive"), F.array().cast(step_type).alias("steps"))

    def apply(state: Column, name: Column) -> Column:
        fails = F.contains(F.col("fails"), name)
        removed, stays = state["alive"] & fails, state["alive"] & ~fails

        def count(condition: Column, weight: str = "docs") -> Column:
            return F.when(condition, F.col(weight)).otherwise(F.lit(0).cast("long"))

        values = [
            count(stays), count(removed), count(~state["alive"] & fails), count(F.col("fails") == name),
            count(removed, "good"), count(removed, "toxic"),
        ]
        step = F.struct(*[v.alias(c) for c, v in zip(COUNTS, values)])
        return F.struct(stays.alias("alive"), F.concat(state["steps"], F.array(step)).alias("steps"))

    folded = F.transform(all_orders(names), lambda order: F.aggregate(F.split(order, ""), start, apply, lambda done: done["steps"]))
    return F.flatten(folded)


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Callable[[], dict[str, Column]] = text_failures, repeats: str = "E") -> DataFrame:
    """Effects of all orders of some filters on ``docs`` (``doc_id, text, source``), per source.

    ``failures`` gives the conditions by one-letter name, which depend on ``text`` alone; ``repeats`` names one more filter,
    which removes texts that a smaller ``doc_id`` has too. ``labels`` has ``doc_id, quality, toxic``.

    Returns ``part, filter_order, step, filter`` and, for the filter of that step: ``kept``, ``removed``, ``redundant``
    (would fail, but removed before), ``unique_fails`` (fail this filter only), ``good_lost``, ``toxic_lost`` (removed with
    that label), and ``shapley``, its removals summed over all orders.

    A null source is an empty part, and null texts equal empty ones. Of rows that repeat one id and text, one is the
    original and the rest are copies; a row without id comes before all others. Extra columns are ignored, and an
    empty table gives no rows.
    """
    conditions = failures()
    names = "".join(conditions) + repeats
    folded = count_failures(docs, labels, conditions, repeats).select("part", fold_orders(names).alias("steps"))
    # A part has at most 2 ** len(names) sets of failures, so its arrays are few.
    parts = folded.groupBy("part").agg(F.collect_list("steps").alias("all"))

    def add(x: Column, y: Column) -> Column:
        return F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS])

    merged = F.aggregate(F.slice("all", 2, F.size("all")), F.get("all", F.lit(0)), lambda done, steps: F.zip_with(done, steps, add))
    steps = parts.select("part", merged.alias("steps")).select("part", F.posexplode("steps").alias("at", "counts"))
    order, step = F.get(all_orders(names), F.floor(F.col("at") / len(names)).cast("int")), F.col("at") % len(names) + 1
    steps = steps.select("part", order.alias("filter_order"), step.alias("step"), "counts.*").withColumn("filter", F.substr("filter_order", "step", F.lit(1)))
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.select("part", "filter_order", "step", "filter", *COUNTS, over_orders.alias("shapley"))


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of all orders of five filters on every source's documents."""
    return audit_filters(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")))
