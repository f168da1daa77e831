"""Secrets in texts, with weak candidates confirmed by the parts of a credential that stand near them.

Some secrets show by their own form. Others, such as a long mixed string, are common in harmless text and count only
next to the rest of a credential: an access identifier, a secret and an endpoint. All work is done by Spark's own
functions: regular expressions give spans, and an interval join links parts within a scope of one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.staging import stage

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{16,}"
# Parts that mean nothing alone: account or client identifiers, long mixed strings, service addresses.
WEAK = {
    "identifier": r"\b(?=[A-Z0-9]*[0-9])(?=[A-Z0-9]*[A-Z])[A-Z0-9]{16,32}\b",
    "secret": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"\b(?:https?|s3|jdbc:[a-z0-9]+|postgres(?:ql)?|mongodb|redis|amqp)://[^\x00-\x20\"'<>]{4,}",
}
# The part of a credential that each kind of span can be.
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret"} | {k: k for k in WEAK}
ORDER = list(ROLE)
SPAN = "array<struct<kind:string,start:int,end:int>>"
# Elements of an array whose totals are taken together.
_GROUP = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sum of an array up to and including each element.

    Higher-order functions copy what they carry from one element to the next, so no array is carried: totals are taken of
    groups of elements, and then within each group.
    """

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda done, n: done + n)

    def of_groups(all_numbers: Column) -> Column:
        groups = F.sequence(F.lit(0), F.floor((F.size(all_numbers) - 1) / _GROUP).cast("int"))

        def group(at: Column) -> Column:
            return F.slice(all_numbers, at * _GROUP + 1, F.lit(_GROUP))

        def within(at: Column, totals: Column) -> Column:
            before = total(F.slice(totals, F.lit(1), at))
            return let(group(at), lambda own: let(before, lambda b: F.transform(own, lambda n, i: b + total(F.slice(own, F.lit(1), i + 1)))))

        return let(F.transform(groups, lambda at: total(group(at))), lambda totals: F.flatten(F.transform(groups, lambda at: within(at, totals))))

    return let(numbers, of_groups)


def match_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches of ``pattern`` whose ``group`` has ``least`` characters; ends are exclusive.

    A match starts after the matches before it and the text between them, so running totals of lengths give its position.
    """
    quoted = F.lit(pattern)
    matches = F.transform(F.regexp_extract_all(text, quoted, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, quoted, F.lit(group)), F.length)

    def located(lengths: Column) -> Column:
        # After the last match comes one more stretch of text.
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(lengths))
        ends = running_totals(F.zip_with(gaps, lengths, lambda g, n: g + n))
        spans = F.zip_with(ends, lengths, lambda end, n: F.struct(F.lit(kind).alias("kind"), (end - n).alias("start"), end.alias("end")))
        kept = F.filter(F.arrays_zip(spans.alias("span"), values.alias("size")), lambda s: s["size"] >= least)
        return F.transform(kept, lambda s: s["span"])

    return F.when(text.rlike(pattern), let(matches, located)).otherwise(F.array().cast(SPAN))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then by kind, with commas between them."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(ORDER) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def touched(spans: DataFrame, name: str, scope: int, reach: int = 0) -> DataFrame:
    """One row per stretch of ``scope`` characters that the span ``name`` touches, or that lies up to ``reach`` further."""
    first, last = F.floor(F.col(f"{name}.start") / scope) - reach, F.floor(F.col(f"{name}.end") / scope) + reach
    return spans.withColumn("stretch", F.explode(F.sequence(first, last)))


def link_parts(found: DataFrame, scope: int) -> DataFrame:
    """``row, linked``: weak spans outside base ones, with complementary parts with at most ``scope`` characters between them.

    A secret needs an identifier or an endpoint, an identifier needs a secret, and an endpoint needs both. Texts are
    cut into stretches of ``scope`` characters, which hold few parts, so the joins meet only neighbouring parts. A part
    lies in every stretch that it touches.
    """
    role = F.create_map(*[F.lit(x) for pair in ROLE.items() for x in pair])
    weak = found.select("row", F.explode("weak").alias("span"))
    base = found.where(F.size("weak") > 0).select("row", F.explode("base").alias("part"))
    overlap = (F.col("part.start") < F.col("span.end")) & (F.col("span.start") < F.col("part.end"))
    covered = touched(weak, "span", scope).join(touched(base, "part", scope), ["row", "stretch"]).where(overlap).select("row", "span").distinct()
    weak = stage(weak.join(covered, ["row", "span"], "left_anti"), "weak-parts")

    parts = touched(base.union(weak), "part", scope).select("row", "stretch", "part", role[F.col("part.kind")].alias("role"))
    near = touched(weak, "span", scope, reach=1).join(parts, ["row", "stretch"])
    between = F.greatest(F.col("part.start") - F.col("span.end"), F.col("span.start") - F.col("part.end"))
    near = near.where(between <= scope).groupBy("row", "span").agg(F.collect_set("role").alias("roles"))
    has = {r: F.array_contains("roles", r) for r in WEAK}
    complete = (
        F.when(F.col("span.kind") == "secret", has["identifier"] | has["endpoint"])
        .when(F.col("span.kind") == "identifier", has["secret"])
        .otherwise(has["identifier"] & has["secret"])
    )
    return near.where(complete).groupBy("row").agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Secret spans of every row of ``docs``, as ``doc_id, base, linked``; positions count code points.

    ``base`` holds spans of kind ``assign`` (a named value of 12 characters or more), ``access`` (18 or more) and
    ``hex`` (16 or more). ``linked`` holds weak parts outside those spans that complete a credential. Null and empty
    texts have no spans; repeated rows are scanned each; extra columns are ignored.
    """
    text = F.col("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.concat(
        match_spans(text, ASSIGNMENT, "assign", 2, 12), match_spans(text, ACCESS_KEY, "access", 0, 18), match_spans(text, HEX_RUN, "hex")
    )
    weak = F.concat(*[match_spans(text, pattern, kind) for kind, pattern in WEAK.items()])
    found = stage(rows.select("row", "doc_id", base.alias("base"), weak.alias("weak")), "secret-parts")
    none = F.array().cast(SPAN)
    return found.join(link_parts(found, scope), "row", "left").select("doc_id", "base", F.coalesce("linked", none).alias("linked"))


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the self-evident spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, joined(F.concat("base", "linked")).alias("spans"))
