"""Benchmark phrases found in training texts with a positional inverted index.

The index stores, for every word that a benchmark uses, each position at which a training text has it. A phrase is
looked up from its rarest word: that word's positions, less its offset in the phrase, are possible phrase starts.
They are intersected with the starts that the second rarest word gives, and only what is left is checked against the
postings of the other words. Everything is joins and aggregates of Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlelab.llm.staging import stage

# Stands after a text's last word, so that its position is the text's number of words.
END = ""


def words_of(text: str) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; null text has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_windows(items: DataFrame, length: int) -> DataFrame:
    """``item_id, terms``: every run of ``length`` words of each item; a shorter item with words is one run."""
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return worded.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), length).alias("terms"))


def index_texts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings ``row, doc_id, term, pos`` of the given terms, and one ``END`` posting per text."""
    # Stored first, so that Spark knows the vocabulary's size and need not shuffle the texts' words to it if it is small.
    wanted = stage(terms.select("term").union(docs.sparkSession.createDataFrame([(END,)], "term string")).distinct(), "phrase-terms")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(words_of("text"), F.array(F.lit(END))).alias("words"))
    return stage(texts.select("row", "doc_id", F.posexplode("words").alias("pos", "term")).join(wanted, "term"), "postings")


def find_phrases(postings: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """``row, window, start, size, exact``: where a text holds all words of a window at their places.

    ``windows`` holds ``window, terms``. With ``slack``, words may lie that many places off, and ``exact`` tells
    whether all are in place.
    """
    placed = windows.select("window", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    by_window = Window.partitionBy("window")
    ranked = placed.join(counts, "term").withColumn("rank", F.row_number().over(by_window.orderBy("n", "offset")))
    # A window with a word that no text has cannot occur.
    ranked = stage(ranked.withColumn("present", F.count("*").over(by_window)).where("present = size"), "ranked-terms")

    def starts(rank: int, name: str) -> DataFrame:
        lists = ranked.where(F.col("rank") == rank).select("window", "size", "offset", "term")
        return postings.join(lists, "term").select("row", "window", "size", (F.col("pos") - F.col("offset")).alias(name))

    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    first = starts(1, "start").where("start >= 0")
    second = starts(2, "second").select("row", "window", "second", shifts.alias("shift"))
    second = second.select("row", "window", (F.col("second") + F.col("shift")).alias("start"))
    paired = first.where("size > 1").join(second, ["row", "window", "start"], "left_semi")
    open_starts = stage(first.where("size = 1").select(paired.columns).union(paired).distinct(), "phrase-starts")

    needed = open_starts.join(ranked.select("window", "term", "offset"), "window")
    needed = needed.select("row", "window", "start", "size", "offset", "term", shifts.alias("shift"))
    needed = needed.withColumn("pos", F.col("start") + F.col("offset") + F.col("shift"))
    # Only texts with an open start are looked at again.
    open_rows = stage(open_starts.select("row").distinct(), "open-rows")
    near = postings.join(open_rows, "row", "left_semi").select("row", "term", "pos")
    met = needed.join(near, ["row", "term", "pos"]).groupBy("row", "window", "start", "size")
    found = met.agg(F.count_distinct("offset").alias("near"), F.count_if(F.col("shift") == 0).alias("in_place"))
    return found.where("near = size").select("row", "window", "start", "size", (F.col("in_place") == F.col("size")).alias("exact"))


def match_benchmark(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Words of each text that lie in a benchmark phrase, and the items those phrases come from.

    ``docs`` has ``doc_id, text`` and ``items`` ``item_id, text``. Returns per row of ``docs``: ``doc_id, n_words,
    n_hit, items`` (ids as strings, sorted), ``near_items`` (items of phrases with words up to ``slack`` places off).
    Null and empty texts have no words, null and empty items no phrases; repeated rows are matched each.
    """
    by_terms = phrase_windows(items, length).groupBy("terms").agg(F.collect_set("item_id").alias("item_ids"))
    windows = stage(by_terms.withColumn("window", F.monotonically_increasing_id()), "phrase-windows")
    postings = index_texts(docs, windows.select(F.explode("terms").alias("term")))
    found = stage(find_phrases(postings, windows.select("window", "terms"), slack), "phrases-found")

    spots = found.where("exact").select("row", "start", "size").distinct()
    covered = spots.select("row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("pos")).distinct()
    hits = covered.groupBy("row").agg(F.count("*").alias("n_hit"))
    owners = found.groupBy("row", "window").agg(F.max("exact").alias("exact")).join(windows.select("window", F.explode("item_ids").alias("item")), "window")
    exact_item = F.when(F.col("exact"), F.col("item"))
    named = owners.groupBy("row").agg(F.sort_array(F.collect_set(exact_item)).alias("items"), F.sort_array(F.collect_set("item")).alias("near_items"))
    texts = postings.where(F.col("term") == END).select("row", "doc_id", F.col("pos").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        texts.join(hits, "row", "left").join(named, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )


def run_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark phrases of ten words in every document: words hit, and a digest of the items they belong to."""
    matched = match_benchmark(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), slack=1)
    return matched.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
