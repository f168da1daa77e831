"""The pair registry: listed pairs, their feed symbols and the topics carrying them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_symbols(registry: DataFrame) -> DataFrame:
    """``(symbol, pair_id)`` for every symbol that belongs to exactly one listed pair."""
    pairs = registry.groupBy("symbol").agg(F.count(F.lit(1)).alias("_pairs"), F.min("pair_id").alias("pair_id"))
    return pairs.where("_pairs = 1").select("symbol", "pair_id")


def routed_symbols(registry: DataFrame) -> DataFrame:
    """``(symbol, topic)`` for every symbol that has a topic; one topic per symbol."""
    return registry.where(F.col("topic").isNotNull()).groupBy("symbol").agg(F.min("topic").alias("topic"))
