"""Candlestick patterns: per-candle labels, monthly counts, and what the price did afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlelab.functions import pattern_label, utc_date


def candle_patterns(candles: DataFrame, shadow_ratio: float = 5.0) -> DataFrame:
    """Each candle with its ``body_size`` and ``pattern`` (`Hammer`, `Shooting Star` or `None`)."""
    return candles.select(
        "pair_id",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        F.abs(F.col("close") - F.col("open")).alias("body_size"),
        pattern_label("open", "high", "low", "close", shadow_ratio).alias("pattern"),
    )


def monthly_pattern_counts(
    candles: DataFrame, pair: str | None = "BTC-USDT", from_year: int = 2018, shadow_ratio: float = 5.0
) -> DataFrame:
    """Hammer and Shooting Star counts per pair and month from ``from_year``; months without any stay at 0."""
    start = dt.datetime(from_year, 1, 1, tzinfo=dt.timezone.utc)
    rows = candles.where(F.col("open_time") >= F.lit(start))
    if pair is not None:
        rows = rows.where(F.col("pair_id") == pair)
    label = pattern_label("open", "high", "low", "close", shadow_ratio)
    counted = rows.groupBy("pair_id", F.trunc(F.to_date("open_time"), "month").alias("month_start")).agg(
        F.count_if(label == "Hammer").alias("hammer_count"),
        F.count_if(label == "Shooting Star").alias("shooting_star_count"),
    )
    return counted.select(
        "pair_id",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "month_start",
        "hammer_count",
        "shooting_star_count",
    ).orderBy("pair_id", "month_start")


def pattern_outcomes(candles: DataFrame, minutes: int = 60, shadow_ratio: float = 5.0) -> DataFrame:
    """Per pair and pattern, the mean return up to the last candle within ``minutes``, and the share that rose.

    Only closes other than NULL and 0 count, for the candle and for the later one; without any, both figures are NULL.
    ``minutes`` is at most a day. Each day is looked at together with the first minutes of the next, so no task holds a
    pair's whole history.
    """
    micros = F.unix_micros("open_time")
    day, into_day = utc_date("open_time"), F.pmod(micros, F.lit(86_400_000_000))
    days = F.when(into_day <= minutes * 60_000_000, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))
    rows = candle_patterns(candles, shadow_ratio).select(
        "pair_id", "pattern", day.alias("own_day"), micros.alias("micros"), F.when(F.col("close") != 0, F.col("close")).alias("close"), F.explode(days).alias("day")
    )
    ahead = Window.partitionBy("pair_id", "day").orderBy("micros").rangeBetween(1, minutes * 60_000_000)
    rows = rows.withColumn("later", F.last("close", ignorenulls=True).over(ahead)).where(F.col("day") == F.col("own_day"))
    has_outcome = F.col("close").isNotNull() & F.col("later").isNotNull()
    return rows.groupBy("pair_id", "pattern").agg(
        F.count(F.lit(1)).alias("candles"),
        F.count_if(has_outcome).alias("outcomes"),
        F.avg(F.col("later") / F.col("close") - 1).alias("mean_return"),
        F.avg((F.col("later") > F.col("close")).cast("double")).alias("share_risen"),
    )
