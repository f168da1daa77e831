"""Prices of the time: the latest earlier price of an asset, and turnover converted with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlelab.functions import utc_date

DOLLARS = ("USDT", "BUSD")


def latest_earlier(rows: DataFrame, prices: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``value`` of the latest row of ``prices`` with the same ``key`` and no later ``time``, however old; else NULL.

    ``prices`` is unique on ``key`` and ``time``. Both sides are laid in one order per key and UTC day. What a day takes
    from before its first price comes from one closing price per key and day, so no task sorts a key's whole history.
    """
    names = [c for c in rows.columns if c not in (key, time)]
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in names]
    given = rows.select(key, time, *names, F.lit(None).cast(prices.schema[value].dataType).alias("_price"), F.lit(False).alias("_is_price"))
    both = given.union(prices.select(key, time, *nothing, F.col(value).alias("_price"), F.lit(True).alias("_is_price")))
    both = both.withColumn("_day", utc_date(time))

    closing = both.groupBy(key, "_day").agg(F.max_by("_price", F.when(F.col("_is_price"), F.col(time))).alias("_closing"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    closing = closing.select(key, "_day", F.last("_closing", ignorenulls=True).over(before).alias("_carried"))

    # A price counts for rows of its own time too, so it comes first.
    in_day = Window.partitionBy(key, "_day").orderBy(time, F.desc("_is_price")).rowsBetween(Window.unboundedPreceding, 0)
    priced = both.withColumn("_latest", F.last("_price", ignorenulls=True).over(in_day)).where(~F.col("_is_price"))
    joined = priced.join(closing, [key, "_day"])
    return joined.select(*rows.columns, F.coalesce("_latest", "_carried").alias(value))


def turnover_in_dollars(candles: DataFrame, dollars: Sequence[str] = DOLLARS, quote: str = "USDT") -> DataFrame:
    """Market turnover per year in millions of dollars, and how many candles with turnover had no price yet.

    Markets quoted in one of ``dollars`` count at price 1. Others are converted with the latest close above 0 of their quote
    asset's own market in ``quote``. Turnover is first added up per quote asset and minute, so as many rows meet a price
    as there are minutes, not candles.
    """
    asset = F.substring_index("pair_id", "-", -1)
    minutes = candles.groupBy(asset.alias("asset"), "open_time").agg(
        F.sum("quote_asset_volume").alias("turnover"), F.count("quote_asset_volume").alias("traded")
    )
    in_dollars = F.col("asset").isin(*dollars)
    market = F.endswith("pair_id", F.lit(f"-{quote}")) & (F.col("close") > 0)
    prices = candles.where(market).select(F.substring_index("pair_id", "-", 1).alias("asset"), "open_time", F.col("close").alias("price"), "pair_id")
    prices = prices.where(F.col("pair_id") == F.concat("asset", F.lit(f"-{quote}"))).drop("pair_id")
    # Only prices of assets that some market is quoted in are needed.
    quoted = minutes.where(~in_dollars).select("asset").distinct()
    priced = latest_earlier(minutes.where(~in_dollars), prices.join(quoted, "asset", "left_semi"), "asset", "open_time", "price")
    every = minutes.where(in_dollars).withColumn("price", F.lit(1.0)).unionByName(priced)
    return (
        every.groupBy(F.year("open_time").alias("year"))
        .agg(
            (F.sum(F.col("turnover") * F.col("price")) / F.lit(1_000_000.0)).alias("total_volume_millions"),
            F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("traded"))), F.lit(0)).cast("bigint").alias("unpriced_candles"),
        )
        .orderBy("year")
    )
