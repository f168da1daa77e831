"""Daily rollups of minute candles: the daily candle and the daily trading activity.

Both come from one ``groupBy(pair_id, date)`` with partial aggregation, so the
shuffle carries one partial row per pair-day and task, not the minutes.
Open and close are ordered by ``open_time``, so the result does not depend on
row order; the input must be unique on ``(pair_id, open_time)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelab.functions import utc_date

DAILY_CANDLE_COLUMNS = [
    "pair_id",
    "date",
    "daily_open",
    "daily_close",
    "daily_high",
    "daily_low",
    "daily_average",
    "daily_volume",
]
ACTIVITY_COLUMNS = [
    "pair_id",
    "date",
    "total_num_trades",
    "avg_num_trades",
    "total_trade_volume",
    "avg_trade_volume",
    "total_quote_asset_volume",
    "avg_quote_asset_volume",
]


def daily_rollup(candles: DataFrame) -> DataFrame:
    """Daily candle and trading activity per pair and UTC day, in one aggregate."""
    rows = candles.withColumn("date", utc_date("open_time"))
    return rows.groupBy("pair_id", "date").agg(
        F.min_by("open", "open_time").alias("daily_open"),
        F.max_by("close", "open_time").alias("daily_close"),
        F.max("high").alias("daily_high"),
        F.min("low").alias("daily_low"),
        F.avg("close").alias("daily_average"),
        F.sum("volume").alias("daily_volume"),
        F.sum("number_of_trades").cast("bigint").alias("total_num_trades"),
        F.avg("number_of_trades").alias("avg_num_trades"),
        F.sum("volume").alias("total_trade_volume"),
        F.avg("volume").alias("avg_trade_volume"),
        F.sum("quote_asset_volume").alias("total_quote_asset_volume"),
        F.avg("quote_asset_volume").alias("avg_quote_asset_volume"),
    )


def daily_candles(candles: DataFrame) -> DataFrame:
    """First open, last close, high, low, mean close and total volume of each pair-day."""
    return daily_rollup(candles).select(*DAILY_CANDLE_COLUMNS)


def daily_activity(candles: DataFrame) -> DataFrame:
    """Daily totals and per-minute means of trades, base volume and quote turnover."""
    return daily_rollup(candles).select(*ACTIVITY_COLUMNS)
