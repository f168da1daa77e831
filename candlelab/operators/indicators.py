"""Technical indicators: returns, Bollinger bands, RSI and minute-return volatility.

Day-grain indicators use windows partitioned by pair and ordered by date; a
pair has at most one row per calendar day, so a partition stays small however
many minutes the pair trades. Minute-grain returns are windowed by
``(pair_id, date)`` - at most 1,440 rows - and each day's first candle takes
its previous close from the pair's previous trading day, so no task ever
sorts a pair's whole minute history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelab.functions import bands, rsi_from_means, simple_return, utc_date
from candlelab.operators.rollups import daily_candles

BAND_ROWS = 21
RSI_ROWS = 14


def _by_pair_day():
    return Window.partitionBy("pair_id").orderBy("date")


def simple_returns(df: DataFrame, price: str = "daily_close", order_by: str = "date", key: str = "pair_id") -> DataFrame:
    """Add ``previous_<price>`` and ``simple_return`` of ``price`` against the key's previous row by ``order_by``.

    The window holds a key's whole series, so use it at day grain or coarser;
    minute candles go through ``minute_returns``, which splits the work by day.
    """
    prev = F.lag(price).over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn(f"previous_{price}", prev).withColumn(
        "simple_return", simple_return(F.col(price), F.col(f"previous_{price}"))
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Return of each daily close against the pair's previous trading day."""
    prev = F.lag("daily_close").over(_by_pair_day())
    return daily.select(
        "pair_id",
        "date",
        "daily_close",
        prev.alias("previous_close"),
    ).withColumn("simple_return", simple_return("daily_close", "previous_close"))


def bollinger_bands(daily: DataFrame, rows: int = BAND_ROWS, k: float = 2.0) -> DataFrame:
    """Mean and mean plus/minus k sample deviations of the daily close over ``rows`` daily rows.

    The frame is the current row and ``rows - 1`` before it; missing days are not
    rows, and partial frames at the start still give values.
    """
    frame = _by_pair_day().rowsBetween(1 - rows, 0)
    mean = F.avg("daily_close").over(frame)
    sd = F.stddev_samp("daily_close").over(frame)
    upper, lower = bands(mean, sd, k)
    return daily.select(
        "pair_id",
        "date",
        "daily_close",
        mean.alias("moving_average"),
        upper.alias("upper_band"),
        lower.alias("lower_band"),
    )


def rsi(daily: DataFrame, rows: int = RSI_ROWS) -> DataFrame:
    """RSI from simple means of relative daily gains and losses over ``rows`` rows.

    A NULL return (first day, NULL or zero previous close) counts as no gain and
    no loss; a window without losses scores 100.
    """
    r = daily_returns(daily)
    gain = F.coalesce(F.greatest(F.col("simple_return"), F.lit(0.0)), F.lit(0.0))
    loss = F.coalesce(F.greatest(-F.col("simple_return"), F.lit(0.0)), F.lit(0.0))
    frame = _by_pair_day().rowsBetween(1 - rows, 0)
    r = r.withColumn("_gain", gain).withColumn("_loss", loss)
    return r.select(
        "pair_id",
        "date",
        rsi_from_means(F.avg("_gain").over(frame), F.avg("_loss").over(frame)).alias("rsi"),
    )


def minute_returns(candles: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Return of each minute close against the pair's previous candle, across gaps and midnight.

    Within a day the previous candle comes from a window on ``(pair_id, date)``;
    the first candle of a day takes the close of the pair's last candle on its
    previous trading day, which is that day's ``daily_close``.
    """
    daily = daily_candles(candles) if daily is None else daily
    rows = candles.select("pair_id", "open_time", "close").withColumn("date", utc_date("open_time"))
    in_day = Window.partitionBy("pair_id", "date").orderBy("open_time")
    rows = rows.withColumn("_prev", F.lag("close").over(in_day)).withColumn(
        "_first", F.lag("open_time").over(in_day).isNull()
    )
    prev_day = daily.select(
        "pair_id", "date", F.lag("daily_close").over(_by_pair_day()).alias("_prev_day_close")
    )
    joined = rows.join(prev_day, ["pair_id", "date"], "left")
    previous = F.when(F.col("_first"), F.col("_prev_day_close")).otherwise(F.col("_prev"))
    return joined.select(
        "pair_id",
        "open_time",
        "date",
        "close",
        previous.alias("previous_close"),
    ).withColumn("simple_return", simple_return("close", "previous_close"))


def daily_volatility(candles: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Sample deviation of each day's non-null minute returns, not annualised."""
    r = minute_returns(candles, daily)
    return (
        r.groupBy("pair_id", "date")
        .agg(F.count("simple_return").alias("return_count"), F.stddev_samp("simple_return").alias("volatility"))
        .where(F.col("return_count") > 0)
    )


def technical_indicators(candles: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Bands, volatility and RSI per pair-day, for days that have a non-null minute return.

    The day-grain windows run over every daily candle first; days without a
    minute return are dropped only afterwards, so they still count as frame rows.
    """
    daily = daily_candles(candles) if daily is None else daily
    frame_b = _by_pair_day().rowsBetween(1 - BAND_ROWS, 0)
    frame_r = _by_pair_day().rowsBetween(1 - RSI_ROWS, 0)
    ret = simple_return(F.col("daily_close"), F.lag("daily_close").over(_by_pair_day()))
    d = daily.select("pair_id", "date", "daily_close").withColumn("_r", ret)
    mean = F.avg("daily_close").over(frame_b)
    sd = F.stddev_samp("daily_close").over(frame_b)
    upper, lower = bands(mean, sd, 2.0)
    gain = F.coalesce(F.greatest(F.col("_r"), F.lit(0.0)), F.lit(0.0))
    loss = F.coalesce(F.greatest(-F.col("_r"), F.lit(0.0)), F.lit(0.0))
    d = d.select(
        "pair_id",
        "date",
        mean.alias("moving_average"),
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        rsi_from_means(F.avg(gain).over(frame_r), F.avg(loss).over(frame_r)).alias("rsi"),
    )
    vol = daily_volatility(candles, daily).select("pair_id", "date", "volatility")
    return d.join(vol, ["pair_id", "date"]).select(
        "pair_id", "date", "moving_average", "upper_band", "lower_band", "volatility", "rsi"
    )
