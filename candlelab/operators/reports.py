"""Analytical reports over the daily tables and the minute candles.

Every windowed report partitions by pair; top-k reports use ``row_number``
per pair (or a global ordered limit for a single pair), and "next" values
use ``lead`` after the report's filter unless the adjacent variant is asked.
Date cuts are written as ranges on the raw time column, so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelab.functions import utc_date
from candlelab.operators.rollups import daily_activity


def yearly_high_low(daily: DataFrame) -> DataFrame:
    """Highest daily high and lowest daily low of each pair in each calendar year."""
    return (
        daily.groupBy(F.year("date").alias("year"), "pair_id")
        .agg(F.max("daily_high").alias("yearly_high"), F.min("daily_low").alias("yearly_low"))
        .orderBy("year", "pair_id")
    )


def yearly_turnover(activity: DataFrame, quote: str = "USDT") -> DataFrame:
    """Market-wide quote turnover per year in millions, over pairs quoted in ``quote``."""
    rows = activity.where(F.col("pair_id").endswith(f"-{quote}"))
    return (
        rows.groupBy(F.year("date").alias("year"))
        .agg((F.sum("total_quote_asset_volume") / F.lit(1_000_000.0)).alias("total_volume_millions"))
        .orderBy("year")
    )


def yearly_turnover_by_quote(activity: DataFrame) -> DataFrame:
    """Turnover per year and quote asset in millions of that asset."""
    quote = F.substring_index("pair_id", "-", -1)
    return (
        activity.groupBy(F.year("date").alias("year"), quote.alias("quote_asset"))
        .agg((F.sum("total_quote_asset_volume") / F.lit(1_000_000.0)).alias("total_volume_millions"))
        .orderBy("year", "quote_asset")
    )


def volume_trend(activity: DataFrame, rows: int = 30) -> DataFrame:
    """Trailing mean of daily volume over ``rows`` rows, and whether it rose from the previous row.

    One row per pair-day, left unsorted: the window already groups each pair's
    days in date order, and a global sort would add a shuffle of every row.
    """
    w = Window.partitionBy("pair_id").orderBy("date")
    mean = F.avg("total_trade_volume").over(w.rowsBetween(1 - rows, 0))
    out = activity.select("pair_id", "date", "total_trade_volume", mean.alias("moving_avg_volume"))
    rising = F.col("moving_avg_volume") > F.lag("moving_avg_volume").over(w)
    return out.withColumn(
        "volume_trend", F.when(rising, F.lit("Increasing")).otherwise(F.lit("Not Increasing"))
    )


def _next_in_order(rows: DataFrame, value: str, alias: str) -> DataFrame:
    """Add ``alias`` = ``value`` of the pair's next row by open_time, at any date.

    The lead runs inside ``(pair_id, date)``; a day's last row takes the first
    value of the pair's next day that has rows, found at day grain.
    """
    in_day = Window.partitionBy("pair_id", "date").orderBy("open_time")
    rows = rows.withColumn("_next", F.lead(value).over(in_day)).withColumn(
        "_last", F.lead("open_time").over(in_day).isNull()
    )
    firsts = rows.groupBy("pair_id", "date").agg(F.min_by(value, "open_time").alias("_first_value"))
    firsts = firsts.select(
        "pair_id",
        "date",
        F.lead("_first_value").over(Window.partitionBy("pair_id").orderBy("date")).alias("_next_day_first"),
    )
    joined = rows.join(firsts, ["pair_id", "date"], "left")
    nxt = F.when(F.col("_last"), F.col("_next_day_first")).otherwise(F.col("_next"))
    return joined.withColumn(alias, nxt).drop("_next", "_last", "_next_day_first")


def volume_spike_impact(
    candles: DataFrame,
    activity: DataFrame | None = None,
    factor: float = 2.0,
    after: str | dt.date = "2019-01-01",
    next_row: str = "matching",
) -> DataFrame:
    """Minutes with volume above ``factor`` times their day's mean, and the close change that follows.

    ``next_row="matching"`` measures up to the pair's next spike (at any date);
    ``"adjacent"`` up to the very next candle. ``price_change`` is a fraction.
    Only spikes dated after ``after`` are reported (that whole day excluded).
    Candles before the cut never affect a reported row, so they are filtered out
    at the scan.
    """
    if next_row not in ("matching", "adjacent"):
        raise ValueError("next_row must be 'matching' or 'adjacent'")
    cut = dt.date.fromisoformat(after) if isinstance(after, str) else after
    first_day = dt.datetime.combine(cut + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    kept = candles.where(F.col("open_time") >= F.lit(first_day))
    activity = daily_activity(kept) if activity is None else activity.where(F.col("date") > F.lit(cut))
    rows = kept.select("pair_id", "open_time", "volume", "close").withColumn("date", utc_date("open_time"))
    rows = rows.join(activity.select("pair_id", "date", "avg_trade_volume"), ["pair_id", "date"])
    is_spike = F.col("volume") > F.lit(float(factor)) * F.col("avg_trade_volume")
    if next_row == "matching":
        rows = _next_in_order(rows.where(is_spike), "close", "next_close")
    else:
        rows = _next_in_order(rows, "close", "next_close").where(is_spike)
    change = F.when(F.col("close") != 0, F.try_divide(F.col("next_close") - F.col("close"), F.col("close")))
    return rows.select("open_time", "pair_id", "volume", change.alias("price_change"))


def rsi_follow_through(
    daily: DataFrame,
    indicators: DataFrame,
    above: float | None = 70.0,
    below: float | None = None,
    from_year: int = 2020,
    next_row: str = "matching",
) -> DataFrame:
    """Days with RSI strictly above ``above`` (or below ``below``), with the next day's close and volume.

    With ``next_row="matching"`` the next day is the pair's next matching day;
    with ``"adjacent"`` it is the pair's next day that has indicators.
    """
    if (above is None) == (below is None):
        raise ValueError("give exactly one of above or below")
    if next_row not in ("matching", "adjacent"):
        raise ValueError("next_row must be 'matching' or 'adjacent'")
    joined = daily.select("pair_id", "date", "daily_close", "daily_volume").join(
        indicators.select("pair_id", "date", "rsi"), ["pair_id", "date"]
    )
    match = (F.col("rsi") > F.lit(float(above))) if above is not None else (F.col("rsi") < F.lit(float(below)))
    in_years = F.col("date") >= F.lit(dt.date(from_year, 1, 1))
    w = Window.partitionBy("pair_id").orderBy("date")
    if next_row == "matching":
        rows = joined.where(match & in_years)
        rows = rows.withColumn("next_close", F.lead("daily_close").over(w)).withColumn(
            "next_volume", F.lead("daily_volume").over(w)
        )
    else:
        rows = joined.withColumn("next_close", F.lead("daily_close").over(w)).withColumn(
            "next_volume", F.lead("daily_volume").over(w)
        )
        rows = rows.where(match & in_years)
    return rows.select("date", "pair_id", "rsi", "daily_close", "next_close", "daily_volume", "next_volume")


def rsi_trades(daily: DataFrame, indicators: DataFrame, buy_below: float = 30.0, sell_above: float = 70.0) -> DataFrame:
    """Trades of a rule that buys on a day with a low RSI, and sells on the next day with a high one.

    A pair holds one position at a time, so of days that ask for the same thing in a row only the first acts: signals that
    repeat the one before are dropped, and every purchase is then followed by its sale. The sale is NULL while a
    position is open. Days without a close above 0 are left out.
    """
    days = daily.select("pair_id", "date", "daily_close").where("daily_close > 0").join(indicators.select("pair_id", "date", "rsi"), ["pair_id", "date"])
    signal = F.when(F.col("rsi") < F.lit(float(buy_below)), "buy").when(F.col("rsi") > F.lit(float(sell_above)), "sell")
    w = Window.partitionBy("pair_id").orderBy("date")
    signals = days.withColumn("signal", signal).where(F.col("signal").isNotNull())
    acted = signals.withColumn("_before", F.lag("signal").over(w)).where(~F.col("signal").eqNullSafe(F.col("_before")))
    trades = acted.select(
        "pair_id", "signal", F.col("date").alias("buy_date"), F.col("daily_close").alias("buy_close"),
        F.lead("date").over(w).alias("sell_date"), F.lead("daily_close").over(w).alias("sell_close"),
    )
    return trades.where(F.col("signal") == "buy").drop("signal").withColumn("trade_return", F.col("sell_close") / F.col("buy_close") - 1)


def _month_start(date_col: str = "date"):
    return F.trunc(F.col(date_col), "month")


def busy_days(activity: DataFrame, pair: str | None = "BTC-USDT", factor: float = 1.5) -> DataFrame:
    """Days whose trade count exceeds ``factor`` times the month's mean daily count (the day included)."""
    rows = activity if pair is None else activity.where(F.col("pair_id") == pair)
    w = Window.partitionBy("pair_id", _month_start())
    rows = rows.select("pair_id", "date", "total_num_trades", F.avg("total_num_trades").over(w).alias("avg_month_trades"))
    return rows.where(F.col("total_num_trades") > F.lit(float(factor)) * F.col("avg_month_trades"))


def busy_day_counts(activity: DataFrame, pair: str | None = "BTC-USDT", factor: float = 2.0) -> DataFrame:
    """Per month, how many days had more than ``factor`` times the month's mean daily trade count."""
    rows = activity if pair is None else activity.where(F.col("pair_id") == pair)
    rows = rows.withColumn("_month", _month_start())
    # The window and the count share the (pair_id, month) partitioning: one shuffle.
    rows = rows.withColumn("_avg", F.avg("total_num_trades").over(Window.partitionBy("pair_id", "_month")))
    return rows.groupBy("pair_id", "_month").agg(
        F.count_if(F.col("total_num_trades") > F.lit(float(factor)) * F.col("_avg")).alias("busy_day_count")
    ).select("pair_id", F.year("_month").alias("year"), F.month("_month").alias("month"), "busy_day_count")


def _top_k(rows: DataFrame, order_cols: list, k: int, per_pair: bool) -> DataFrame:
    if per_pair:
        w = Window.partitionBy("pair_id").orderBy(*order_cols)
        return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return rows.orderBy(*order_cols).limit(k)


def lowest_rsi_months(indicators: DataFrame, pair: str | None = "BTC-USDT", k: int = 5) -> DataFrame:
    """The ``k`` months with the lowest mean RSI, earliest first on ties; per pair when ``pair`` is None."""
    rows = indicators if pair is None else indicators.where(F.col("pair_id") == pair)
    monthly = rows.groupBy("pair_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("rsi").alias("avg_rsi")
    )
    top = _top_k(monthly, [F.col("avg_rsi").asc_nulls_last(), "year", "month"], k, per_pair=pair is None)
    if pair is None:
        return top.select("pair_id", "rank", "year", "month", "avg_rsi")
    return top.select("year", "month", "avg_rsi")


def lowest_rsi_periods(
    indicators: DataFrame,
    pair: str | None = "BTC-USDT",
    since: str | dt.date = "2020-01-01",
    days: int = 14,
    k: int = 5,
) -> DataFrame:
    """The ``k`` dates with the lowest mean RSI over the trailing ``days`` calendar days.

    The ``since`` filter comes first, so early periods are partial; periods may
    overlap. The frame is a RANGE over day numbers, so missing days are absent.
    """
    start = dt.date.fromisoformat(since) if isinstance(since, str) else since
    rows = indicators.where(F.col("date") >= F.lit(start))
    if pair is not None:
        rows = rows.where(F.col("pair_id") == pair)
    w = Window.partitionBy("pair_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    rows = rows.select("pair_id", "date", F.avg("rsi").over(w).alias("avg_rsi"))
    top = _top_k(rows, [F.col("avg_rsi").asc_nulls_last(), "date"], k, per_pair=pair is None)
    if pair is None:
        return top.select("pair_id", "rank", "date", "avg_rsi")
    return top.select("date", "avg_rsi")


def bollinger_breakouts(daily: DataFrame, indicators: DataFrame, pair: str | None = None) -> DataFrame:
    """Days that closed strictly outside the pair's Bollinger bands."""
    rows = daily.select("pair_id", "date", "daily_close").join(
        indicators.select("pair_id", "date", "lower_band", "upper_band"), ["pair_id", "date"]
    )
    if pair is not None:
        rows = rows.where(F.col("pair_id") == pair)
    out = (F.col("daily_close") > F.col("upper_band")) | (F.col("daily_close") < F.col("lower_band"))
    return rows.where(out).select("date", "pair_id", "daily_close", "lower_band", "upper_band")


def daily_market_summary(daily: DataFrame, activity: DataFrame, indicators: DataFrame) -> DataFrame:
    """Daily candle, activity totals and indicators side by side, one row per daily candle."""
    act = activity.select("pair_id", "date", "total_num_trades", "total_quote_asset_volume")
    ind = indicators.select("pair_id", "date", "moving_average", "upper_band", "lower_band", "volatility", "rsi")
    return daily.join(act, ["pair_id", "date"], "left").join(ind, ["pair_id", "date"], "left")

