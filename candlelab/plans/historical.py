"""Historical jobs over the candle files, each a function of ``(spark, data_dir)``.

The ``build_*`` jobs and ``batch_refresh`` write the five historical tables
(minute candles, daily candles, daily trading info, technical indicators,
monthly correlation); the others return their report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.operators import correlation, indicators, patterns, prices, reports, rollups
from candlelab.plans.inputs import candle_rows, candles, table, utc_midnight
from candlelab.session import checkpoint_root, new_run_id
from candlelab.sources import candle_files
from candlelab.sources.minute_table import MINUTE_TABLE, load_minute_candles
from candlelab.sources.tables import TableStore

DAILY_TABLE = "daily_candlesticks"
ACTIVITY_TABLE = "daily_trading_info"
INDICATOR_TABLE = "technical_indicators"
CORRELATION_TABLE = "MonthlyCorrelation"


# Tables ---------------------------------------------------------------------------------------


def run_load_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the candle files and overwrite the minute candle table."""
    return load_minute_candles(candle_rows(spark, data_dir), TableStore(spark))


def run_build_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the minutes up to daily candles and overwrite the daily candle table."""
    return TableStore(spark).replace(rollups.daily_candles(candles(spark, data_dir)), DAILY_TABLE)


def run_build_daily_trading_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade, volume and turnover totals and means; overwrites the daily trading table."""
    return TableStore(spark).replace(rollups.daily_activity(candles(spark, data_dir)), ACTIVITY_TABLE)


def run_build_technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands, volatility and RSI per pair-day; overwrites the technical indicator table."""
    return TableStore(spark).replace(indicators.technical_indicators(candles(spark, data_dir)), INDICATOR_TABLE)


def run_build_monthly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly correlations of the five batch pairs; overwrites the monthly correlation table."""
    pairs = correlation.BATCH_PAIRS
    daily = rollups.daily_candles(candles(spark, data_dir, pairs=pairs))
    return TableStore(spark).replace(correlation.listed_correlation(daily, pairs), CORRELATION_TABLE)


def run_daily_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean closes with one row per date and one column for each of the five batch pairs."""
    pairs = correlation.BATCH_PAIRS
    return correlation.price_matrix(rollups.daily_candles(candles(spark, data_dir, pairs=pairs)), pairs)


def refresh_tables(raw: DataFrame, store: TableStore, run_id: str | None = None) -> dict[str, DataFrame]:
    """Rebuild the five historical tables from raw candle rows, each replaced atomically.

    The minute table is written first and every later table is computed from
    the stored copy, so the deduplicating shuffle runs once and each later job
    starts from a short lineage. Both daily tables come from one aggregate over
    the stored minute table, kept in the shared checkpoint folder; indicators and
    correlations start from the stored daily table.
    """
    run_id = run_id or new_run_id()
    minute = load_minute_candles(raw, store, run_id)
    checkpoint_root(store.spark)
    rollup = rollups.daily_rollup(minute).checkpoint()
    daily = store.replace(rollup.select(*rollups.DAILY_CANDLE_COLUMNS), DAILY_TABLE, run_id)
    activity = store.replace(rollup.select(*rollups.ACTIVITY_COLUMNS), ACTIVITY_TABLE, run_id)
    ind = store.replace(indicators.technical_indicators(minute, daily), INDICATOR_TABLE, run_id)
    corr = store.replace(
        correlation.listed_correlation(daily, correlation.BATCH_PAIRS),
        CORRELATION_TABLE,
        run_id,
    )
    tables = {
        MINUTE_TABLE: minute,
        DAILY_TABLE: daily,
        ACTIVITY_TABLE: activity,
        INDICATOR_TABLE: ind,
        CORRELATION_TABLE: corr,
    }
    # Analysts query the fresh tables by name with spark.sql.
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, as one job over the stored tables."""
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five historical tables in one run and report their sizes."""
    return table_sizes(refresh_tables(candle_rows(spark, data_dir), TableStore(spark)))


# Validation -----------------------------------------------------------------------------------


def run_candle_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-minutes of the candle files holding more than one distinct row."""
    return candle_files.candle_key_conflicts(candle_rows(spark, data_dir))


def run_candle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes present, missing and the longest gap for every pair-day of clean candles."""
    return candle_files.candle_coverage(candles(spark, data_dir))


def run_candle_listing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's candle span against its listing in the pair registry."""
    return candle_files.listing_check(candles(spark, data_dir), table(spark, data_dir, "pair_registry"))


def run_candle_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows without time, repeats, conflicting minutes and time range per candle file."""
    return candle_files.candle_file_summary(candle_rows(spark, data_dir))


# Indicators -----------------------------------------------------------------------------------


def run_minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of each minute close against the pair's previous candle."""
    return indicators.minute_returns(candles(spark, data_dir)).drop("date")


def run_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of each daily close against the pair's previous trading day."""
    return indicators.daily_returns(rollups.daily_candles(candles(spark, data_dir)))


def run_daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of each pair-day's minute returns."""
    return indicators.daily_volatility(candles(spark, data_dir))


def run_daily_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI per pair and day over 14 daily rows."""
    return indicators.rsi(rollups.daily_candles(candles(spark, data_dir)))


def run_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands over 21 daily rows, as the batch jobs compute them."""
    return indicators.bollinger_bands(rollups.daily_candles(candles(spark, data_dir)), rows=21)


def run_bollinger_bands_20_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands over the textbook 20 daily rows."""
    return indicators.bollinger_bands(rollups.daily_candles(candles(spark, data_dir)), rows=20)


def _daily_and_indicators(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    minute = candles(spark, data_dir)
    daily = rollups.daily_candles(minute)
    return daily, indicators.technical_indicators(minute, daily)


def run_bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a pair closed strictly outside its bands."""
    daily, ind = _daily_and_indicators(spark, data_dir)
    return reports.bollinger_breakouts(daily, ind)


def run_daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candle, activity totals and indicators in one row per pair-day."""
    minute = candles(spark, data_dir)
    rollup = rollups.daily_rollup(minute)
    ind = indicators.technical_indicators(minute, rollup)
    return reports.daily_market_summary(
        rollup.select(*rollups.DAILY_CANDLE_COLUMNS), rollup.select(*rollups.ACTIVITY_COLUMNS), ind
    )


# Correlation ----------------------------------------------------------------------------------


def _all_pairs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    n_pairs = candle_rows(spark, data_dir).select("source_file").distinct().count()
    return correlation.monthly_correlation(rollups.daily_candles(candles(spark, data_dir)), blocks=correlation.block_count(n_pairs))


def run_monthly_correlation_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly correlation for every couple of pairs in the candle files."""
    return _all_pairs_correlation(spark, data_dir)


def run_quarterly_correlation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly mean correlation and its change, for the five batch pairs."""
    pairs = correlation.BATCH_PAIRS
    daily = rollups.daily_candles(candles(spark, data_dir, pairs=pairs))
    return correlation.quarterly_correlation_change(correlation.listed_correlation(daily, pairs))


def run_quarterly_correlation_change_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly mean correlation and its change, for every couple of pairs."""
    return correlation.quarterly_correlation_change(_all_pairs_correlation(spark, data_dir))


# Reports --------------------------------------------------------------------------------------


def run_yearly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest price of every pair per calendar year."""
    return reports.yearly_high_low(rollups.daily_candles(candles(spark, data_dir)))


def run_yearly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly turnover in millions of dollars over USDT-quoted pairs."""
    return reports.yearly_turnover(rollups.daily_activity(candles(spark, data_dir)))


def run_market_turnover_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly turnover of all markets in millions of dollars, converted at the price of the time."""
    return prices.turnover_in_dollars(candles(spark, data_dir))


def run_rsi_trade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of buying at a low RSI and selling at a high one, per pair."""
    return reports.rsi_trades(*_daily_and_indicators(spark, data_dir))


def run_yearly_turnover_by_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly turnover in millions per quote asset."""
    return reports.yearly_turnover_by_quote(rollups.daily_activity(candles(spark, data_dir)))


def run_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-row moving average of daily volume and whether it rose."""
    return reports.volume_trend(rollups.daily_activity(candles(spark, data_dir)))


def run_volume_spike_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume spikes after 2019-01-01 and the close change up to the pair's next spike."""
    minute = candles(spark, data_dir, since=utc_midnight(2019, 1, 2))
    return reports.volume_spike_impact(minute, next_row="matching")


def run_volume_spike_impact_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume spikes after 2019-01-01 and the close change to the very next candle."""
    minute = candles(spark, data_dir, since=utc_midnight(2019, 1, 2))
    return reports.volume_spike_impact(minute, next_row="adjacent")


def run_rsi_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with RSI above 70 from 2020 on, with the next such day's close and volume."""
    daily, ind = _daily_and_indicators(spark, data_dir)
    return reports.rsi_follow_through(daily, ind, above=70.0, next_row="matching")


def run_rsi_follow_through_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with RSI above 70 from 2020 on, with the following day's close and volume."""
    daily, ind = _daily_and_indicators(spark, data_dir)
    return reports.rsi_follow_through(daily, ind, above=70.0, next_row="adjacent")


def run_rsi_follow_through_oversold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with RSI below 30 from 2020 on, with the next such day's close and volume."""
    daily, ind = _daily_and_indicators(spark, data_dir)
    return reports.rsi_follow_through(daily, ind, above=None, below=30.0, next_row="matching")


def run_candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute candle labelled Hammer, Shooting Star or None."""
    return patterns.candle_patterns(candles(spark, data_dir))


def run_monthly_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Hammer and Shooting Star counts for BTC-USDT from 2018 on."""
    minute = candles(spark, data_dir, pairs=["BTC-USDT"], since=utc_midnight(2018))
    return patterns.monthly_pattern_counts(minute, pair="BTC-USDT", from_year=2018)


def run_monthly_pattern_counts_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Hammer and Shooting Star counts for every pair from 2018 on."""
    minute = candles(spark, data_dir, since=utc_midnight(2018))
    return patterns.monthly_pattern_counts(minute, pair=None, from_year=2018)


def run_pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the price did within the hour after each candle pattern, for every pair."""
    return patterns.pattern_outcomes(candles(spark, data_dir))


def run_busy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC-USDT days with more than 1.5 times the month's mean daily trade count."""
    activity = rollups.daily_activity(candles(spark, data_dir, pairs=["BTC-USDT"]))
    return reports.busy_days(activity, pair="BTC-USDT", factor=1.5)


def run_busy_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For BTC-USDT, the number of days per month above twice the month's mean trade count."""
    activity = rollups.daily_activity(candles(spark, data_dir, pairs=["BTC-USDT"]))
    return reports.busy_day_counts(activity, pair="BTC-USDT", factor=2.0)


def _pair_indicators(spark: SparkSession, data_dir: str, pair: str | None) -> DataFrame:
    minute = candles(spark, data_dir, pairs=None if pair is None else [pair])
    return indicators.technical_indicators(minute)


def run_lowest_rsi_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five months with the lowest mean RSI for BTC-USDT."""
    return reports.lowest_rsi_months(_pair_indicators(spark, data_dir, "BTC-USDT"), pair="BTC-USDT")


def run_lowest_rsi_months_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair, the five months with the lowest mean RSI."""
    return reports.lowest_rsi_months(_pair_indicators(spark, data_dir, None), pair=None)


def run_lowest_rsi_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dates since 2020 with the lowest trailing 14-day mean RSI for BTC-USDT."""
    return reports.lowest_rsi_periods(_pair_indicators(spark, data_dir, "BTC-USDT"), pair="BTC-USDT")


def run_lowest_rsi_periods_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair, the five dates since 2020 with the lowest trailing 14-day mean RSI."""
    return reports.lowest_rsi_periods(_pair_indicators(spark, data_dir, None), pair=None)
