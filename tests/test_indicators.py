"""Hand-worked cases for the daily rollup and the indicators."""

from __future__ import annotations

import datetime as dt

import pytest

from candlelab.operators import indicators, rollups
from candlelab.sources.candle_files import clean_candles
from tests.conftest import utc
from tests.helpers import candle_rows, daily_closes


def test_daily_candle_and_activity_ignore_row_order(spark):
    t = utc(2024, 1, 1, 9, 0)
    rows = [
        (t + dt.timedelta(minutes=2), 14.0, 14.0, 7.0, 8.0, 3.0, 6, 24.0),
        (t, 10.0, 12.0, 9.0, 11.0, 1.0, 2, 11.0),
        (t + dt.timedelta(minutes=1), 11.0, 15.0, 10.0, 14.0, 2.0, 4, 28.0),
    ]
    candles = clean_candles(candle_rows(spark, rows).repartition(3))
    d = rollups.daily_rollup(candles).collect()[0]
    assert (d.daily_open, d.daily_close, d.daily_high, d.daily_low, d.daily_average, d.daily_volume) == (10, 8, 15, 7, 11, 6)
    assert (d.total_num_trades, d.avg_num_trades, d.total_trade_volume, d.avg_trade_volume) == (12, 4, 6, 2)
    assert (d.total_quote_asset_volume, d.avg_quote_asset_volume) == (63, 21)


def test_bollinger_frame_is_21_rows(spark):
    b = indicators.bollinger_bands(daily_closes(spark, [float(i) for i in range(1, 22)])).orderBy("date").collect()
    assert b[-1].moving_average == pytest.approx(11.0)
    assert b[-1].lower_band == pytest.approx(-1.409674, abs=1e-6)
    assert b[-1].upper_band == pytest.approx(23.409674, abs=1e-6)
    assert b[0].upper_band is None and b[0].lower_band is None
    twenty = indicators.bollinger_bands(daily_closes(spark, [float(i) for i in range(1, 22)]), rows=20).orderBy("date").collect()
    assert twenty[-1].moving_average == pytest.approx(11.5)


def test_daily_returns_guard_zero_and_first(spark):
    r = indicators.daily_returns(daily_closes(spark, [10.0, 0.0, 5.0])).orderBy("date").collect()
    assert [x.simple_return for x in r] == [None, -1.0, None]


def test_rsi_uses_relative_returns(spark):
    r = indicators.rsi(daily_closes(spark, [100.0, 110.0, 99.0])).orderBy("date").collect()
    assert [round(x.rsi, 6) for x in r] == [100.0, 100.0, 50.0]


def test_rsi_stays_in_range(spark):
    closes = [100.0, 90.0, 95.0, 80.0, 120.0, 60.0, 61.0, None, 70.0, 0.0, 5.0]
    for row in indicators.rsi(daily_closes(spark, closes)).collect():
        assert 0.0 <= row.rsi <= 100.0


def _midnight_candles(spark):
    t = utc(2024, 1, 1, 23, 59)
    rows = [
        (t, 100.0, 100.0, 100.0, 100.0, 1.0),
        (t + dt.timedelta(minutes=1), 110.0, 110.0, 110.0, 110.0, 1.0),
        (t + dt.timedelta(minutes=2), 99.0, 99.0, 99.0, 99.0, 1.0),
    ]
    return clean_candles(candle_rows(spark, rows))


def test_minute_returns_cross_midnight_and_volatility(spark):
    candles = _midnight_candles(spark)
    r = indicators.minute_returns(candles).orderBy("open_time").collect()
    assert [None if x.simple_return is None else round(x.simple_return, 6) for x in r] == [None, 0.1, -0.1]
    v = indicators.daily_volatility(candles).collect()
    assert len(v) == 1 and v[0].date == dt.date(2024, 1, 2)
    assert v[0].volatility == pytest.approx(0.141421, abs=1e-6) and v[0].return_count == 2


def test_technical_indicators_keep_days_with_minute_returns(spark):
    ind = indicators.technical_indicators(_midnight_candles(spark)).collect()
    assert len(ind) == 1
    assert ind[0].date == dt.date(2024, 1, 2)
    assert ind[0].moving_average == pytest.approx(99.5)
    assert ind[0].rsi == pytest.approx(0.0)


def test_minute_returns_use_previous_trading_day(spark):
    t = utc(2024, 1, 1, 12, 0)
    rows = [
        (t, 10.0, 10.0, 10.0, 10.0, 1.0),
        (t + dt.timedelta(days=3), 12.0, 12.0, 12.0, 12.0, 1.0),  # two empty days between
        (t + dt.timedelta(days=3, minutes=5), 6.0, 6.0, 6.0, 6.0, 1.0),
    ]
    r = indicators.minute_returns(clean_candles(candle_rows(spark, rows))).orderBy("open_time").collect()
    assert [x.previous_close for x in r] == [None, 10.0, 12.0]
    assert [x.simple_return for x in r] == [None, pytest.approx(0.2), pytest.approx(-0.5)]


def test_generic_simple_returns_and_price_matrix(spark):
    from candlelab.operators import correlation

    daily = daily_closes(spark, [10.0, 0.0, 5.0])
    r = indicators.simple_returns(daily).orderBy("date").collect()
    assert [x.simple_return for x in r] == [None, -1.0, None]
    m = correlation.price_matrix(daily.unionByName(daily_closes(spark, [1.0], pair="B-USDT")), ["A-USDT", "B-USDT"])
    rows = {x.date.day: (x["A-USDT"], x["B-USDT"]) for x in m.collect()}
    assert rows == {1: (10.0, 1.0), 2: (0.0, None), 3: (5.0, None)}


def test_price_matrix_has_one_column_per_pair(spark):
    import datetime as dt

    from candlelab.operators.correlation import price_matrix

    day = dt.date(2020, 1, 1)
    rows = [("A", day, 1.5), ("B", day, 2.5), ("A", day + dt.timedelta(days=1), 3.0), ("C", day, 9.0)]
    daily = spark.createDataFrame(rows, "pair_id string, date date, daily_average double")
    assert sorted(map(tuple, price_matrix(daily, ["A", "B"]).collect())) == [(day, 1.5, 2.5), (day + dt.timedelta(days=1), 3.0, None)]
