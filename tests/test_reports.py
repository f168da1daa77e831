"""Hand-worked cases for the reports, patterns and correlations."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from candlelab.operators import correlation, patterns, reports
from candlelab.operators.prices import latest_earlier
from candlelab.sources.candle_files import clean_candles
from tests.conftest import utc
from tests.helpers import candle_rows, daily_closes


def test_volume_trend(spark):
    act = spark.createDataFrame(
        [("A-USDT", dt.date(2020, 1, d), v) for d, v in [(1, 10.0), (2, 20.0), (3, 15.0)]],
        "pair_id string, date date, total_trade_volume double",
    )
    r = reports.volume_trend(act).collect()
    assert [x.moving_avg_volume for x in r] == [10.0, 15.0, 15.0]
    assert [x.volume_trend for x in r] == ["Not Increasing", "Increasing", "Not Increasing"]


def _spike_candles(spark):
    t = utc(2020, 3, 1, 0, 0)
    vols = [10.0, 1.0, 1.0, 1.0, 1.0, 10.0]
    closes = [100.0, 101.0, 102.0, 103.0, 104.0, 110.0]
    rows = [(t + dt.timedelta(minutes=i), c, c, c, c, v) for i, (v, c) in enumerate(zip(vols, closes))]
    return clean_candles(candle_rows(spark, rows))


def test_volume_spikes_matching_and_adjacent(spark):
    c = _spike_candles(spark)
    m = reports.volume_spike_impact(c).orderBy("open_time").collect()
    assert [None if x.price_change is None else round(x.price_change, 6) for x in m] == [0.1, None]
    a = reports.volume_spike_impact(c, next_row="adjacent").orderBy("open_time").collect()
    assert [None if x.price_change is None else round(x.price_change, 6) for x in a] == [0.01, None]


def test_next_spike_found_on_a_later_day(spark):
    t = utc(2020, 3, 1, 0, 0)
    rows = [
        (t, 100.0, 100.0, 100.0, 100.0, 10.0),
        (t + dt.timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, 1.0),
        (t + dt.timedelta(minutes=2), 1.0, 1.0, 1.0, 1.0, 1.0),
        (t + dt.timedelta(days=2), 1.0, 1.0, 1.0, 1.0, 1.0),
        (t + dt.timedelta(days=2, minutes=1), 1.0, 1.0, 1.0, 1.0, 1.0),
        (t + dt.timedelta(days=2, minutes=2), 150.0, 150.0, 150.0, 150.0, 10.0),
    ]
    r = reports.volume_spike_impact(clean_candles(candle_rows(spark, rows))).orderBy("open_time").collect()
    assert [None if x.price_change is None else round(x.price_change, 6) for x in r] == [0.5, None]


def test_rsi_follow_through(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    daily = spark.createDataFrame(
        [("A-USDT", d, c, 1.0) for d, c in zip(days, [10.0, 20.0, 30.0])],
        "pair_id string, date date, daily_close double, daily_volume double",
    )
    ind = spark.createDataFrame([("A-USDT", d, r) for d, r in zip(days, [75.0, 70.0, 80.0])], "pair_id string, date date, rsi double")
    m = reports.rsi_follow_through(daily, ind).orderBy("date").collect()
    assert [(x.date.day, x.next_close) for x in m] == [(1, 30.0), (3, None)]
    a = reports.rsi_follow_through(daily, ind, next_row="adjacent").orderBy("date").collect()
    assert [(x.date.day, x.next_close) for x in a] == [(1, 20.0), (3, None)]
    low = reports.rsi_follow_through(daily, ind, above=None, below=72.0).collect()
    assert [x.date.day for x in low] == [2]


def test_candle_patterns(spark):
    t = utc(2020, 1, 1, 0, 0)
    rows = [
        (t, 10.0, 11.0, 5.0, 11.0, 1.0),
        (t + dt.timedelta(minutes=1), 11.0, 16.0, 10.0, 10.0, 1.0),
        (t + dt.timedelta(minutes=2), 10.0, 10.0, 10.0, 10.0, 0.0),
        (t + dt.timedelta(minutes=3), 10.0, 11.0, 6.0, 11.0, 1.0),
        (t + dt.timedelta(minutes=4), None, 11.0, 6.0, 11.0, 1.0),
    ]
    r = patterns.candle_patterns(clean_candles(candle_rows(spark, rows))).orderBy("open_time").collect()
    assert [x.pattern for x in r] == ["Hammer", "Shooting Star", "Hammer", "None", "None"]
    assert r[-1].body_size is None
    counts = patterns.monthly_pattern_counts(clean_candles(candle_rows(spark, rows))).collect()
    assert [(c.hammer_count, c.shooting_star_count, c.month_start) for c in counts] == [(2, 1, dt.date(2020, 1, 1))]


def test_busy_days(spark):
    act = spark.createDataFrame(
        [("BTC-USDT", dt.date(2020, 1, d), n) for d, n in [(1, 10), (2, 10), (3, 10), (4, 20)]],
        "pair_id string, date date, total_num_trades long",
    )
    r = reports.busy_days(act).collect()
    assert [(x.date.day, x.avg_month_trades) for x in r] == [(4, 12.5)]
    assert reports.busy_day_counts(act).collect()[0].busy_day_count == 0


def test_lowest_rsi_periods_use_calendar_days(spark):
    ind = spark.createDataFrame(
        [("BTC-USDT", dt.date(2020, 1, d), r) for d, r in [(1, 1.0), (14, 3.0), (15, 5.0)]],
        "pair_id string, date date, rsi double",
    )
    r = reports.lowest_rsi_periods(ind).orderBy("date").collect()
    assert [x.avg_rsi for x in r] == [1.0, 2.0, 4.0]
    per_pair = reports.lowest_rsi_periods(ind, pair=None, k=2).collect()
    assert [(x.rank, x.avg_rsi) for x in sorted(per_pair, key=lambda x: x.rank)] == [(1, 1.0), (2, 2.0)]


def test_bollinger_breakout_after_flat_run(spark):
    from candlelab.operators import indicators

    daily = daily_closes(spark, [100.0] * 20 + [121.0])
    bands = indicators.bollinger_bands(daily)
    out = reports.bollinger_breakouts(daily, bands).collect()
    assert len(out) == 1 and out[0].upper_band == pytest.approx(110.165151, abs=1e-6)


def test_monthly_correlation_guards_constant_series(spark):
    rows = []
    series = {"A": [1, 2, 3], "B": [2, 4, 6], "C": [3, 2, 1], "D": [5, 5, 5]}
    for pair, xs in series.items():
        rows += [(pair, dt.date(2020, 1, i + 1), float(x)) for i, x in enumerate(xs)]
    daily = spark.createDataFrame(rows, "pair_id string, date date, daily_average double")
    got = {(r.pair_id1, r.pair_id2): round(r.correlation, 6) for r in correlation.monthly_correlation(daily).collect()}
    assert got == {("A", "B"): 1.0, ("A", "C"): -1.0, ("B", "C"): -1.0}
    ordered = correlation.monthly_correlation(daily, ["C", "A"]).collect()
    assert [(r.pair_id1, r.pair_id2) for r in ordered] == [("C", "A")]


def test_quarterly_change(spark):
    monthly = spark.createDataFrame(
        [(2019, 10, "A", "B", 0.2), (2019, 11, "A", "B", 0.4), (2019, 12, "A", "B", 0.6), (2020, 1, "A", "B", 0.9)],
        "year int, month int, pair_id1 string, pair_id2 string, correlation double",
    )
    q = correlation.quarterly_correlation_change(monthly).orderBy("year", "quarter").collect()
    assert [(round(x.avg_quarter_correlation, 6), round(x.correlation_change, 6)) for x in q] == [(0.4, 0.0), (0.9, 0.5)]


def test_rsi_trades_hold_one_position_and_leave_the_last_open(spark):
    values = [(80, 1.0), (20, 10.0), (10, 5.0), (50, 6.0), (75, 15.0), (90, 20.0), (25, 0.0), (29, 8.0), (30, 9.0), (70, 9.0)]
    days = [("A-USDT", dt.date(2020, 1, i), close, float(rsi)) for i, (rsi, close) in enumerate(values, 1)]
    table = spark.createDataFrame(days, "pair_id string, date date, daily_close double, rsi double")
    got = [tuple(r) for r in reports.rsi_trades(table, table).orderBy("buy_date").collect()]
    assert got == [
        ("A-USDT", dt.date(2020, 1, 2), 10.0, dt.date(2020, 1, 5), 15.0, 0.5),
        ("A-USDT", dt.date(2020, 1, 8), 8.0, None, None, None),
    ]


def test_latest_earlier_price_matches_a_plain_search(spark):
    rng = random.Random(2)
    start = dt.datetime(2020, 1, 1)

    def times(n):
        return sorted({(rng.choice("ab"), start + dt.timedelta(hours=rng.randrange(24 * 40))) for _ in range(n)})

    prices = [(k, t, float(i)) for i, (k, t) in enumerate(times(30))]
    rows = [(k, t, i) for i, (k, t) in enumerate(times(300))]
    got = latest_earlier(spark.createDataFrame(rows, "key string, at timestamp, n long"), spark.createDataFrame(prices, "key string, at timestamp, price double"), "key", "at", "price")
    expected = {n: max(((pt, p) for pk, pt, p in prices if pk == k and pt <= t), default=(None, None))[1] for k, t, n in rows}
    assert {r.n: r.price for r in got.collect()} == expected
