"""Spark operators against plain-Python versions on random input with gaps, repeats and revisions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from candlelab.operators import indicators, reports
from candlelab.schema import TAGGED_CANDLE_SCHEMA
from candlelab.sources.candle_files import clean_candles

UTC = dt.timezone.utc


def _random_raw(seed: int, n: int = 400):
    rng = random.Random(seed)
    start = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(n):
        pair = rng.choice(["AAA-USDT", "BBB-USDT", "CCC-BTC"])
        # Clustered minutes over a few days, with whole days missing.
        day = rng.choice([0, 1, 3, 4, 9])
        minute = rng.choice([0, 1, 2, 3, 720, 721, 1438, 1439, rng.randrange(1440)])
        t = start + dt.timedelta(days=day, minutes=minute)
        close = rng.choice([None, 0.0, 1.0, 2.5, 3.0, 10.0, 11.0])
        volume = rng.choice([None, 0.0, 1.0, 2.0, 50.0])
        row = (f"{pair}.parquet", t, 1.0, 12.0, 0.5, close, volume, None, rng.choice([None, 1, 5]), None, None)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)  # exact repeat
        if rng.random() < 0.05:
            rows.append(row[:5] + (99.0,) + row[6:])  # revised close
    rows.append(("AAA-USDT.parquet", None, 1.0, 1.0, 1.0, 1.0, 1.0, None, 1, None, None))
    return rows


def _clean_python(rows):
    groups: dict = {}
    for r in rows:
        if r[1] is None:
            continue
        groups.setdefault((r[0][: -len(".parquet")], r[1]), set()).add(r)
    return {k: next(iter(v)) for k, v in groups.items() if len(v) == 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clean_minute_returns_and_spikes_match_python(spark, seed):
    rows = _random_raw(seed)
    clean_py = _clean_python(rows)
    raw = spark.createDataFrame(rows, TAGGED_CANDLE_SCHEMA).repartition(5)
    candles = clean_candles(raw)
    got_keys = {(r.pair_id, r.open_time.replace(tzinfo=UTC) if r.open_time.tzinfo is None else r.open_time) for r in candles.collect()}
    assert got_keys == set(clean_py)

    by_pair: dict = {}
    for (pair, t), r in sorted(clean_py.items()):
        by_pair.setdefault(pair, []).append((t, r[5], r[6]))

    expected_returns = {}
    for pair, series in by_pair.items():
        prev = None
        for i, (t, close, _) in enumerate(series):
            prev = series[i - 1][1] if i else None
            ret = None if close is None or prev is None or prev == 0 else (close - prev) / prev
            expected_returns[(pair, t)] = (prev, ret)
    got_returns = {}
    for r in indicators.minute_returns(candles).collect():
        t = r.open_time.replace(tzinfo=UTC)
        got_returns[(r.pair_id, t)] = (r.previous_close, r.simple_return)
    assert _same(got_returns, expected_returns)

    expected_spikes = {}
    for pair, series in by_pair.items():
        per_day: dict = {}
        for t, _, v in series:
            if v is not None:
                per_day.setdefault(t.date(), []).append(v)
        spikes = [
            (t, c) for t, c, v in series
            if v is not None and t.date() in per_day and v > 2 * (sum(per_day[t.date()]) / len(per_day[t.date()]))
        ]
        for i, (t, c) in enumerate(spikes):
            nxt = spikes[i + 1][1] if i + 1 < len(spikes) else None
            expected_spikes[(pair, t)] = None if c is None or c == 0 or nxt is None else (nxt - c) / c
    got_spikes = {
        (r.pair_id, r.open_time.replace(tzinfo=UTC)): r.price_change
        for r in reports.volume_spike_impact(candles, after="2019-12-01").collect()
    }
    assert _same(got_spikes, expected_spikes)


def _same(a: dict, b: dict) -> bool:
    if a.keys() != b.keys():
        return False
    for k in a:
        x, y = a[k], b[k]
        xs, ys = (x, y) if isinstance(x, tuple) else ((x,), (y,))
        for p, q in zip(xs, ys):
            if (p is None) != (q is None) or (p is not None and abs(p - q) > 1e-9):
                return False
    return True


def _pearson(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    sxx = sum((a - mx) ** 2 for a in xs)
    syy = sum((b - my) ** 2 for b in ys)
    return sxy / (sxx * syy) ** 0.5


def test_monthly_correlation_blocks_match_python(spark):
    from candlelab.operators import correlation

    rng = random.Random(5)
    pairs = [f"P{i:02d}-USDT" for i in range(12)]
    rows = []
    for pair in pairs:
        flat = pair in ("P03-USDT", "P07-USDT")
        for day in range(1, 60):
            if rng.random() < 0.3:
                continue  # missing day
            value = 5.0 if flat else round(rng.uniform(1, 100), 2)
            rows.append((pair, dt.date(2021, 1, 1) + dt.timedelta(days=day), value))
    daily = spark.createDataFrame(rows, "pair_id string, date date, daily_average double")
    series: dict = {}
    for pair, d, v in rows:
        series.setdefault((d.year, d.month, pair), {})[d] = v
    expected = {}
    for (y, m, p) in series:
        for q in pairs:
            if q <= p or (y, m, q) not in series:
                continue
            common = sorted(set(series[(y, m, p)]) & set(series[(y, m, q)]))
            xs = [series[(y, m, p)][d] for d in common]
            ys = [series[(y, m, q)][d] for d in common]
            if len(common) >= 2 and len(set(xs)) > 1 and len(set(ys)) > 1:
                expected[(y, m, p, q)] = _pearson(xs, ys)
    for blocks in (1, 4):
        got = {(r.year, r.month, r.pair_id1, r.pair_id2): r.correlation for r in correlation.monthly_correlation(daily, blocks=blocks).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    ordered = correlation.monthly_correlation(daily, pairs=["P05-USDT", "P01-USDT"], blocks=3).collect()
    assert {(r.pair_id1, r.pair_id2) for r in ordered} == {("P05-USDT", "P01-USDT")}


def test_feed_acceptance_matches_python_on_random_envelopes(spark):
    import json
    import re

    from candlelab.schema import FEED_KLINE_FIELDS, FEED_MESSAGE_SCHEMA
    from candlelab.sources import feed

    decimal = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
    rng = random.Random(17)
    good_numbers = [1, 0, -2, 1.25, "1.25", "-0.5", ".5", "1e3", 2**64]
    bad_numbers = ["abc", "", " 1", None, True, [1], {"x": 1}]
    good_integers = [1704067200000, 7, -1]
    bad_integers = ["7", 7.5, None, True, 2**64]

    def pick(good, bad):
        return rng.choice(good) if rng.random() < 0.93 else rng.choice(bad)

    payloads, expected = [], []
    for i in range(300):
        k = {"t": pick(good_integers, bad_integers), "n": pick(good_integers, bad_integers)}
        for key, _ in FEED_KLINE_FIELDS:
            k[key] = pick(good_numbers, bad_numbers)
        for key in list(k):
            if rng.random() < 0.01:
                del k[key]
        data = {"E": pick(good_integers, bad_integers), "s": pick(["BTCUSDT"], [5, None]), "k": k}
        if rng.random() < 0.05:
            data["k"] = [1, 2]
        env = {"stream": "x", "data": data}
        text = json.dumps(env)
        if rng.random() < 0.05:
            text = text[:-3]  # cut short
        payloads.append(text)

        def is_int(v):
            return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63

        def is_num(v):
            if isinstance(v, bool) or v is None:
                return False
            if isinstance(v, (int, float)):
                return True
            return isinstance(v, str) and decimal.fullmatch(v) is not None

        try:
            d = json.loads(text)["data"]
            kk = d["k"]
            ok = (
                is_int(d.get("E")) and isinstance(d.get("s"), str) and isinstance(kk, dict)
                and is_int(kk.get("t")) and is_int(kk.get("n"))
                and all(is_num(kk.get(key)) for key, _ in FEED_KLINE_FIELDS)
            )
        except (ValueError, KeyError, TypeError):
            ok = False
        expected.append(ok)
    msgs = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)], FEED_MESSAGE_SCHEMA)
    accepted = {r.capture_seq for r in feed.normalize_feed(msgs).collect()}
    rejected = {r.capture_seq for r in feed.feed_rejects(msgs).collect()}
    assert accepted == {i for i, ok in enumerate(expected) if ok}
    assert rejected == {i for i, ok in enumerate(expected) if not ok}
    assert accepted  # some envelopes pass
