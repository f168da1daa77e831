"""Feed envelopes, producer routing and topic record decoding."""

from __future__ import annotations

import json

from candlelab.sources import feed


def _envelope(**kline) -> str:
    k = {"t": 1704067200000, "o": "100.0", "h": "102.0", "l": "99.5", "c": "101.0", "v": "4.0", "n": 7, "q": "404.0", "V": "1.0", "Q": "101.0"}
    k.update(kline)
    return json.dumps({"stream": "btcusdt@kline_1m", "data": {"E": 1704067202000, "s": "BTCUSDT", "k": k}})


def _messages(spark, payloads):
    import datetime as dt

    rows = [(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "capture_seq bigint, received_at timestamp, payload string")


def test_normalize_accepts_quoted_and_bare_numbers_and_rejects_the_rest(spark):
    payloads = [
        _envelope(),
        _envelope(o=100.0, v=4),
        "oops",
        json.dumps({"data": {"E": 1, "s": "BTCUSDT"}}),  # no kline
        _envelope()[:40],  # cut short
        _envelope(c=None),
        _envelope(c="1,5"),
        _envelope(n="7"),  # trade count must be an integer
        json.dumps({"result": None, "id": 1}),  # subscription reply
        _envelope(x="y" * 5000),  # extra keys are ignored
    ]
    msgs = _messages(spark, payloads)
    good = feed.normalize_feed(msgs).orderBy("capture_seq").collect()
    assert [r.capture_seq for r in good] == [0, 1, 9]
    assert good[0].volume == 4.0 and good[0].taker_buy_base_asset_volume == 1.0 and good[0].quote_asset_volume == 404.0
    assert good[1].open == 100.0 and good[0].number_of_trades == 7
    bad = [r.capture_seq for r in feed.feed_rejects(msgs).collect()]
    assert sorted(bad) == [2, 3, 4, 5, 6, 7, 8]


def test_routing_falls_back_or_drops(spark):
    msgs = _messages(spark, [_envelope(), json.dumps(json.loads(_envelope()) | {"data": json.loads(_envelope())["data"] | {"s": "FOOUSDT"}})])
    registry = spark.createDataFrame(
        [("BTC-USDT", "BTCUSDT", "BTC", "USDT", "btc-usdt"), ("FOO-USDT", "FOOUSDT", "FOO", "USDT", None)],
        "pair_id string, symbol string, base_asset string, quote_asset string, topic string",
    )
    routed = {r.capture_seq: r for r in feed.route_candles(msgs, registry).collect()}
    assert routed[1].topic == "btc-usdt" and routed[1].key == "1704067202000"
    value = json.loads(routed[0].value)
    assert value == {
        "open_time": 1704067200000, "open": 100.0, "high": 102.0, "close": 101.0, "low": 99.5, "volume": 4.0,
        "num_trades": 7, "quote_asset_volume": 404.0, "taker_base_asset_volume": 1.0, "taker_quote_asset_volume": 101.0,
    }
    known = feed.route_candles(msgs, registry, default_topic=None).collect()
    assert [r.capture_seq for r in known] == [0]
    unrouted = feed.unrouted_symbols(feed.normalize_feed(msgs), registry).collect()
    assert [(r.symbol, r.listed, r.messages) for r in unrouted] == [("FOOUSDT", True, 1)]
