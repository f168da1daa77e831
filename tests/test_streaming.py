"""Live jobs as streams: stream equals batch, late rows, restarts and retried batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from candlelab.plans import live
from candlelab.schema import FEED_MESSAGE_SCHEMA, KAFKA_RECORD_SCHEMA
from candlelab.streaming import jobs
from candlelab.streaming.sinks import newest_rows, write_batch
from tests.conftest import sorted_rows

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _record(offset: int, open_min: int, close: float, tq: float = 1.0, topic: str = "btc-usdt", second: int = 1):
    open_ms = int((BASE + dt.timedelta(minutes=open_min)).timestamp() * 1000)
    value = {"open_time": open_ms, "open": close, "high": close, "close": close, "low": close, "volume": 1.0,
             "num_trades": 3, "quote_asset_volume": close, "taker_base_asset_volume": 0.5, "taker_quote_asset_volume": tq}
    key = str(open_ms + second * 1000).encode()
    return (key, json.dumps(value).encode(), topic, 0, offset, BASE + dt.timedelta(minutes=open_min, seconds=second), 0)


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/batch={i:03d}")


def test_retried_batch_replaces_its_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], "k int, v double")
    path = str(tmp_path / "t")
    write_batch(df, path, 7)
    write_batch(df, path, 7)
    write_batch(df.withColumn("v", F.lit(3.0)), path, 8)
    stored = spark.read.parquet(path)
    assert stored.count() == 2
    assert newest_rows(stored, ["k"]).collect()[0].v == 3.0


def test_producer_restart_neither_loses_nor_repeats(spark, tmp_path):
    from candlelab.schema import FEED_MESSAGE_SCHEMA

    def envelope(symbol, e):
        k = {"t": 1704067200000, "o": "1.0", "h": "1.0", "l": "1.0", "c": "1.0", "v": "1.0", "n": 1, "q": "1.0", "V": "1.0", "Q": "1.0"}
        return json.dumps({"data": {"E": e, "s": symbol, "k": k}})

    src = tmp_path / "feed"
    registry = spark.createDataFrame([("BTCUSDT", "btc-usdt")], "symbol string, topic string")
    first = [(0, BASE, envelope("BTCUSDT", 1)), (1, BASE, "cut {"), (2, BASE, envelope("FOOUSDT", 2))]
    spark.createDataFrame(first, FEED_MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "a"))

    def run():
        stream = spark.readStream.schema(FEED_MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src))
        jobs.start_feed_producer(stream, registry, str(tmp_path / "ck"), str(tmp_path / "out")).awaitTermination()
        return sorted((r.capture_seq, r.topic, r.key) for r in spark.read.parquet(str(tmp_path / "out")).collect())

    assert run() == [(0, "btc-usdt", "1"), (2, "btc-usdt", "2")]
    assert run() == [(0, "btc-usdt", "1"), (2, "btc-usdt", "2")]
    spark.createDataFrame([(3, BASE, envelope("BTCUSDT", 3))], FEED_MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "b"))
    assert run() == [(0, "btc-usdt", "1"), (2, "btc-usdt", "2"), (3, "btc-usdt", "3")]


def test_lookback_alerts_stream_agree_with_batch(spark, data_root, tmp_path):
    from candlelab.plans import live

    data_dir = f"{data_root}/sf0.01"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.start_price_alerts(live.topic_stream(spark, data_dir), out, ck, trigger="available_now", lookback_minutes=5).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = live.run_price_alerts_lookback_5(spark, data_dir)
    # Every streamed alert equals a batch alert; the last minutes of a finite replay stay behind the watermark.
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
    assert streamed.count() >= batch.count() - 10
    assert streamed.count() > 0


def test_live_refresh_restart_adds_no_rows(spark, data_root):
    from candlelab.plans import live

    data_dir = f"{data_root}/sf0.001"
    run = live.LiveRun(spark)
    first = {r.table_name: (r.current_rows, r.stored_rows) for r in live.live_refresh(spark, data_dir, run).collect()}
    again = {r.table_name: (r.current_rows, r.stored_rows) for r in live.live_refresh(spark, data_dir, run).collect()}
    assert first == again
    assert set(first) == {"real_time_statistics_fix", "real_time_volume_stats"}
    assert all(cur > 0 and stored >= cur for cur, stored in first.values())


LIVE_JOBS = [
    "feed_to_topics", "feed_to_topics_known_only", "stream_price_alerts", "stream_taker_surges", "stream_window_statistics",
    "stream_window_turnover", "window_turnover_10_minutes", "live_refresh",
]


def _copy_tables(spark, source, target, parts, keep="true"):
    for name in ("feed_messages", "kafka_candles", "pair_registry"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        (rows if name == "pair_registry" else rows.where(keep)).repartition(parts).write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_live_jobs_read_tables_stored_as_several_files(spark, data_root, tmp_path_factory, name):
    folder = tmp_path_factory.getbasetemp() / "parts"
    if not folder.exists():
        _copy_tables(spark, f"{data_root}/sf0.001", folder, 3)
    job = getattr(live, "run_" + name)
    one, several = job(spark, f"{data_root}/sf0.001"), job(spark, str(folder))
    if name == "live_refresh":
        one, several = one.drop("stored_rows"), several.drop("stored_rows")
    rows = sorted_rows(several.collect())
    assert rows == sorted_rows(one.collect())
    # No price in the small tables moves far enough for an alert.
    assert rows or name == "stream_price_alerts"


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_live_jobs_without_usable_rows(spark, data_root, tmp_path_factory, name):
    folder = tmp_path_factory.getbasetemp() / "none"
    if not folder.exists():
        _copy_tables(spark, f"{data_root}/sf0.001", folder, 1, "false")
        messages = [(1, BASE, "cut {")]
        records = [(b"1", b"cut {", "btc-usdt", 0, 1, BASE, 0)]
        for name_, rows, schema in (("feed_messages", messages, FEED_MESSAGE_SCHEMA), ("kafka_candles", records, KAFKA_RECORD_SCHEMA)):
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}-usable/{name_}.parquet")
        spark.read.parquet(f"{folder}/pair_registry.parquet").write.parquet(f"{folder}-usable/pair_registry.parquet")
    job = getattr(live, "run_" + name)
    columns = job(spark, f"{data_root}/sf0.001").columns
    for data_dir in (str(folder), f"{folder}-usable"):
        got = job(spark, data_dir)
        assert got.columns == columns
        assert all(r.current_rows == 0 for r in got.collect()) if name == "live_refresh" else got.collect() == []


def test_band_breakouts_take_the_latest_earlier_bands_once(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    day = dt.date(2024, 1, 30)
    bands = [("A-USDT", day, 1.0, 2.0), ("A-USDT", day + dt.timedelta(3), 5.0, 6.0), ("B-USDT", day, None, None), ("B-USDT", day - dt.timedelta(9), 1.0, 2.0)]
    indicators = spark.createDataFrame(bands, "pair_id string, date date, lower_band double, upper_band double")
    schema = "capture_seq long, pair_id string, open_time timestamp, close double"

    def run(rows):
        times = [(i, pair, dt.datetime(2024, month, d, 5, tzinfo=dt.timezone.utc), close) for i, pair, month, d, close in rows]
        spark.createDataFrame(times, schema).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        jobs.start_band_breakouts(stream, indicators, out, ck, trigger="available_now").awaitTermination()
        return {r.capture_seq: r.band_date for r in spark.read.parquet(out).collect()}, spark.read.parquet(out).count()

    # On the day of new bands the earlier ones count; B has no bands on its latest day, and C none at all.
    first = [(1, "A-USDT", 1, 30, 9.0), (2, "A-USDT", 2, 2, 5.5), (3, "A-USDT", 2, 3, 5.5), (4, "B-USDT", 2, 1, 9.0), (5, "C-USDT", 2, 1, 9.0)]
    assert run(first) == ({2: day}, 1)
    later = day + dt.timedelta(3)
    assert run([(6, "A-USDT", 12, 1, 7.0), (7, "A-USDT", 12, 1, 6.0)]) == ({2: day, 6: later}, 2)
