"""Candle files: reading per-pair files, cleaning, conflicts and the ingestion report."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from candlelab.schema import CANDLE_FILE_SCHEMA
from candlelab.sources.candle_files import (
    candle_file_summary,
    candle_key_conflicts,
    clean_candles,
    read_candle_files,
)
from tests.conftest import norm, utc
from tests.helpers import candle_rows

ARROW_SCHEMA = pa.schema(
    [("open_time", pa.timestamp("us", tz="UTC"))]
    + [(n, pa.float32()) for n in ["open", "high", "low", "close", "volume", "quote_asset_volume"]]
    + [("number_of_trades", pa.int32())]
    + [(n, pa.float32()) for n in ["taker_buy_base_asset_volume", "taker_buy_quote_asset_volume"]]
)


def test_per_pair_files_round_trip(spark, tmp_path):
    t0 = utc(2024, 1, 1, 0, 0)
    for pair, price in [("BTC-USDT", 100.0), ("ETH-USDT", 10.0)]:
        rows = [(t0 + dt.timedelta(minutes=i), price, price + 1, price - 1, price, 1.0, price, 3, 0.5, price / 2) for i in range(3)]
        table = pa.Table.from_pylist(
            [dict(zip(CANDLE_FILE_SCHEMA.fieldNames(), r)) for r in rows], schema=ARROW_SCHEMA
        )
        pq.write_table(table, str(tmp_path / f"{pair}.parquet"))
    spark.createDataFrame(
        [(t0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1.0)], CANDLE_FILE_SCHEMA
    ).write.parquet(str(tmp_path / "spark" / "ADA-USDT.parquet"))
    both = read_candle_files(spark, [str(tmp_path / "BTC-USDT.parquet"), str(tmp_path / "spark" / "ADA-USDT.parquet")])
    assert {r.source_file for r in both.collect()} == {"BTC-USDT.parquet", "ADA-USDT.parquet"}
    raw = read_candle_files(spark, str(tmp_path), pairs=["BTC-USDT", "ETH-USDT"])
    clean = clean_candles(raw)
    got = {(r.pair_id, r.open) for r in clean.collect()}
    assert got == {("BTC-USDT", 100.0), ("ETH-USDT", 10.0)}
    assert clean.count() == 6
    assert dict(clean.dtypes)["open"] == "double" and dict(clean.dtypes)["number_of_trades"] == "bigint"


def test_clean_drops_null_time_keeps_one_copy_and_drops_conflicts(spark):
    t = utc(2024, 1, 1, 0, 0)
    raw = candle_rows(
        spark,
        [
            (t, 1.0, 2.0, 0.5, 1.5, 3.0),
            (t, 1.0, 2.0, 0.5, 1.5, 3.0),  # exact repeat: kept once
            (t + dt.timedelta(minutes=1), 1.0, 2.0, 0.5, 1.5, 3.0),
            (t + dt.timedelta(minutes=1), 1.0, 2.0, 0.5, 1.6, 3.0),  # revised candle: minute dropped
            (None, 1.0, 2.0, 0.5, 1.5, 3.0),
            (t + dt.timedelta(minutes=2), None, None, None, 0.0, None),  # NULL measures and a zero close stay
            (t + dt.timedelta(minutes=2), None, None, None, 0.0, None),
        ],
    )
    rows = sorted(clean_candles(raw).collect(), key=lambda r: r.open_time)
    assert [norm(r.open_time) for r in rows] == [norm(t), norm(t + dt.timedelta(minutes=2))]
    assert rows[1].open is None and rows[1].close == 0.0


def test_conflicts_and_summary(spark):
    t = utc(2024, 1, 1, 0, 0)
    raw = candle_rows(
        spark,
        [
            (t, 1.0, 2.0, 0.5, 1.5, 3.0),
            (t, 1.0, 2.0, 0.5, 1.5, 3.0),
            (t, 1.0, 2.0, 0.5, None, 3.0),
            (t + dt.timedelta(minutes=1), 1.0, 2.0, 0.5, 1.5, 3.0),
            (t + dt.timedelta(minutes=1), 1.0, 2.0, 0.5, 1.5, 3.0),
            (None, 1.0, 2.0, 0.5, 1.5, 3.0),
        ],
    )
    conflicts = candle_key_conflicts(raw).collect()
    assert [(r.pair_id, norm(r.open_time), r.row_count, r.distinct_rows) for r in conflicts] == [("BTC-USDT", norm(t), 3, 2)]
    s = candle_file_summary(raw).collect()[0]
    assert (s.row_count, s.null_open_time_rows, s.repeated_rows, s.conflicting_minutes) == (6, 1, 2, 1)
    assert norm(s.first_open_time) == norm(t) and norm(s.last_open_time) == norm(t + dt.timedelta(minutes=1))


def test_candle_coverage_counts_gaps_inside_the_day(spark):
    from candlelab.sources.candle_files import candle_coverage

    t = utc(2024, 1, 1, 0, 0)
    rows = [(t + dt.timedelta(minutes=m), 1.0, 1.0, 1.0, 1.0, 1.0) for m in (0, 1, 5, 1439)]
    cov = candle_coverage(clean_candles(candle_rows(spark, rows))).collect()[0]
    assert (cov.minutes_present, cov.minutes_missing, cov.longest_gap_minutes) == (4, 1436, 1433)
    late = candle_coverage(clean_candles(candle_rows(spark, [(t + dt.timedelta(minutes=600), 1.0, 1.0, 1.0, 1.0, 1.0)]))).collect()[0]
    assert late.longest_gap_minutes == 839


def test_listing_check(spark):
    from candlelab.sources.candle_files import listing_check

    t = utc(2020, 1, 5, 0, 0)
    raw = candle_rows(spark, [(t, 1.0, 1.0, 1.0, 1.0, 1.0)]).unionByName(
        candle_rows(spark, [(t, 1.0, 1.0, 1.0, 1.0, 1.0)], pair="NEW-USDT")
    )
    registry = spark.createDataFrame([("BTC-USDT", dt.date(2020, 1, 10))], "pair_id string, listed_on date")
    got = {r.pair_id: (r.registered, r.starts_before_listing) for r in listing_check(clean_candles(raw), registry).collect()}
    assert got == {"BTC-USDT": (True, True), "NEW-USDT": (False, False)}
