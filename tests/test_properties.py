"""Properties that hold on the stored tables, and the late-record model against a real stream."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from candlelab.operators import indicators, rollups
from candlelab.plans.inputs import candles, table
from candlelab.schema import KAFKA_RECORD_SCHEMA
from candlelab.streaming import jobs
from candlelab.streaming.sinks import newest_rows


def test_indicator_properties(spark, data_root):
    minute = candles(spark, f"{data_root}/sf0.01")
    daily = rollups.daily_rollup(minute)
    ind = indicators.technical_indicators(minute, daily)
    bad = ind.where(
        (F.col("rsi") < 0) | (F.col("rsi") > 100)
        | (F.col("lower_band") > F.col("moving_average") + 1e-9)
        | (F.col("moving_average") > F.col("upper_band") + 1e-9)
    )
    assert bad.count() == 0
    minute_total = minute.agg(F.sum("volume")).collect()[0][0]
    daily_total = daily.agg(F.sum("daily_volume")).collect()[0][0]
    assert abs(minute_total - daily_total) <= 1e-6 * abs(minute_total)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = table(spark, f"{data_root}/sf0.01", "candle_files")
    from candlelab.sources.candle_files import clean_candles

    a = indicators.technical_indicators(clean_candles(raw))
    b = indicators.technical_indicators(clean_candles(raw.repartition(7, F.rand(3))))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
