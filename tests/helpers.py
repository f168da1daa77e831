"""Small input builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelab import session
from candlelab.schema import TAGGED_CANDLE_SCHEMA


def candle_rows(spark: SparkSession, rows: list[tuple], pair: str = "BTC-USDT") -> DataFrame:
    """Raw candle rows (open_time, open, high, low, close, volume[, trades, turnover]) of one pair file."""
    full = []
    for r in rows:
        t, o, h, lo, c, v = r[:6]
        trades = r[6] if len(r) > 6 else 1
        turnover = r[7] if len(r) > 7 else (v * c if v is not None and c is not None else None)
        full.append((f"{pair}.parquet", t, o, h, lo, c, v, turnover, trades, None, None))
    return spark.createDataFrame(full, TAGGED_CANDLE_SCHEMA)


def minute(day: dt.datetime, m: int) -> dt.datetime:
    return day + dt.timedelta(minutes=m)


def daily_closes(spark: SparkSession, closes: list[float | None], start: dt.date = dt.date(2020, 1, 1), pair: str = "A-USDT") -> DataFrame:
    """A daily table with consecutive dates and the given closes."""
    rows = [(pair, start + dt.timedelta(days=i), c, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "pair_id string, date date, daily_close double, daily_average double")


def mount_warehouse(spark, folder, monkeypatch) -> None:
    """Let ``spark`` look like a cluster's session that keeps tables and checkpoints in plain folders under ``folder``."""
    settings = {"spark.sql.warehouse.dir": f"file:{folder}/warehouse", "spark.checkpoint.dir": f"{folder}/checkpoints"}
    monkeypatch.setattr(session, "_conf", lambda _, key: settings.get(key))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
