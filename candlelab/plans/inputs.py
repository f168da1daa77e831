"""Reading the stored input tables, with filters placed where the scan can use them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.schema import TAGGED_CANDLE_SCHEMA
from candlelab.session import use_utc
from candlelab.sources.candle_files import clean_candles


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def candle_rows(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[str] | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Raw candle rows of all files, concatenated with their ``source_file``.

    ``pairs`` becomes a filter on the file name and ``since`` one on
    ``open_time``; both are pushed into the Parquet scan.
    """
    use_utc(spark)
    # The concatenated candle files carry the declared file schema plus the file name.
    raw = spark.read.schema(TAGGED_CANDLE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/candle_files.parquet")
    if pairs is not None:
        raw = raw.where(F.col("source_file").isin([f"{p}.parquet" for p in pairs]))
    if since is not None:
        raw = raw.where(F.col("open_time") >= F.lit(since))
    return raw


def candles(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[str] | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Clean minute candles, unique on ``(pair_id, open_time)``."""
    return clean_candles(candle_rows(spark, data_dir, pairs, since))


def utc_midnight(year: int, month: int = 1, day: int = 1) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)
