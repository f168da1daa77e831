"""Declared schemas of the inputs and the column names of the candle record."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One Parquet file per pair, named BASE-QUOTE.parquet; the pair is only in the name.
CANDLE_FILE_SCHEMA = StructType(
    [
        StructField("open_time", TimestampType(), True),
        StructField("open", FloatType(), True),
        StructField("high", FloatType(), True),
        StructField("low", FloatType(), True),
        StructField("close", FloatType(), True),
        StructField("volume", FloatType(), True),
        StructField("quote_asset_volume", FloatType(), True),
        StructField("number_of_trades", IntegerType(), True),
        StructField("taker_buy_base_asset_volume", FloatType(), True),
        StructField("taker_buy_quote_asset_volume", FloatType(), True),
    ]
)

# The same rows with the file name kept as a column, as a concatenated table holds them.
TAGGED_CANDLE_SCHEMA = StructType([StructField("source_file", StringType(), False), *CANDLE_FILE_SCHEMA.fields])

# The nine measures of a minute candle, in table order.
PRICE_COLUMNS = ["open", "high", "low", "close"]
MEASURE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
]
MINUTE_COLUMNS = ["pair_id", "open_time", *MEASURE_COLUMNS]

# Columns a Kafka source returns; a file source standing in for it has the same.
KAFKA_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

FEED_MESSAGE_SCHEMA = StructType(
    [
        StructField("capture_seq", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("payload", StringType(), True),
    ]
)

# Fields of a topic record's JSON value: (name, is integer).
TOPIC_VALUE_FIELDS = [
    ("open_time", True),
    ("open", False),
    ("high", False),
    ("low", False),
    ("close", False),
    ("volume", False),
    ("quote_asset_volume", False),
    ("num_trades", True),
    ("taker_base_asset_volume", False),
    ("taker_quote_asset_volume", False),
]

# Feed kline keys and the record fields they fill: one-letter key -> field name.
# v/V and q/Q differ only by case: base and quote volume, then their taker-buy shares.
FEED_KLINE_FIELDS = [
    ("o", "open"),
    ("h", "high"),
    ("l", "low"),
    ("c", "close"),
    ("v", "volume"),
    ("q", "quote_asset_volume"),
    ("V", "taker_buy_base_asset_volume"),
    ("Q", "taker_buy_quote_asset_volume"),
]
