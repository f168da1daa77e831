"""Candlestick market analytics on Spark.

Historical one-minute candles become daily rollups, technical indicators,
pair correlations, candlestick patterns and price/volume reports; a captured
websocket feed and per-pair candle topics become live windowed statistics,
turnover and price alerts with Structured Streaming.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst plans, prunes and pushes down filters.
"""

__version__ = "0.1.0"
