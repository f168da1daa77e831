"""DuckDB statements of what the feed, topic and live jobs return, over the raw input tables.

Reference results for the tests, written with DuckDB's JSON functions. Times
are built from epoch milliseconds so they do not depend on the session zone.
"""

from __future__ import annotations

from candlelab.plans.historical_sql import CANDLES_CTE, INDICATOR_CTES

# JSON types DuckDB reports for numbers, and for integers only.
_INT_TYPES = "('UBIGINT', 'BIGINT')"
_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_DECIMAL_TEXT = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _num(path: str) -> str:
    return (
        f"(json_type(j, '{path}') IN {_NUM_TYPES} OR (json_type(j, '{path}') = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string(j, '{path}'), {_DECIMAL_TEXT})))"
    )


_KLINE = [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume"), ("q", "quote_asset_volume"),
          ("V", "taker_buy_base_asset_volume"), ("Q", "taker_buy_quote_asset_volume")]

FEED_CTE = f"""
parsed AS (
    SELECT capture_seq, received_at, payload, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM feed_messages
),
checked AS (
    SELECT *, coalesce(
        json_type(j, '$.data') = 'OBJECT'
        AND json_type(j, '$.data.E') IN {_INT_TYPES}
        AND json_type(j, '$.data.s') = 'VARCHAR'
        AND json_type(j, '$.data.k') = 'OBJECT'
        AND json_type(j, '$.data.k.t') IN {_INT_TYPES}
        AND json_type(j, '$.data.k.n') IN {_INT_TYPES}
        AND {' AND '.join(_num('$.data.k.' + k) for k, _ in _KLINE)}, false) AS accepted
    FROM parsed
),
normalized AS (
    SELECT capture_seq,
           json_extract_string(j, '$.data.s') AS symbol,
           CAST(json_extract_string(j, '$.data.E') AS BIGINT) AS event_ms,
           CAST(json_extract_string(j, '$.data.k.t') AS BIGINT) AS open_ms,
           timezone('UTC', epoch_ms(CAST(json_extract_string(j, '$.data.E') AS BIGINT))) AS event_time,
           timezone('UTC', epoch_ms(CAST(json_extract_string(j, '$.data.k.t') AS BIGINT))) AS open_time,
           {', '.join(f"CAST(json_extract_string(j, '$.data.k.{k}') AS DOUBLE) AS {n}" for k, n in _KLINE[:6])},
           CAST(json_extract_string(j, '$.data.k.n') AS BIGINT) AS number_of_trades,
           {', '.join(f"CAST(json_extract_string(j, '$.data.k.{k}') AS DOUBLE) AS {n}" for k, n in _KLINE[6:])}
    FROM checked WHERE accepted
)"""

_ROUTES = """
routes AS (SELECT symbol, min(topic) AS topic FROM pair_registry WHERE topic IS NOT NULL GROUP BY symbol)"""

_VALUE = """json_object('open_time', n.open_ms, 'open', n.open, 'high', n.high, 'close', n.close, 'low', n.low,
                   'volume', n.volume, 'num_trades', n.number_of_trades,
                   'quote_asset_volume', n.quote_asset_volume,
                   'taker_base_asset_volume', n.taker_buy_base_asset_volume,
                   'taker_quote_asset_volume', n.taker_buy_quote_asset_volume)::VARCHAR"""

NORMALIZE_FEED_SQL = "WITH" + FEED_CTE + """
SELECT capture_seq, symbol, event_time, open_time, open, high, low, close, volume, quote_asset_volume,
       number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM normalized"""

FEED_REJECTS_SQL = "WITH" + FEED_CTE + """
SELECT capture_seq, received_at, payload FROM checked WHERE NOT accepted"""

FEED_TO_TOPICS_SQL = "WITH" + FEED_CTE + "," + _ROUTES + f"""
SELECT n.capture_seq, coalesce(r.topic, 'btc-usdt') AS topic, CAST(n.event_ms AS VARCHAR) AS key, {_VALUE} AS value
FROM normalized n LEFT JOIN routes r ON n.symbol = r.symbol"""

FEED_TO_TOPICS_KNOWN_ONLY_SQL = "WITH" + FEED_CTE + "," + _ROUTES + f"""
SELECT n.capture_seq, r.topic AS topic, CAST(n.event_ms AS VARCHAR) AS key, {_VALUE} AS value
FROM normalized n JOIN routes r ON n.symbol = r.symbol"""

UNROUTED_FEED_SYMBOLS_SQL = "WITH" + FEED_CTE + "," + _ROUTES + """
SELECT symbol, symbol IN (SELECT symbol FROM pair_registry) AS listed, count(*) AS messages,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM normalized WHERE symbol NOT IN (SELECT symbol FROM routes)
GROUP BY symbol"""

_WINDOW_START = "timezone('UTC', epoch_ms((epoch_ms(open_time) // {ms}) * {ms}))"
_WINDOW_END = "timezone('UTC', epoch_ms((epoch_ms(open_time) // {ms}) * {ms} + {ms}))"

FEED_WINDOW_STATISTICS_SQL = "WITH" + FEED_CTE + f"""
SELECT window_start, window_end, symbol, avg_num_trades, avg_volume, moving_avg_close,
       moving_avg_close + 2 * sd AS upper_band, moving_avg_close - 2 * sd AS lower_band,
       CASE WHEN last_close > moving_avg_close THEN 'Increasing'
            WHEN last_close < moving_avg_close THEN 'Decreasing' ELSE 'Steady' END AS trend
FROM (SELECT {_WINDOW_START.format(ms=300000)} AS window_start, {_WINDOW_END.format(ms=300000)} AS window_end, symbol,
             avg(number_of_trades) AS avg_num_trades, avg(volume) AS avg_volume, 
             greatest(min(close), least(max(close), avg(close))) AS moving_avg_close,
             stddev_samp(close) AS sd, arg_max_null(close, (event_time, capture_seq)) AS last_close
      FROM normalized GROUP BY 1, 2, 3)"""

FEED_WINDOW_TURNOVER_SQL = "WITH" + FEED_CTE + f"""
SELECT {_WINDOW_START.format(ms=300000)} AS window_start, {_WINDOW_END.format(ms=300000)} AS window_end,
       sum(quote_asset_volume) AS total_quote_asset_volume, avg(quote_asset_volume) AS avg_quote_asset_volume
FROM normalized WHERE symbol LIKE '%USDT' GROUP BY 1, 2"""

FEED_PRICE_ALERTS_SQL = "WITH" + FEED_CTE + """
SELECT capture_seq, symbol, event_time, open_time AS minute_start_time, open AS minute_start_price, close,
       (close - open) / open * 100 AS price_change_percent
FROM normalized WHERE open <> 0 AND abs((close - open) / open * 100) >= 1"""


def _field_ok(name: str, integer: bool) -> str:
    types = _INT_TYPES if integer else _NUM_TYPES
    return f"(json_type(j, '$.{name}') IS NULL OR json_type(j, '$.{name}') = 'NULL' OR json_type(j, '$.{name}') IN {types})"


_TOPIC_FIELDS = [("open_time", True), ("open", False), ("high", False), ("low", False), ("close", False),
                 ("volume", False), ("quote_asset_volume", False), ("num_trades", True),
                 ("taker_base_asset_volume", False), ("taker_quote_asset_volume", False)]

DECODED_CTE = f"""
topic_parsed AS (
    SELECT *, decode(value) AS txt, decode(key) AS key_text FROM kafka_candles
),
topic_json AS (
    SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS j FROM topic_parsed
),
topic_checked AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT' AND {' AND '.join(_field_ok(n, i) for n, i in _TOPIC_FIELDS)}, false) AS ok
    FROM topic_json
),
decoded AS (
    SELECT topic, "partition", "offset", upper(topic) AS pair_id,
           CASE WHEN regexp_full_match(key_text, '[0-9]{{1,15}}')
                THEN timezone('UTC', epoch_ms(CAST(key_text AS BIGINT))) END AS event_time,
           CASE WHEN ok THEN timezone('UTC', epoch_ms(CAST(json_extract_string(j, '$.open_time') AS BIGINT))) END AS open_time,
           {', '.join(f"CASE WHEN ok THEN CAST(json_extract_string(j, '$.{n}') AS DOUBLE) END AS {n}" for n in ('open', 'high', 'low', 'close', 'volume', 'quote_asset_volume'))},
           CASE WHEN ok THEN CAST(json_extract_string(j, '$.num_trades') AS BIGINT) END AS num_trades,
           CASE WHEN ok THEN CAST(json_extract_string(j, '$.taker_base_asset_volume') AS DOUBLE) END AS taker_base_asset_volume,
           CASE WHEN ok THEN CAST(json_extract_string(j, '$.taker_quote_asset_volume') AS DOUBLE) END AS taker_quote_asset_volume,
           "timestamp"
    FROM topic_checked
)"""

DECODE_TOPIC_RECORDS_SQL = "WITH" + DECODED_CTE + """
SELECT * EXCLUDE ("timestamp") FROM decoded"""

# The same decoding, over one record for each message.
ARCHIVE_LIVE_CANDLES_SQL = """WITH messages AS (
    SELECT topic, key, value, min("partition") AS "partition", min("offset") AS "offset", min("timestamp") AS "timestamp"
    FROM kafka_candles GROUP BY topic, key, value
),""" + DECODED_CTE.replace("FROM kafka_candles", "FROM messages") + """
SELECT * EXCLUDE ("partition", "offset", "timestamp") FROM decoded WHERE open_time IS NOT NULL"""

TOPIC_RECORD_REPEATS_SQL = """
SELECT topic, key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "partition") AS partitions
FROM kafka_candles GROUP BY topic, key, value HAVING count(*) > 1"""

LATE_TOPIC_RECORDS_SQL = "WITH" + DECODED_CTE + f"""
SELECT topic, "partition", "offset", pair_id, open_time, window_end, "timestamp",
       (epoch_us("timestamp") - epoch_us(window_end)) // 1000000 AS lateness_seconds
FROM (SELECT *, {_WINDOW_END.format(ms=300000)} AS window_end FROM decoded WHERE open_time IS NOT NULL)
WHERE "timestamp" > window_end + INTERVAL 10 MINUTES"""


def _window_stats_sql(source: str) -> str:
    return f"""
SELECT window_start, window_end, pair_id, avg_num_trades, avg_volume, moving_avg_close,
       moving_avg_close + 2 * sd AS upper_band, moving_avg_close - 2 * sd AS lower_band,
       CASE WHEN last_close > moving_avg_close THEN 'Increasing'
            WHEN last_close < moving_avg_close THEN 'Decreasing' ELSE 'Steady' END AS trend
FROM (SELECT {_WINDOW_START.format(ms=300000)} AS window_start, {_WINDOW_END.format(ms=300000)} AS window_end, pair_id,
             avg(num_trades) AS avg_num_trades, avg(volume) AS avg_volume, 
             greatest(min(close), least(max(close), avg(close))) AS moving_avg_close,
             stddev_samp(close) AS sd,
             arg_max_null(close, (coalesce(epoch_ms(event_time), -9223372036854775807), "partition", "offset")) AS last_close
      FROM {source} WHERE open_time IS NOT NULL GROUP BY 1, 2, 3)"""


STREAM_WINDOW_STATISTICS_SQL = "WITH" + DECODED_CTE + _window_stats_sql("decoded")

WINDOW_STATISTICS_LATEST_ONLY_SQL = "WITH" + DECODED_CTE + """,
latest AS (
    SELECT * FROM decoded WHERE open_time IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair_id, open_time
                               ORDER BY event_time DESC, "partition" DESC, "offset" DESC) = 1
)""" + _window_stats_sql("latest")


def _turnover_sql(ms: int) -> str:
    return "WITH" + DECODED_CTE + f"""
SELECT {_WINDOW_START.format(ms=ms)} AS window_start, {_WINDOW_END.format(ms=ms)} AS window_end,
       sum(quote_asset_volume) AS total_quote_asset_volume, avg(quote_asset_volume) AS avg_quote_asset_volume
FROM decoded WHERE open_time IS NOT NULL GROUP BY 1, 2"""


STREAM_WINDOW_TURNOVER_SQL = _turnover_sql(300000)
WINDOW_TURNOVER_10_MINUTES_SQL = _turnover_sql(600000)

STREAM_TAKER_SURGES_SQL = "WITH" + DECODED_CTE + f""",
w AS (SELECT {_WINDOW_START.format(ms=300000)} AS window_start, {_WINDOW_END.format(ms=300000)} AS window_end,
             taker_quote_asset_volume AS v
      FROM decoded WHERE open_time IS NOT NULL),
s AS (SELECT window_start, window_end, sum(v) AS total_taker_quote_asset_volume, avg(v) AS avg_taker_quote_asset_volume
      FROM w GROUP BY 1, 2)
SELECT s.window_start, s.window_end, s.total_taker_quote_asset_volume, s.avg_taker_quote_asset_volume,
       count(*) FILTER (WHERE w.v > s.avg_taker_quote_asset_volume) AS count_above_avg
FROM s JOIN w ON s.window_start = w.window_start
GROUP BY 1, 2, 3, 4"""

STREAM_PRICE_ALERTS_SQL = "WITH" + DECODED_CTE + """
SELECT topic, "partition", "offset", pair_id, event_time,
       timezone('UTC', epoch_ms((epoch_ms(open_time) // 60000) * 60000)) AS minute_start_time,
       open AS minute_start_price, close, (close - open) / open * 100 AS price_change_percent
FROM decoded
WHERE open_time IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND open <> 0
  AND abs((close - open) / open * 100) >= 1"""

PRICE_ALERTS_LOOKBACK_5_SQL = "WITH" + DECODED_CTE + """,
minutes AS (SELECT *, epoch_ms(open_time) // 60000 AS minute_no FROM decoded WHERE open_time IS NOT NULL),
opens AS (
    SELECT pair_id, minute_no, arg_min_null(open, (event_time, "partition", "offset")) AS minute_open
    FROM minutes WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT m.topic, m."partition", m."offset", m.pair_id, m.event_time,
       timezone('UTC', epoch_ms(o.minute_no * 60000)) AS minute_start_time, o.minute_open AS minute_start_price, m.close,
       (m.close - o.minute_open) / o.minute_open * 100 AS price_change_percent
FROM minutes m JOIN opens o
  ON m.pair_id = o.pair_id AND o.minute_no BETWEEN m.minute_no - 5 AND m.minute_no
WHERE m.close IS NOT NULL AND o.minute_open IS NOT NULL AND o.minute_open <> 0
  AND abs((m.close - o.minute_open) / o.minute_open * 100) >= 1"""

LIVE_REFRESH_SQL = "WITH" + DECODED_CTE + f"""
SELECT 'real_time_statistics_fix' AS table_name, count(*) AS current_rows, count(*) AS stored_rows
FROM (SELECT DISTINCT {_WINDOW_START.format(ms=300000)}, pair_id FROM decoded WHERE open_time IS NOT NULL)
UNION ALL
SELECT 'real_time_volume_stats', count(*), count(*)
FROM (SELECT DISTINCT {_WINDOW_START.format(ms=300000)} FROM decoded WHERE open_time IS NOT NULL)"""

CLOSED_CANDLES_CTE = """
listed AS (SELECT symbol, min(pair_id) AS pair_id FROM pair_registry GROUP BY symbol HAVING count(*) = 1),
closed_candles AS (
    SELECT n.*, l.pair_id
    FROM normalized n JOIN checked c ON n.capture_seq = c.capture_seq JOIN listed l ON n.symbol = l.symbol
    WHERE json_type(c.j, '$.data.k.x') = 'BOOLEAN' AND json_extract_string(c.j, '$.data.k.x') = 'true'
)"""

EXTEND_MINUTE_HISTORY_SQL = "WITH" + CANDLES_CTE + "," + FEED_CTE + "," + CLOSED_CANDLES_CTE + """
SELECT * FROM candles
UNION ALL
SELECT pair_id, open_time, open, high, low, close, volume, quote_asset_volume, number_of_trades,
       taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM (SELECT * FROM closed_candles
      QUALIFY row_number() OVER (PARTITION BY pair_id, open_time ORDER BY event_time DESC, capture_seq DESC) = 1) f
WHERE NOT EXISTS (SELECT 1 FROM candles c WHERE c.pair_id = f.pair_id AND c.open_time = f.open_time)"""

LIVE_BAND_BREAKOUTS_SQL = "WITH" + ",".join([*INDICATOR_CTES, FEED_CTE, CLOSED_CANDLES_CTE]) + """
SELECT f.capture_seq, f.pair_id, f.open_time, f.close, i.date AS band_date, i.lower_band, i.upper_band
FROM closed_candles f JOIN indicators i ON f.pair_id = i.pair_id
WHERE i.date = (SELECT max(e.date) FROM indicators e
                WHERE e.pair_id = f.pair_id AND e.date < CAST(timezone('UTC', f.open_time) AS DATE))
  AND (f.close > i.upper_band OR f.close < i.lower_band)"""
