"""DuckDB statements of what the historical jobs return, over the raw input tables.

They are written independently of the Spark plans (plain window functions over
whole pair histories, ``SELECT DISTINCT`` for repeats) and serve as reference
results in the tests. Views ``candle_files`` and friends hold the input tables.
"""

from __future__ import annotations

# Shared building blocks: clean candles, daily rollup, minute returns, indicators.
CANDLES_CTE = r"""
raw_candles AS (
    SELECT regexp_replace(source_file, '\.parquet$', '') AS pair_id,
           open_time,
           CAST(open AS DOUBLE) AS open,
           CAST(high AS DOUBLE) AS high,
           CAST(low AS DOUBLE) AS low,
           CAST(close AS DOUBLE) AS close,
           CAST(volume AS DOUBLE) AS volume,
           CAST(quote_asset_volume AS DOUBLE) AS quote_asset_volume,
           CAST(number_of_trades AS BIGINT) AS number_of_trades,
           CAST(taker_buy_base_asset_volume AS DOUBLE) AS taker_buy_base_asset_volume,
           CAST(taker_buy_quote_asset_volume AS DOUBLE) AS taker_buy_quote_asset_volume
    FROM candle_files
    WHERE open_time IS NOT NULL
),
distinct_candles AS (SELECT DISTINCT * FROM raw_candles),
candles AS (
    SELECT pair_id, open_time,
           min(open) AS open, min(high) AS high, min(low) AS low, min(close) AS close,
           min(volume) AS volume, min(quote_asset_volume) AS quote_asset_volume,
           min(number_of_trades) AS number_of_trades,
           min(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
           min(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume
    FROM distinct_candles
    GROUP BY pair_id, open_time
    HAVING count(*) = 1
)"""

DAILY_CTE = """
daily AS (
    SELECT pair_id,
           CAST(timezone('UTC', open_time) AS DATE) AS date,
           arg_min_null(open, open_time) AS daily_open,
           arg_max_null(close, open_time) AS daily_close,
           max(high) AS daily_high,
           min(low) AS daily_low,
           avg(close) AS daily_average,
           sum(volume) AS daily_volume,
           CAST(sum(number_of_trades) AS BIGINT) AS total_num_trades,
           avg(number_of_trades) AS avg_num_trades,
           sum(volume) AS total_trade_volume,
           avg(volume) AS avg_trade_volume,
           sum(quote_asset_volume) AS total_quote_asset_volume,
           avg(quote_asset_volume) AS avg_quote_asset_volume
    FROM candles
    GROUP BY 1, 2
)"""

MINUTE_RETURNS_CTE = """
minute_returns AS (
    SELECT pair_id, open_time, CAST(timezone('UTC', open_time) AS DATE) AS date, close, previous_close,
           CASE WHEN previous_close <> 0 THEN (close - previous_close) / previous_close END AS simple_return
    FROM (SELECT pair_id, open_time, close,
                 lag(close) OVER (PARTITION BY pair_id ORDER BY open_time) AS previous_close
          FROM candles)
)"""

DAILY_RETURNS_CTE = """
daily_returns AS (
    SELECT pair_id, date, daily_close, previous_close,
           CASE WHEN previous_close <> 0 THEN (daily_close - previous_close) / previous_close END AS simple_return
    FROM (SELECT pair_id, date, daily_close,
                 lag(daily_close) OVER (PARTITION BY pair_id ORDER BY date) AS previous_close
          FROM daily)
)"""

INDICATORS_CTE = """
day_windows AS (
    SELECT pair_id, date, daily_close,
           avg(daily_close) OVER w21 AS moving_average,
           stddev_samp(daily_close) OVER w21 AS sd,
           avg(coalesce(greatest(simple_return, 0), 0)) OVER w14 AS mean_gain,
           avg(coalesce(greatest(-simple_return, 0), 0)) OVER w14 AS mean_loss
    FROM daily_returns
    WINDOW w21 AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
volatility AS (
    SELECT pair_id, date, count(simple_return) AS return_count, stddev_samp(simple_return) AS volatility
    FROM minute_returns
    GROUP BY 1, 2
    HAVING count(simple_return) > 0
),
indicators AS (
    SELECT w.pair_id, w.date, w.moving_average,
           w.moving_average + 2 * w.sd AS upper_band,
           w.moving_average - 2 * w.sd AS lower_band,
           v.volatility,
           CASE WHEN w.mean_loss = 0 THEN 100.0
                ELSE 100.0 - 100.0 / (1 + w.mean_gain / w.mean_loss) END AS rsi
    FROM day_windows w JOIN volatility v ON w.pair_id = v.pair_id AND w.date = v.date
)"""

CORR_INPUT_BATCH_CTE = """
corr_input AS (
    SELECT pair_id, date, daily_average AS x,
           list_position(['BTC-USDT', 'ETH-USDT', 'BNB-USDT', 'ADA-USDT', 'XRP-USDT'], pair_id) AS rnk
    FROM daily
    WHERE daily_average IS NOT NULL AND pair_id IN ('BTC-USDT', 'ETH-USDT', 'BNB-USDT', 'ADA-USDT', 'XRP-USDT')
)"""

CORR_INPUT_ALL_CTE = """
corr_input AS (
    SELECT pair_id, date, daily_average AS x, pair_id AS rnk
    FROM daily
    WHERE daily_average IS NOT NULL
)"""

MONTHLY_CORR_CTE = """
monthly_corr AS (
    SELECT CAST(year(a.date) AS INTEGER) AS year, CAST(month(a.date) AS INTEGER) AS month,
           a.pair_id AS pair_id1, b.pair_id AS pair_id2,
           greatest(-1.0, least(1.0, corr(b.x, a.x))) AS correlation
    FROM corr_input a JOIN corr_input b ON a.date = b.date AND a.rnk < b.rnk
    GROUP BY 1, 2, 3, 4
    HAVING count(*) >= 2 AND max(a.x) > min(a.x) AND max(b.x) > min(b.x)
)"""

QUARTERLY_SELECT = """
SELECT year, quarter, pair_id1, pair_id2, avg_quarter_correlation,
       coalesce(avg_quarter_correlation
                - lag(avg_quarter_correlation) OVER (PARTITION BY pair_id1, pair_id2 ORDER BY year, quarter), 0)
           AS correlation_change
FROM (SELECT year, CAST(ceil(month / 3) AS INTEGER) AS quarter, pair_id1, pair_id2,
             avg(correlation) AS avg_quarter_correlation
      FROM monthly_corr WHERE year > 2018 GROUP BY 1, 2, 3, 4)"""

SPIKES_CTE = """
spikes AS (
    SELECT c.pair_id, c.open_time, CAST(timezone('UTC', c.open_time) AS DATE) AS date, c.volume, c.close,
           c.volume > 2 * d.avg_trade_volume AS is_spike
    FROM candles c JOIN daily d ON c.pair_id = d.pair_id AND CAST(timezone('UTC', c.open_time) AS DATE) = d.date
)"""

FOLLOW_CTE = """
follow AS (
    SELECT d.date, d.pair_id, i.rsi, d.daily_close, d.daily_volume
    FROM daily d JOIN indicators i ON d.pair_id = i.pair_id AND d.date = i.date
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# All that the technical indicators build on, in order.
INDICATOR_CTES = (CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE)

LOAD_MINUTE_CANDLES_SQL = _with(CANDLES_CTE) + "\nSELECT * FROM candles"

BUILD_DAILY_CANDLES_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT pair_id, date, daily_open, daily_close, daily_high, daily_low, daily_average, daily_volume FROM daily"""

BUILD_DAILY_TRADING_INFO_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT pair_id, date, total_num_trades, avg_num_trades, total_trade_volume, avg_trade_volume,
       total_quote_asset_volume, avg_quote_asset_volume FROM daily"""

BUILD_TECHNICAL_INDICATORS_SQL = _with(CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE) + """
SELECT pair_id, date, moving_average, upper_band, lower_band, volatility, rsi FROM indicators"""

BUILD_MONTHLY_CORRELATION_SQL = _with(CANDLES_CTE, DAILY_CTE, CORR_INPUT_BATCH_CTE, MONTHLY_CORR_CTE) + """
SELECT * FROM monthly_corr"""

MONTHLY_CORRELATION_ALL_PAIRS_SQL = _with(CANDLES_CTE, DAILY_CTE, CORR_INPUT_ALL_CTE, MONTHLY_CORR_CTE) + """
SELECT * FROM monthly_corr"""

QUARTERLY_CORRELATION_CHANGE_SQL = _with(CANDLES_CTE, DAILY_CTE, CORR_INPUT_BATCH_CTE, MONTHLY_CORR_CTE) + QUARTERLY_SELECT

QUARTERLY_CORRELATION_CHANGE_ALL_PAIRS_SQL = _with(CANDLES_CTE, DAILY_CTE, CORR_INPUT_ALL_CTE, MONTHLY_CORR_CTE) + QUARTERLY_SELECT

BATCH_REFRESH_SQL = _with(
    CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE, CORR_INPUT_BATCH_CTE, MONTHLY_CORR_CTE
) + """
SELECT 'minute_candlesticks' AS table_name, count(*) AS row_count FROM candles
UNION ALL SELECT 'daily_candlesticks', count(*) FROM daily
UNION ALL SELECT 'daily_trading_info', count(*) FROM daily
UNION ALL SELECT 'technical_indicators', count(*) FROM indicators
UNION ALL SELECT 'MonthlyCorrelation', count(*) FROM monthly_corr"""

CANDLE_KEY_CONFLICTS_SQL = r"""
WITH rows_ AS (SELECT * FROM candle_files WHERE open_time IS NOT NULL),
counted AS (SELECT source_file, open_time, count(*) AS row_count FROM rows_ GROUP BY 1, 2),
distincts AS (SELECT source_file, open_time, count(*) AS distinct_rows
              FROM (SELECT DISTINCT * FROM rows_) GROUP BY 1, 2)
SELECT regexp_replace(c.source_file, '\.parquet$', '') AS pair_id, c.open_time, c.row_count, d.distinct_rows
FROM counted c JOIN distincts d ON c.source_file = d.source_file AND c.open_time = d.open_time
WHERE d.distinct_rows > 1"""

CANDLE_FILE_SUMMARY_SQL = r"""
WITH timed AS (SELECT * FROM candle_files WHERE open_time IS NOT NULL),
per_key AS (
    SELECT t.source_file, t.open_time, t.n AS rows_, d.n AS distinct_
    FROM (SELECT source_file, open_time, count(*) AS n FROM timed GROUP BY 1, 2) t
    JOIN (SELECT source_file, open_time, count(*) AS n FROM (SELECT DISTINCT * FROM timed) GROUP BY 1, 2) d
      ON t.source_file = d.source_file AND t.open_time = d.open_time
),
per_file AS (
    SELECT source_file, sum(rows_ - distinct_) AS repeated_rows, count(*) FILTER (WHERE distinct_ > 1) AS conflicting_minutes
    FROM per_key GROUP BY 1
),
totals AS (
    SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE open_time IS NULL) AS null_open_time_rows,
           min(open_time) AS first_open_time, max(open_time) AS last_open_time
    FROM candle_files GROUP BY 1
)
SELECT t.source_file, regexp_replace(t.source_file, '\.parquet$', '') AS pair_id,
       t.row_count, t.null_open_time_rows,
       CAST(coalesce(p.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(p.conflicting_minutes, 0) AS BIGINT) AS conflicting_minutes,
       t.first_open_time, t.last_open_time
FROM totals t LEFT JOIN per_file p ON t.source_file = p.source_file"""

DAILY_MARKET_SUMMARY_SQL = _with(CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE) + """
SELECT d.pair_id, d.date, d.daily_open, d.daily_close, d.daily_high, d.daily_low, d.daily_average, d.daily_volume,
       d.total_num_trades, d.total_quote_asset_volume,
       i.moving_average, i.upper_band, i.lower_band, i.volatility, i.rsi
FROM daily d LEFT JOIN indicators i ON d.pair_id = i.pair_id AND d.date = i.date"""

MINUTE_RETURNS_SQL = _with(CANDLES_CTE, MINUTE_RETURNS_CTE) + """
SELECT pair_id, open_time, close, previous_close, simple_return FROM minute_returns"""

DAILY_RETURNS_SQL = _with(CANDLES_CTE, DAILY_CTE, DAILY_RETURNS_CTE) + """
SELECT pair_id, date, daily_close, previous_close, simple_return FROM daily_returns"""

DAILY_VOLATILITY_SQL = _with(CANDLES_CTE, MINUTE_RETURNS_CTE) + """
SELECT pair_id, date, count(simple_return) AS return_count, stddev_samp(simple_return) AS volatility
FROM minute_returns GROUP BY 1, 2 HAVING count(simple_return) > 0"""

DAILY_RSI_SQL = _with(CANDLES_CTE, DAILY_CTE, DAILY_RETURNS_CTE) + """
SELECT pair_id, date,
       CASE WHEN mean_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + mean_gain / mean_loss) END AS rsi
FROM (SELECT pair_id, date,
             avg(coalesce(greatest(simple_return, 0), 0)) OVER w AS mean_gain,
             avg(coalesce(greatest(-simple_return, 0), 0)) OVER w AS mean_loss
      FROM daily_returns
      WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))"""


def _bands_sql(preceding: int) -> str:
    return _with(CANDLES_CTE, DAILY_CTE) + f"""
SELECT pair_id, date, daily_close, moving_average,
       moving_average + 2 * sd AS upper_band, moving_average - 2 * sd AS lower_band
FROM (SELECT pair_id, date, daily_close,
             avg(daily_close) OVER w AS moving_average, stddev_samp(daily_close) OVER w AS sd
      FROM daily
      WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW))"""


BOLLINGER_BANDS_SQL = _bands_sql(20)
BOLLINGER_BANDS_20_ROWS_SQL = _bands_sql(19)

BOLLINGER_BREAKOUTS_SQL = _with(CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE) + """
SELECT d.date, d.pair_id, d.daily_close, i.lower_band, i.upper_band
FROM daily d JOIN indicators i ON d.pair_id = i.pair_id AND d.date = i.date
WHERE d.daily_close > i.upper_band OR d.daily_close < i.lower_band"""

YEARLY_HIGH_LOW_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT CAST(year(date) AS INTEGER) AS year, pair_id, max(daily_high) AS yearly_high, min(daily_low) AS yearly_low
FROM daily GROUP BY 1, 2"""

YEARLY_TURNOVER_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT CAST(year(date) AS INTEGER) AS year, sum(total_quote_asset_volume) / 1000000.0 AS total_volume_millions
FROM daily WHERE pair_id LIKE '%-USDT' GROUP BY 1"""

YEARLY_TURNOVER_BY_QUOTE_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT CAST(year(date) AS INTEGER) AS year, split_part(pair_id, '-', -1) AS quote_asset,
       sum(total_quote_asset_volume) / 1000000.0 AS total_volume_millions
FROM daily GROUP BY 1, 2"""

VOLUME_TREND_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT pair_id, date, total_trade_volume, moving_avg_volume,
       CASE WHEN moving_avg_volume > lag(moving_avg_volume) OVER (PARTITION BY pair_id ORDER BY date)
            THEN 'Increasing' ELSE 'Not Increasing' END AS volume_trend
FROM (SELECT pair_id, date, total_trade_volume,
             avg(total_trade_volume) OVER (PARTITION BY pair_id ORDER BY date
                                           ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_volume
      FROM daily)"""

VOLUME_SPIKE_IMPACT_SQL = _with(CANDLES_CTE, DAILY_CTE, SPIKES_CTE) + """
SELECT open_time, pair_id, volume,
       CASE WHEN close <> 0 THEN (next_close - close) / close END AS price_change
FROM (SELECT *, lead(close) OVER (PARTITION BY pair_id ORDER BY open_time) AS next_close
      FROM spikes WHERE is_spike)
WHERE date > DATE '2019-01-01'"""

VOLUME_SPIKE_IMPACT_ADJACENT_SQL = _with(CANDLES_CTE, DAILY_CTE, SPIKES_CTE) + """
SELECT open_time, pair_id, volume,
       CASE WHEN close <> 0 THEN (next_close - close) / close END AS price_change
FROM (SELECT *, lead(close) OVER (PARTITION BY pair_id ORDER BY open_time) AS next_close FROM spikes)
WHERE is_spike AND date > DATE '2019-01-01'"""


def _follow_sql(condition: str, adjacent: bool) -> str:
    base = _with(CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE, FOLLOW_CTE)
    lead = """lead(daily_close) OVER (PARTITION BY pair_id ORDER BY date) AS next_close,
             lead(daily_volume) OVER (PARTITION BY pair_id ORDER BY date) AS next_volume"""
    if adjacent:
        return base + f"""
SELECT date, pair_id, rsi, daily_close, next_close, daily_volume, next_volume
FROM (SELECT *, {lead} FROM follow)
WHERE {condition} AND year(date) >= 2020"""
    return base + f"""
SELECT date, pair_id, rsi, daily_close, next_close, daily_volume, next_volume
FROM (SELECT *, {lead} FROM follow WHERE {condition} AND year(date) >= 2020)"""


RSI_FOLLOW_THROUGH_SQL = _follow_sql("rsi > 70", adjacent=False)
RSI_FOLLOW_THROUGH_ADJACENT_SQL = _follow_sql("rsi > 70", adjacent=True)
RSI_FOLLOW_THROUGH_OVERSOLD_SQL = _follow_sql("rsi < 30", adjacent=False)

PATTERNS_CTE = """
patterns AS (
    SELECT pair_id, open_time, open, high, low, close, body_size,
           CASE WHEN body_size <= lower_shadow / 2 AND lower_shadow >= 5 * body_size AND upper_shadow <= body_size
                    THEN 'Hammer'
                WHEN body_size <= upper_shadow / 2 AND upper_shadow >= 5 * body_size AND lower_shadow <= body_size
                    THEN 'Shooting Star'
                ELSE 'None' END AS pattern
    FROM (SELECT *, abs(close - open) AS body_size,
                 least(open, close) - low AS lower_shadow,
                 high - greatest(open, close) AS upper_shadow
          FROM candles)
)"""

CANDLE_PATTERNS_SQL = _with(CANDLES_CTE, PATTERNS_CTE) + "\nSELECT * FROM patterns"

PATTERN_OUTCOMES_SQL = _with(CANDLES_CTE, PATTERNS_CTE) + """
SELECT pair_id, pattern, count(*) AS candles, count(later / own) AS outcomes,
       avg(later / own - 1) AS mean_return, avg(CASE WHEN later > own THEN 1.0 WHEN later <= own THEN 0.0 END) AS share_risen
FROM (SELECT pair_id, pattern, nullif(close, 0) AS own,
             last_value(nullif(close, 0) IGNORE NULLS) OVER (
                 PARTITION BY pair_id ORDER BY open_time
                 RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 60 MINUTES FOLLOWING) AS later
      FROM patterns)
GROUP BY 1, 2"""

PATTERN_COUNTS_BODY = """
SELECT pair_id, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       month_start,
       count(*) FILTER (WHERE pattern = 'Hammer') AS hammer_count,
       count(*) FILTER (WHERE pattern = 'Shooting Star') AS shooting_star_count
FROM (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', open_time) AS DATE)) AS DATE) AS month_start FROM patterns)
WHERE month_start >= DATE '2018-01-01' {extra}
GROUP BY pair_id, month_start"""

MONTHLY_PATTERN_COUNTS_SQL = _with(CANDLES_CTE, PATTERNS_CTE) + PATTERN_COUNTS_BODY.format(extra="AND pair_id = 'BTC-USDT'")
MONTHLY_PATTERN_COUNTS_ALL_PAIRS_SQL = _with(CANDLES_CTE, PATTERNS_CTE) + PATTERN_COUNTS_BODY.format(extra="")

BUSY_DAYS_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT pair_id, date, total_num_trades, avg_month_trades
FROM (SELECT pair_id, date, total_num_trades,
             avg(total_num_trades) OVER (PARTITION BY pair_id, date_trunc('month', date)) AS avg_month_trades
      FROM daily WHERE pair_id = 'BTC-USDT')
WHERE total_num_trades > 1.5 * avg_month_trades"""

BUSY_DAY_COUNTS_SQL = _with(CANDLES_CTE, DAILY_CTE) + """
SELECT pair_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) FILTER (WHERE total_num_trades > 2 * avg_month) AS busy_day_count
FROM (SELECT pair_id, date, total_num_trades,
             avg(total_num_trades) OVER (PARTITION BY pair_id, date_trunc('month', date)) AS avg_month
      FROM daily WHERE pair_id = 'BTC-USDT')
GROUP BY 1, 2, 3"""

_INDICATOR_BASE = _with(CANDLES_CTE, DAILY_CTE, MINUTE_RETURNS_CTE, DAILY_RETURNS_CTE, INDICATORS_CTE)

LOWEST_RSI_MONTHS_SQL = _INDICATOR_BASE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, avg(rsi) AS avg_rsi
FROM indicators WHERE pair_id = 'BTC-USDT'
GROUP BY 1, 2 ORDER BY avg_rsi, year, month LIMIT 5"""

LOWEST_RSI_MONTHS_PER_PAIR_SQL = _INDICATOR_BASE + """
SELECT pair_id, CAST(rank AS INTEGER) AS rank, year, month, avg_rsi
FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY avg_rsi, year, month) AS rank
      FROM (SELECT pair_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                   avg(rsi) AS avg_rsi
            FROM indicators GROUP BY 1, 2, 3))
WHERE rank <= 5"""

_PERIODS = """
(SELECT pair_id, date,
        avg(rsi) OVER (PARTITION BY pair_id ORDER BY date
                       RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS avg_rsi
 FROM indicators WHERE date >= DATE '2020-01-01' {extra})"""

LOWEST_RSI_PERIODS_SQL = _INDICATOR_BASE + """
SELECT date, avg_rsi FROM """ + _PERIODS.format(extra="AND pair_id = 'BTC-USDT'") + """
ORDER BY avg_rsi, date LIMIT 5"""

LOWEST_RSI_PERIODS_PER_PAIR_SQL = _INDICATOR_BASE + """
SELECT pair_id, CAST(rank AS INTEGER) AS rank, date, avg_rsi
FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY avg_rsi, date) AS rank
      FROM """ + _PERIODS.format(extra="") + """)
WHERE rank <= 5"""

CANDLE_COVERAGE_SQL = _with(CANDLES_CTE) + """
, minutes AS (
    SELECT pair_id, CAST(timezone('UTC', open_time) AS DATE) AS date,
           CAST((epoch(timezone('UTC', open_time)) - epoch(CAST(CAST(timezone('UTC', open_time) AS DATE) AS TIMESTAMP))) / 60 AS INTEGER) AS m
    FROM candles
)
SELECT pair_id, date, count(*) AS minutes_present, 1440 - count(*) AS minutes_missing,
       CAST(greatest(max(gap), 1439 - max(m)) AS BIGINT) AS longest_gap_minutes
FROM (SELECT *, m - coalesce(lag(m) OVER (PARTITION BY pair_id, date ORDER BY m), -1) - 1 AS gap FROM minutes)
GROUP BY pair_id, date"""

CANDLE_LISTING_CHECK_SQL = _with(CANDLES_CTE) + """
, spans AS (
    SELECT pair_id, CAST(timezone('UTC', min(open_time)) AS DATE) AS first_date,
           CAST(timezone('UTC', max(open_time)) AS DATE) AS last_date
    FROM candles GROUP BY pair_id
),
listed AS (SELECT pair_id, min(listed_on) AS listed_on FROM pair_registry GROUP BY pair_id)
SELECT s.pair_id, l.listed_on IS NOT NULL AS registered, l.listed_on, s.first_date, s.last_date,
       coalesce(s.first_date < l.listed_on, false) AS starts_before_listing
FROM spans s LEFT JOIN listed l ON s.pair_id = l.pair_id"""

MARKET_TURNOVER_IN_DOLLARS_SQL = _with(CANDLES_CTE) + """,
quoted AS (SELECT *, split_part(pair_id, '-', -1) AS asset FROM candles),
prices AS (SELECT left(pair_id, length(pair_id) - 5) AS asset, open_time, close AS price
           FROM candles WHERE pair_id LIKE '%-USDT' AND close > 0),
priced AS (
    SELECT q.open_time, q.quote_asset_volume, CASE WHEN q.asset IN ('USDT', 'BUSD') THEN 1 ELSE p.price END AS price
    FROM quoted q ASOF LEFT JOIN prices p ON q.asset = p.asset AND q.open_time >= p.open_time
)
SELECT CAST(year(timezone('UTC', open_time)) AS INTEGER) AS year, sum(quote_asset_volume * price) / 1000000.0 AS total_volume_millions,
       count(quote_asset_volume) FILTER (WHERE price IS NULL) AS unpriced_candles
FROM priced GROUP BY 1"""

# A purchase is a low day without another low day since the last high one.
RSI_TRADE_BACKTEST_SQL = _with(*INDICATOR_CTES, FOLLOW_CTE) + """,
days AS (SELECT * FROM follow WHERE daily_close > 0),
lows AS (
    SELECT *, (SELECT max(h.date) FROM days h WHERE h.pair_id = d.pair_id AND h.date < d.date AND h.rsi > 70) AS last_high,
           (SELECT min(h.date) FROM days h WHERE h.pair_id = d.pair_id AND h.date > d.date AND h.rsi > 70) AS sell_date
    FROM days d WHERE rsi < 30
)
SELECT l.pair_id, l.date AS buy_date, l.daily_close AS buy_close, l.sell_date, s.daily_close AS sell_close,
       s.daily_close / l.daily_close - 1 AS trade_return
FROM lows l LEFT JOIN days s ON s.pair_id = l.pair_id AND s.date = l.sell_date
WHERE NOT EXISTS (SELECT 1 FROM lows e WHERE e.pair_id = l.pair_id AND e.date < l.date AND (l.last_high IS NULL OR e.date > l.last_high))"""
