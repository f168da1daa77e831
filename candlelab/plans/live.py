"""Feed, topic and live jobs, each a function of ``(spark, data_dir)``.

The producer and the live window jobs run as Structured Streaming queries
over the stored capture and topic records (a file source with the columns a
Kafka source returns), drained with an ``availableNow`` trigger. Each run
gets its own tables under the session's table root and its own checkpoints
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlelab.operators import windows
from candlelab.plans import historical
from candlelab.plans.inputs import candle_rows, table
from candlelab.schema import FEED_MESSAGE_SCHEMA
from candlelab.session import checkpoint_root, new_run_id, table_root, use_utc
from candlelab.sources import feed, topics
from candlelab.sources.minute_table import extend_minute_table, load_minute_candles
from candlelab.sources.tables import TableStore
from candlelab.streaming import jobs
from candlelab.streaming.sinks import newest_rows, read_stream_table, table_status

# A streaming file source takes a folder or a pattern. These patterns fit one name each, be it a file or a folder of parts.
FEED_TABLE = "feed_messages.parque[t]"
TOPIC_TABLE = "kafka_candles.parque[t]"


BREAKOUT_COLUMNS = "capture_seq bigint, pair_id string, open_time timestamp, close double, band_date date, lower_band double, upper_band double"


class LiveRun:
    """Folders of one live run: tables under the table root, checkpoints under the checkpoint root."""

    def __init__(self, spark: SparkSession, run_id: str | None = None):
        self.spark = use_utc(spark)
        self.run_id = run_id or new_run_id()
        self.tables = f"{table_root(spark)}/live/{self.run_id}"
        self.checkpoints = f"{checkpoint_root(spark)}/live/{self.run_id}"

    def table(self, name: str) -> str:
        return f"{self.tables}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored topic records read as one stream over all candle topics."""
    return topics.read_candle_stream(use_utc(spark), source="parquet", path=f"{data_dir.rstrip('/')}/{TOPIC_TABLE}")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored capture read as a stream of feed messages."""
    return use_utc(spark).readStream.schema(FEED_MESSAGE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{FEED_TABLE}")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Feed ------------------------------------------------------------------------------------------


def run_normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed messages as typed candle records."""
    return feed.normalize_feed(table(spark, data_dir, "feed_messages"))


def run_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages rejected as malformed, unchanged."""
    return feed.feed_rejects(table(spark, data_dir, "feed_messages"))


def _producer(spark: SparkSession, data_dir: str, default_topic: str | None) -> DataFrame:
    run = LiveRun(spark)
    registry = table(spark, data_dir, "pair_registry")
    sink = run.table("topic_records")
    messages = feed_stream(spark, data_dir)
    _drain(jobs.start_feed_producer(messages, registry, run.checkpoint("producer"), sink, default_topic=default_topic))
    return read_stream_table(spark, sink, feed.route_candles(messages, registry, default_topic).schema, batches=False)


def run_feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer: route accepted feed messages to per-pair topics, unknown symbols to the BTC topic."""
    return _producer(spark, data_dir, feed.DEFAULT_TOPIC)


def run_feed_to_topics_known_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer: route accepted feed messages to per-pair topics, dropping symbols without a topic."""
    return _producer(spark, data_dir, None)


def run_unrouted_feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed symbols that have no topic of their own."""
    normalized = feed.normalize_feed(table(spark, data_dir, "feed_messages"))
    return feed.unrouted_symbols(normalized, table(spark, data_dir, "pair_registry"))


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.normalize_feed(table(spark, data_dir, "feed_messages"))


def run_feed_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute window statistics per symbol, straight from the captured feed."""
    return windows.window_statistics(
        _normalized(spark, data_dir), key="symbol", trades="number_of_trades", order=windows.FEED_ORDER
    )


def run_feed_window_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar turnover per five-minute window from the feed, over USDT-quoted symbols."""
    rows = _normalized(spark, data_dir).where(F.col("symbol").endswith("USDT"))
    return windows.window_turnover(rows)


def run_feed_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages whose running close is at least 1% from their minute's open."""
    return windows.price_alerts(
        _normalized(spark, data_dir),
        keep=("capture_seq", "symbol", "event_time"),
        truncate_minute=False,
    )


def run_extend_minute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute table of the candle files, extended and filled with finished candles of the feed."""
    store = TableStore(spark)
    load_minute_candles(candle_rows(spark, data_dir), store)
    closed = feed.closed_candles(table(spark, data_dir, "feed_messages"), table(spark, data_dir, "pair_registry"))
    return extend_minute_table(closed, store)


def run_live_band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alerts for finished feed candles outside the latest daily bands of the stored indicator table."""
    run = LiveRun(spark)
    indicators = historical.run_build_technical_indicators(spark, data_dir)
    closed = feed.closed_candles(feed_stream(spark, data_dir), table(spark, data_dir, "pair_registry"))
    sink = run.table("band_breakouts")
    _drain(jobs.start_band_breakouts(closed, indicators, sink, run.checkpoint("breakouts"), trigger="available_now"))
    return read_stream_table(spark, sink, StructType.fromDDL(BREAKOUT_COLUMNS), batches=False)


# Topic records ---------------------------------------------------------------------------------


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.decode_candles(table(spark, data_dir, "kafka_candles"))


def run_decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candle rows decoded from the topic records."""
    return _decoded(spark, data_dir).drop("timestamp")


def run_topic_record_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records appended more than once by producer retries."""
    return topics.topic_record_repeats(table(spark, data_dir, "kafka_candles"))


def run_late_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that reached the broker over ten minutes after their window closed."""
    return topics.late_topic_records(_decoded(spark, data_dir))


def run_window_statistics_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics per pair over the newest update of each minute candle."""
    return windows.window_statistics(_decoded(spark, data_dir), latest_only=True)


def run_price_alerts_lookback_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price alerts against the opens of a record's own minute and the five before it."""
    return windows.price_alerts_lookback(_decoded(spark, data_dir), lookback_minutes=5)


# Live jobs -------------------------------------------------------------------------------------


def continue_statistics(records: DataFrame, run: LiveRun, size: str = "5 minutes") -> DataFrame:
    """Take in what ``records`` holds beyond the last run's checkpoint, then stop; the stored table with its batch ids."""
    path = run.table(jobs.STATISTICS_TABLE)
    _drain(jobs.start_window_statistics(records, path, run.checkpoint("statistics"), size, trigger="available_now"))
    return read_stream_table(run.spark, path, windows.window_statistics(topics.decode_candles(records)).schema)


def stream_statistics(spark: SparkSession, data_dir: str, run: LiveRun, size: str = "5 minutes") -> DataFrame:
    return continue_statistics(topic_stream(spark, data_dir), run, size)


def stream_turnover(spark: SparkSession, data_dir: str, run: LiveRun, size: str = "5 minutes") -> DataFrame:
    path = run.table(jobs.TURNOVER_TABLE)
    _drain(jobs.start_window_turnover(topic_stream(spark, data_dir), path, run.checkpoint("turnover"), size, trigger="available_now"))
    return read_stream_table(spark, path, windows.window_turnover(_decoded(spark, data_dir)).schema)


def run_stream_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-pair window statistics; the newest stored row of each window and pair."""
    stored = stream_statistics(spark, data_dir, LiveRun(spark))
    return newest_rows(stored, ["window_start", "pair_id"]).select(
        "window_start", "window_end", "pair_id", "avg_num_trades", "avg_volume", "moving_avg_close",
        "upper_band", "lower_band", "trend",
    )


def run_stream_window_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live turnover per five-minute window; the newest stored row of each window."""
    stored = stream_turnover(spark, data_dir, LiveRun(spark))
    return newest_rows(stored, ["window_start"]).select(
        "window_start", "window_end", "total_quote_asset_volume", "avg_quote_asset_volume"
    )


def run_window_turnover_10_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live turnover per ten-minute window; the newest stored row of each window."""
    stored = stream_turnover(spark, data_dir, LiveRun(spark), size="10 minutes")
    return newest_rows(stored, ["window_start"]).select(
        "window_start", "window_end", "total_quote_asset_volume", "avg_quote_asset_volume"
    )


def run_stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live price alerts, appended as records arrive."""
    run = LiveRun(spark)
    sink = run.table("price_alerts")
    _drain(jobs.start_price_alerts(topic_stream(spark, data_dir), sink, run.checkpoint("alerts"), trigger="available_now"))
    return read_stream_table(spark, sink, windows.price_alerts(_decoded(spark, data_dir)).schema, batches=False)


def run_archive_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle message of the topics once, without the producer's repeats."""
    run = LiveRun(spark)
    path, records = run.table("candle_archive"), topic_stream(spark, data_dir)
    _drain(jobs.start_candle_archive(records, path, run.checkpoint("archive"), trigger="available_now"))
    schema = topics.decode_candles(records).schema
    stored = read_stream_table(spark, path, StructType([schema[c] for c in jobs.ARCHIVE_COLUMNS]), batches=False)
    return stored.select(*jobs.ARCHIVE_COLUMNS)


def run_stream_taker_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live taker turnover per window with the count of records above the window mean."""
    run = LiveRun(spark)
    path = run.table("taker_surges")
    query = jobs.start_taker_surges(
        topic_stream(spark, data_dir), path, run.table("taker_histogram"), run.checkpoint("taker"), trigger="available_now"
    )
    _drain(query)
    stored = read_stream_table(spark, path, windows.taker_volume_surges(_decoded(spark, data_dir)).schema)
    return newest_rows(stored, ["window_start"]).select(
        "window_start", "window_end", "total_taker_quote_asset_volume", "avg_taker_quote_asset_volume", "count_above_avg"
    )


def live_refresh(spark: SparkSession, data_dir: str, run: LiveRun) -> DataFrame:
    """Run both live window jobs side by side until caught up; report each table's current and stored rows."""
    stats_path, turnover_path = run.table(jobs.STATISTICS_TABLE), run.table(jobs.TURNOVER_TABLE)
    queries = [
        jobs.start_window_statistics(topic_stream(spark, data_dir), stats_path, run.checkpoint("statistics"), trigger="available_now"),
        jobs.start_window_turnover(topic_stream(spark, data_dir), turnover_path, run.checkpoint("turnover"), trigger="available_now"),
    ]
    try:
        for q in queries:
            _drain(q)
    finally:
        for q in queries:
            q.stop()
    decoded = _decoded(spark, data_dir)
    stats = read_stream_table(spark, stats_path, windows.window_statistics(decoded).schema)
    turnover = read_stream_table(spark, turnover_path, windows.window_turnover(decoded).schema)
    return table_status(stats, ["window_start", "pair_id"]).select(
        F.lit(jobs.STATISTICS_TABLE).alias("table_name"), "current_rows", "stored_rows"
    ).unionByName(
        table_status(turnover, ["window_start"]).select(
            F.lit(jobs.TURNOVER_TABLE).alias("table_name"), "current_rows", "stored_rows"
        )
    )


def run_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both live window jobs from one entry point, with one checkpoint each."""
    return live_refresh(spark, data_dir, LiveRun(spark))
