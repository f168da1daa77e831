"""Live jobs over the candle topics and the captured feed.

Each job reads a stream, applies the shared operators and writes through a
checkpointed sink, so a restart resumes from the last committed batch without
losing or repeating records. Sources and sinks are parameters; the Kafka
source and sink need the Kafka connector on the classpath, and any file
format with the same columns works in its place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from candlelab.functions import utc_date
from candlelab.operators import windows
from candlelab.sources.feed import DEFAULT_TOPIC, route_candles
from candlelab.sources.topics import decode_candles, message_id
from candlelab.streaming.compaction import Compactor, with_batch_id
from candlelab.streaming.sinks import apply_trigger, has_path, write_batch, write_stream_table

STATISTICS_TABLE = "real_time_statistics_fix"
TURNOVER_TABLE = "real_time_volume_stats"

ARCHIVE_COLUMNS = [
    "topic", "pair_id", "event_time", "open_time", "open", "high", "low", "close", "volume", "quote_asset_volume",
    "num_trades", "taker_base_asset_volume", "taker_quote_asset_volume",
]


def _decoded(records: DataFrame, delay: str) -> DataFrame:
    rows = decode_candles(records).where(F.col("open_time").isNotNull())
    return windows.with_lateness(rows, delay)


def start_window_statistics(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    size: str = "5 minutes",
    delay: str = "10 minutes",
    trigger: str = "5 minutes",
    latest_only: bool = False,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Per pair and window statistics, bands and trend, appended per batch.

    Every message counts and changed windows are appended in update mode. With
    ``latest_only`` the job first keeps the newest update of each pair-minute;
    that chain of two aggregations runs in append mode, so each window is
    written once, when the watermark has passed it. With ``compact_every`` the
    table is reduced to its current rows after so many batches.
    """
    stats = windows.window_statistics(_decoded(records, delay), size, latest_only=latest_only)
    compactor = _compactor(stats, table_path, ["window_start", "pair_id"], compact_every)
    return write_stream_table(stats, table_path, checkpoint, "append" if latest_only else "update", trigger, compactor=compactor)


def _compactor(rows: DataFrame, path: str, key: list[str], every: int | None) -> Compactor | None:
    return Compactor(rows.sparkSession, path, rows.schema, key, every=every) if every else None


def start_window_turnover(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    size: str = "5 minutes",
    delay: str = "10 minutes",
    trigger: str = "5 minutes",
    compact_every: int | None = None,
) -> StreamingQuery:
    """Total and mean quote turnover per window across all topics, appended per batch in update mode."""
    turnover = windows.window_turnover(_decoded(records, delay), size)
    compactor = _compactor(turnover, table_path, ["window_start"], compact_every)
    return write_stream_table(turnover, table_path, checkpoint, "update", trigger, compactor=compactor)


def start_candle_archive(records: DataFrame, table_path: str, checkpoint: str, trigger: str = "5 minutes") -> StreamingQuery:
    """Keep every candle message once, however often and however late the producer repeats it.

    Copies of a message name the same candle minute, so each batch is compared only with the stored messages of its own
    days. The stream keeps no state, and a retried batch replaces what it wrote before. Messages without a readable candle
    time are left out. ``ARCHIVE_COLUMNS`` are the columns for readers.
    """
    rows = decode_candles(records, message_id=message_id()).where(F.col("open_time").isNotNull())
    rows = rows.select(*ARCHIVE_COLUMNS, "message_id", utc_date("open_time").alias("day"))
    schema = with_batch_id(rows.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["day", "message_id"]).persist()
        # At most one folder per day, however many messages it has.
        folders = [f"{table_path}/day={r.day}" for r in batch.select("day").distinct().collect()]
        folders = [f for f in folders if has_path(batch.sparkSession, f)]
        new = batch
        if folders:
            stored = batch.sparkSession.read.schema(schema).option("basePath", table_path).parquet(*folders)
            earlier = stored.where(F.col("batch_id") < batch_id).select("day", "message_id")
            new = batch.join(earlier, ["day", "message_id"], "left_anti")
        # A task writes one topic's messages of one day.
        write_batch(new.repartition("day", "topic"), table_path, batch_id, partition_by=("day",))
        batch.unpersist()

    return write_stream_table(rows, table_path, checkpoint, "append", trigger, on_batch=on_batch)


def start_price_alerts(
    records: DataFrame,
    sink_path: str,
    checkpoint: str,
    threshold_pct: float = 1.0,
    trigger: str = "5 minutes",
    lookback_minutes: int = 0,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Emit price alerts; the file sink's commit log keeps each alert exactly once across restarts.

    With no lookback each record carries its own minute's open and alerts leave
    as records arrive. With ``lookback_minutes`` a record is also compared with
    the opens of earlier minutes: each pair-minute's open is a watermarked
    aggregate, joined back to the records over a bounded time range, so state
    holds only minutes the watermark has not passed, and alerts leave once the
    minute's open is final.
    """
    decoded = decode_candles(records)
    if lookback_minutes:
        alerts = _lookback_alerts(decoded, threshold_pct, lookback_minutes, delay)
    else:
        alerts = windows.price_alerts(decoded, threshold_pct)
    writer = alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start(sink_path)


def band_periods(indicators: DataFrame) -> DataFrame:
    """Bands with the days they hold for, ``band_date < day <= band_until``, one row per month that these days touch.

    A pair's latest bands hold for ever. They are listed up to the month after the last date of all, which stands for
    every later month.
    """
    until = F.lead("date").over(Window.partitionBy("pair_id").orderBy("date"))
    rows = indicators.select("pair_id", F.col("date").alias("band_date"), until.alias("band_until"), "lower_band", "upper_band")
    last = F.add_months(F.trunc(F.lit(last_date(indicators)), "month"), 1)
    months = F.sequence(F.trunc("band_date", "month"), F.coalesce(F.trunc("band_until", "month"), last), F.expr("INTERVAL 1 MONTH"))
    return rows.withColumn("month", F.explode(months))


def last_date(indicators: DataFrame) -> dt.date:
    return indicators.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)


def start_band_breakouts(
    candles: DataFrame,
    indicators: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str = "5 minutes",
) -> StreamingQuery:
    """Emit finished feed candles that closed outside their pair's latest earlier daily bands, as they arrive.

    ``candles`` is a stream of records with ``capture_seq, pair_id, open_time, close``, ``indicators`` a stored table, read
    as it stands when the job starts. A candle meets only the bands of its month. The file sink's commit log keeps each
    alert exactly once across restarts.
    """
    last = F.add_months(F.trunc(F.lit(last_date(indicators)), "month"), 1)
    day = utc_date("open_time")
    rows = candles.select("capture_seq", "pair_id", "open_time", "close", day.alias("day"), F.least(F.trunc(day, "month"), last).alias("month"))
    in_period = (F.col("day") > F.col("band_date")) & (F.col("band_until").isNull() | (F.col("day") <= F.col("band_until")))
    outside = (F.col("close") > F.col("upper_band")) | (F.col("close") < F.col("lower_band"))
    alerts = rows.join(band_periods(indicators), ["pair_id", "month"]).where(in_period & outside)
    alerts = alerts.select("capture_seq", "pair_id", "open_time", "close", "band_date", "lower_band", "upper_band")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start(sink_path)


def _lookback_alerts(decoded: DataFrame, threshold_pct: float, lookback_minutes: int, delay: str) -> DataFrame:
    rows = decoded.where(F.col("open_time").isNotNull() & F.col("close").isNotNull())
    rows = rows.withColumn("_minute", F.date_trunc("minute", "open_time")).withWatermark("_minute", delay)
    opens = (
        rows.where(F.col("event_time").isNotNull())
        .groupBy(F.col("pair_id").alias("_open_pair"), F.col("_minute").alias("minute_start_time"))
        .agg(F.min_by("open", F.struct("event_time", "partition", "offset")).alias("minute_start_price"))
        .where(F.col("minute_start_price").isNotNull() & (F.col("minute_start_price") != 0))
    )
    in_range = (
        (F.col("pair_id") == F.col("_open_pair"))
        & (F.col("minute_start_time") <= F.col("_minute"))
        & (F.col("minute_start_time") >= F.col("_minute") - F.make_dt_interval(mins=F.lit(int(lookback_minutes))))
    )
    joined = rows.join(opens, in_range)
    change = F.try_divide(F.col("close") - F.col("minute_start_price"), F.col("minute_start_price")) * F.lit(100.0)
    out = joined.select(
        "topic", "partition", "offset", "pair_id", "event_time", "minute_start_time", "minute_start_price", "close",
        change.alias("price_change_percent"),
    )
    return out.where(F.abs("price_change_percent") >= F.lit(float(threshold_pct)))


def start_taker_surges(
    records: DataFrame,
    table_path: str,
    histogram_path: str,
    checkpoint: str,
    size: str = "5 minutes",
    delay: str = "10 minutes",
    trigger: str = "5 minutes",
) -> StreamingQuery:
    """Per window: total and mean taker turnover and the count of records above the mean.

    The count above the mean needs every value of a window, and the mean is
    known only when the window is complete. Instead of gathering a window's
    values in one state entry, the streaming state is a histogram keyed by
    ``(window, value)``, spread over all state partitions. Each batch stores its
    changed histogram rows and recomputes the changed windows exactly from the
    stored histogram; windows behind the watermark take no more records.
    """
    rows = _decoded(records, delay)
    value = F.col("taker_quote_asset_volume")
    hist = rows.groupBy(F.window("open_time", size).alias("window"), value.alias("value")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    hist = hist.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "value",
        "copies",
        F.to_date(F.col("window.start")).alias("window_day"),
    )

    schema = with_batch_id(hist.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept while in use, so the stateful aggregation behind ``batch`` runs once per micro-batch.
        batch = batch.persist()
        # A day is at most one folder name, however many records it has.
        spans = batch.groupBy("window_day").agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).collect()
        days = [r.window_day for r in spans]
        if days:
            # A live batch holds a few windows of one day, or of two at midnight, and is spread by value. A job that catches up
            # writes one file a day.
            spread = ["window_start", "value"] if len(days) <= 2 else ["window_day"]
            write_batch(batch.repartition(*spread), histogram_path, batch_id, partition_by=("window_day",))
            folders = [f"{histogram_path}/window_day={day}" for day in days]
            stored = batch.sparkSession.read.schema(schema).option("basePath", histogram_path).parquet(*folders)
            changed = batch.select("window_start").distinct()
            # Reaches the scan, which skips the files of the day's other hours.
            in_span = F.col("window_start").between(min(r.first for r in spans), max(r.last for r in spans))
            history = stored.where((F.col("batch_id") <= batch_id) & in_span).join(changed, "window_start")
            current = history.groupBy("window_start", "window_end", "value").agg(F.max_by("copies", "batch_id").alias("copies"))
            write_batch(surges_from_histogram(current), table_path, batch_id)
        batch.unpersist()

    return write_stream_table(hist, table_path, checkpoint, "update", trigger, on_batch=on_batch)


def surges_from_histogram(hist: DataFrame) -> DataFrame:
    """Window totals, means and counts above the mean from ``(window, value, copies)`` rows."""
    valued = F.col("value").isNotNull()
    stats = hist.groupBy("window_start", "window_end").agg(
        F.sum(F.when(valued, F.col("value") * F.col("copies"))).alias("total_taker_quote_asset_volume"),
        F.sum(F.when(valued, F.col("copies"))).alias("_n"),
        F.min("value").alias("_least"),
        F.max("value").alias("_most"),
    )
    mean = windows.mean_in_range(F.try_divide("total_taker_quote_asset_volume", "_n"), F.col("_least"), F.col("_most"))
    stats = stats.withColumn("avg_taker_quote_asset_volume", mean).drop("_least", "_most")
    joined = hist.join(stats, ["window_start", "window_end"])
    above = F.when(F.col("value") > F.col("avg_taker_quote_asset_volume"), F.col("copies")).otherwise(F.lit(0))
    return joined.groupBy(
        "window_start", "window_end", "total_taker_quote_asset_volume", "avg_taker_quote_asset_volume"
    ).agg(F.sum(above).cast("bigint").alias("count_above_avg"))


def start_feed_producer(
    feed: DataFrame,
    registry: DataFrame,
    checkpoint: str,
    sink_path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    default_topic: str | None = DEFAULT_TOPIC,
    trigger: str = "available_now",
) -> StreamingQuery:
    """Publish accepted feed messages as flat candle records to their per-pair topics.

    With ``kafka_options`` records go to Kafka (topic column per record, key and
    value as UTF-8); otherwise to a Parquet sink at ``sink_path`` with the same
    columns plus ``capture_seq``. After a restart from the checkpoint the Parquet
    sink holds every message once; Kafka may get those of the last batch again.
    """
    records = route_candles(feed, registry, default_topic)
    if kafka_options:
        writer = records.select("topic", "key", "value").writeStream.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer = writer.option("checkpointLocation", checkpoint)
        return apply_trigger(writer, trigger).start()
    writer = records.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start(sink_path)
