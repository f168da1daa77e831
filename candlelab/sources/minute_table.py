"""The minute candle table: full loads and incremental merges by pair and minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from candlelab.schema import MEASURE_COLUMNS, MINUTE_COLUMNS
from candlelab.sources.candle_files import clean_candles
from candlelab.sources.tables import TableStore

MINUTE_TABLE = "minute_candlesticks"


def _stored_layout(candles: DataFrame) -> DataFrame:
    # Folders by pair and year: a pair-year holds at most 527,040 minutes, one file each,
    # and readers of one pair or one year skip the other folders.
    return candles.withColumn("year", F.year("open_time"))


# Stored columns, folder columns included; pair ids stay text whatever they look like.
STORED_SCHEMA = StructType(
    [
        StructField("open_time", TimestampType()),
        *[StructField(c, LongType() if c == "number_of_trades" else DoubleType()) for c in MEASURE_COLUMNS],
        StructField("pair_id", StringType()),
        StructField("year", IntegerType()),
    ]
)


PARTS = ("pair_id", "year")


def _write(candles: DataFrame, store: TableStore, run_id: str | None) -> DataFrame:
    path = store.write(_stored_layout(candles), MINUTE_TABLE, run_id, sort_by=("open_time",), partition_by=PARTS)
    return store.read_path(path, STORED_SCHEMA).select(*MINUTE_COLUMNS)


def _in_parts(rows: DataFrame) -> Column:
    """A filter on the pair-years that ``rows`` touch; it reads folder columns alone, so that other folders are skipped."""
    part = F.concat_ws("/", "year", "pair_id")
    # At most one entry per stored folder.
    return part.isin([r[0] for r in rows.select(part).distinct().collect()])


def _change_parts(candles: DataFrame, store: TableStore, run_id: str | None, keep_stored: bool) -> DataFrame:
    """Add cleaned candles to the stored table and rewrite only the pair-years in which something changes.

    For minutes that both have, the stored candle stays with ``keep_stored``; otherwise the new one replaces it.
    """
    key = ["pair_id", "open_time"]
    columns = [*MINUTE_COLUMNS, "year"]
    # Used for the filters below and for the write; a lost executor's share is computed again.
    new = _stored_layout(candles).select(*columns).persist()
    try:
        stored = store.read(MINUTE_TABLE, STORED_SCHEMA).select(*columns)
        met = stored.where(_in_parts(new))
        changes = new.join(met.select(*key), key, "left_anti") if keep_stored else new.subtract(met)
        changed = _in_parts(changes)
        old, fresh = stored.where(changed), new.where(changed)
        if keep_stored:
            fresh = fresh.join(old.select(*key), key, "left_anti")
        else:
            old = old.join(fresh.select(*key), key, "left_anti")
        store.write_parts(old.unionByName(fresh), MINUTE_TABLE, PARTS, run_id, sort_by=("open_time",))
    finally:
        new.unpersist()
    return read_minute_table(store)


def read_minute_table(store: TableStore) -> DataFrame:
    """The stored minute table with its table columns (the ``year`` folder column dropped)."""
    return store.read(MINUTE_TABLE, STORED_SCHEMA).select(*MINUTE_COLUMNS)


def load_minute_candles(raw: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Clean the raw rows and overwrite the minute table with them."""
    return _write(clean_candles(raw), store, run_id)


def feed_candles(closed: DataFrame) -> DataFrame:
    """One candle per pair and minute from finished feed records: the one with the latest event, then capture."""
    measures = F.struct(*[F.col(c) for c in MEASURE_COLUMNS])
    newest = closed.where(F.col("open_time").isNotNull()).groupBy("pair_id", "open_time").agg(F.max_by(measures, F.struct("event_time", "capture_seq")).alias("_r"))
    return newest.select("pair_id", "open_time", "_r.*").select(*MINUTE_COLUMNS)


def extend_minute_table(closed: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Add the minutes that the stored table lacks from finished feed records.

    Minutes that the table has stay as they are, so adding the same records again changes nothing.
    """
    return _change_parts(feed_candles(closed), store, run_id, keep_stored=True)


def merge_into_minute_table(batch_raw: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Upsert a batch of raw candle rows into the stored minute table by ``(pair_id, open_time)``.

    The batch is cleaned by the same rules as a full load (repeats once, minutes
    with differing rows left out); its kept minutes replace the table's rows
    with the same key, and all other table rows stay. Merging the same batch
    again writes no candle.
    """
    return _change_parts(clean_candles(batch_raw), store, run_id, keep_stored=False)
