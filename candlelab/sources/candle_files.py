"""Historical minute candles: one Parquet file per pair, named ``BASE-QUOTE.parquet``.

Reading keeps every row and tags it with its file; ``clean_candles`` then
applies the table rules: rows without a time are set aside, exact repeats
(overlapping downloads) count once, and a pair-minute that holds differing
rows (a revised candle) is left out entirely, since neither version can be
trusted. The result is unique on ``(pair_id, open_time)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelab.functions import utc_date
from candlelab.schema import CANDLE_FILE_SCHEMA, MEASURE_COLUMNS, MINUTE_COLUMNS

RAW_COLUMNS = ["source_file", "open_time", *MEASURE_COLUMNS]


def read_candle_files(spark: SparkSession, paths: str | Sequence[str], pairs: Iterable[str] | None = None) -> DataFrame:
    """Read per-pair candle files with the declared schema, tagging each row with its file name.

    ``paths`` is a folder of ``<PAIR>.parquet`` files, or a list of files. With
    ``pairs``, only those pairs' files are read from the folder. No row is dropped.
    """
    if isinstance(paths, str):
        folder = paths.rstrip("/")
        files = [f"{folder}/{p}.parquet" for p in pairs] if pairs is not None else [folder]
    else:
        files = list(paths)
    raw = spark.read.schema(CANDLE_FILE_SCHEMA).parquet(*files)
    # A pair written by Spark is a folder BASE-QUOTE.parquet of part files: name the pair by the folder.
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+\.parquet)/[^/]+$", 1)
    name = F.when(folder != "", folder).otherwise(F.col("_metadata.file_name"))
    return raw.select(name.alias("source_file"), *CANDLE_FILE_SCHEMA.fieldNames())


def pair_of_file(source_file: Column | str) -> Column:
    """The pair id is the file name without its ``.parquet`` suffix, case as written."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_replace(c, r"\.parquet$", "")


def tag_pairs(raw: DataFrame) -> DataFrame:
    """Add ``pair_id`` from ``source_file``."""
    return raw.withColumn("pair_id", pair_of_file("source_file"))


def _typed(c: str) -> Column:
    return F.col(c).cast("bigint" if c == "number_of_trades" else "double")


def clean_candles(raw: DataFrame) -> DataFrame:
    """Unique minute candles from raw tagged rows.

    One aggregate on ``(pair_id, open_time)``: a key is kept when its rows have
    the same NULL columns and each measure's min equals its max, which is
    exactly "all rows identical". The partial buffer is two values per measure
    plus the NULL pattern, and partial aggregation collapses repeated copies
    before the shuffle, so a file full of copies does not overload one task.
    Prices and volumes widen to double, the trade count to bigint.
    """
    # The NULL filters on the keys (and on the day derived from open_time) are the
    # ones joins downstream would infer; stating them here gives every branch of
    # a plan the same subtree, so Spark runs this aggregate once and reuses it.
    rows = raw.where(F.col("source_file").isNotNull()) if "source_file" in raw.columns else raw
    rows = tag_pairs(rows) if "pair_id" not in rows.columns else rows
    keyed = F.col("open_time").isNotNull() & F.col("pair_id").isNotNull() & utc_date("open_time").isNotNull()
    rows = rows.where(keyed).select(
        "pair_id", "open_time", *[_typed(c).alias(c) for c in MEASURE_COLUMNS]
    )
    # Which measures are NULL, as one integer per row: rows agree on it exactly when
    # they have the same NULL columns.
    null_pattern = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(MEASURE_COLUMNS)), F.lit(0))
    aggs = [F.min(null_pattern).alias("_nulls_lo"), F.max(null_pattern).alias("_nulls_hi")]
    for c in MEASURE_COLUMNS:
        aggs += [F.min(c).alias(c), F.max(c).alias(f"_max_{c}")]
    grouped = rows.groupBy("pair_id", "open_time").agg(*aggs)
    # Same NULL columns, and each column's smallest value equal to its largest: all rows identical.
    same = F.col("_nulls_lo") == F.col("_nulls_hi")
    for c in MEASURE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_max_{c}"))
    return grouped.where(same).select(*MINUTE_COLUMNS)


def with_date(candles: DataFrame) -> DataFrame:
    """Add the UTC calendar ``date`` of ``open_time``."""
    return candles.withColumn("date", utc_date("open_time"))


def _row_groups(raw: DataFrame) -> DataFrame:
    """Per (source_file, open_time): rows and distinct rows, NULL equal to NULL."""
    whole_row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return raw.groupBy("source_file", "open_time").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(whole_row).alias("distinct_rows"),
    )


def candle_key_conflicts(raw: DataFrame) -> DataFrame:
    """Pair-minutes whose rows are not all the same, with their row and distinct-row counts."""
    groups = _row_groups(raw.where(F.col("open_time").isNotNull()))
    return groups.where(F.col("distinct_rows") > 1).select(
        pair_of_file("source_file").alias("pair_id"), "open_time", "row_count", "distinct_rows"
    )


def candle_file_summary(raw: DataFrame) -> DataFrame:
    """Ingestion report per file: rows, rows without time, exact repeats, conflicting minutes, time range."""
    groups = _row_groups(raw)
    timed = F.col("open_time").isNotNull()
    return groups.groupBy("source_file").agg(
        F.sum("row_count").alias("row_count"),
        F.coalesce(F.sum(F.when(~timed, F.col("row_count"))), F.lit(0)).alias("null_open_time_rows"),
        F.coalesce(F.sum(F.when(timed, F.col("row_count") - F.col("distinct_rows"))), F.lit(0)).alias("repeated_rows"),
        F.count_if(timed & (F.col("distinct_rows") > 1)).alias("conflicting_minutes"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
    ).select(
        "source_file",
        pair_of_file("source_file").alias("pair_id"),
        F.col("row_count").cast("bigint"),
        F.col("null_open_time_rows").cast("bigint"),
        F.col("repeated_rows").cast("bigint"),
        F.col("conflicting_minutes").cast("bigint"),
        "first_open_time",
        "last_open_time",
    )


def candle_coverage(candles: DataFrame) -> DataFrame:
    """Per pair and UTC day: minutes present out of 1,440, minutes missing, and the longest run of missing minutes.

    Gaps are measured inside the day, from midnight to the first candle, between
    consecutive candles, and from the last candle to the end of the day. The
    window runs on ``(pair_id, date)``, at most 1,440 rows.
    """
    rows = with_date(candles.select("pair_id", "open_time"))
    minute_of_day = (
        (F.unix_seconds("open_time") - F.unix_seconds(F.to_timestamp(F.col("date")))) / 60
    ).cast("int")
    rows = rows.withColumn("_m", minute_of_day)
    in_day = Window.partitionBy("pair_id", "date").orderBy("_m")
    gap_before = F.col("_m") - F.coalesce(F.lag("_m").over(in_day), F.lit(-1)) - 1
    rows = rows.withColumn("_gap", gap_before)
    per_day = rows.groupBy("pair_id", "date").agg(
        F.count(F.lit(1)).alias("minutes_present"),
        F.max("_gap").alias("_inner_gap"),
        F.max("_m").alias("_last"),
    )
    trailing = F.lit(1439) - F.col("_last")
    return per_day.select(
        "pair_id",
        "date",
        F.col("minutes_present").cast("bigint").alias("minutes_present"),
        (F.lit(1440) - F.col("minutes_present")).cast("bigint").alias("minutes_missing"),
        F.greatest(F.col("_inner_gap"), trailing).cast("bigint").alias("longest_gap_minutes"),
    )


def listing_check(candles: DataFrame, registry: DataFrame) -> DataFrame:
    """Per pair with candles: whether the registry lists it, its listing day, and its candle span.

    ``starts_before_listing`` flags a history that begins before the pair was
    listed. Candles are reduced to one row per pair before they meet the
    registry, which is broadcast only under a size bound.
    """
    spans = candles.groupBy("pair_id").agg(
        F.to_date(F.min("open_time")).alias("first_date"),
        F.to_date(F.max("open_time")).alias("last_date"),
    )
    listed = registry.select("pair_id", "listed_on").groupBy("pair_id").agg(F.min("listed_on").alias("listed_on"))
    out = spans.join(listed, "pair_id", "left")
    return out.select(
        "pair_id",
        F.col("listed_on").isNotNull().alias("registered"),
        "listed_on",
        "first_date",
        "last_date",
        F.coalesce(F.col("first_date") < F.col("listed_on"), F.lit(False)).alias("starts_before_listing"),
    )
