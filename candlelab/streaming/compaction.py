"""Keeping live tables small while their jobs run.

A live job appends the changed rows of each micro-batch, so its table grows by a folder per batch and holds outdated rows.
A ``Compactor`` works inside the job, between two batches. It moves the newest row of every key to a compacted table
beside the appended one, ``<path>_compacted``, and rewrites only the days that the batches since the last time touched.

The version of the compacted table names the last batch in it. Readers take that version and the batches after it, so they
find the same current rows before, during and after a compaction, and a compaction that fails changes nothing for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from candlelab.functions import utc_date
from candlelab.session import new_run_id
from candlelab.sources.tables import TableStore

ROWS = "rows"
DAY = "compacted_day"


def compacted_store(spark: SparkSession, path: str) -> TableStore:
    return TableStore(spark, f"{path}_compacted")


def last_batch_in(version: str) -> int:
    """The last batch that a version of a compacted table covers."""
    return int(version.split("=", 1)[1].split("-", 1)[0])


def with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


def newest_with_batch(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of each key that the highest batch id wrote, with that id; columns as in ``table``."""
    newest = table.groupBy(*key).agg(F.max_by(F.struct(*[c for c in table.columns if c not in key]), "batch_id").alias("_r"))
    return newest.select(*key, "_r.*").select(*table.columns)


class Compactor:
    """Compacts the table at ``path`` after every ``every`` batches with rows.

    ``schema`` holds the columns that the job writes, ``key`` those that name a row, and ``time`` the timestamp whose day
    places it. Files that a compaction replaces are removed at the next one, so that readers at work keep theirs. Only files
    that this object saw written are removed: those of an earlier run since its last two compactions stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], time: str = "window_start", every: int = 12):
        self.spark, self.path, self.key, self.time, self.every = spark, path, list(key), time, every
        self.schema = with_batch_id(schema)
        self.store = compacted_store(spark, path)
        self.waiting = 0
        self.made: set[str] = set()
        self.replaced: set[str] = set()

    def after_batch(self, batch_id: int) -> None:
        """To be called once a batch is written, before the next one starts."""
        self.made.add(f"{self.path}/batch_id={batch_id}")
        self.waiting += 1
        if self.waiting >= self.every:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Move the current rows of all batches up to ``batch_id`` to the compacted table."""
        versions = self.store.snapshots(ROWS)
        done = last_batch_in(versions[-1]) if versions else -1
        if batch_id <= done:
            # A retried batch, which the table already holds.
            return
        appended = self.spark.read.schema(self.schema).parquet(self.path)
        rows = appended.where((F.col("batch_id") > done) & (F.col("batch_id") <= batch_id)).withColumn(DAY, utc_date(self.time))
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        if not days:
            return
        run_id, before = f"{batch_id:012d}-{new_run_id()}", {}
        if versions:
            before = self.store.parts(ROWS)
            stored = self.store.read(ROWS, StructType([*self.schema.fields, StructField(DAY, DateType())]))
            rows = rows.unionByName(stored.where(F.col(DAY).isin(days)).select(*rows.columns))
            self.store.write_parts(newest_with_batch(rows, self.key), ROWS, (DAY,), run_id)
        else:
            self.store.write(newest_with_batch(rows, self.key), ROWS, run_id, partition_by=(DAY,))
        self.waiting = 0
        self._remove_replaced(before, versions, batch_id)

    def _remove_replaced(self, before: dict[str, str], versions: list[str], batch_id: int) -> None:
        for old in self.replaced:
            path, fs = self.store._fs(old)
            fs.delete(path, True)
        self.made -= self.replaced
        folder, after = f"{self.store.root}/{ROWS}", self.store.parts(ROWS)
        gone = {f"{folder}/{snapshot}/{part}" for part, snapshot in before.items() if after[part] != snapshot}
        gone |= {f"{folder}/{v}" for v in versions if v.startswith("manifest=")}
        gone |= {m for m in self.made if m.startswith(f"{self.path}/batch_id=") and int(m.rsplit("=", 1)[1]) <= batch_id}
        self.replaced = gone & self.made
        newest = self.store.snapshots(ROWS)[-1]
        self.made |= {f"{folder}/{newest}"} if newest.startswith("manifest=") else set()
        self.made |= {f"{folder}/{snapshot}/{part}" for part, snapshot in after.items() if before.get(part) != snapshot}
