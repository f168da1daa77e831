"""Table sinks for live jobs.

Update-mode output is appended per micro-batch, with the batch id as a
partition column. A batch is written with dynamic partition overwrite, so a
retried batch replaces its own partition instead of adding rows, and the
newest row of a key is the one with the highest ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlelab.streaming.compaction import ROWS, Compactor, compacted_store, last_batch_in, with_batch_id


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id``; rerunning the batch rewrites the same partition."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def apply_trigger(writer, trigger: str):
    """Run the writer every ``trigger`` interval, or drain what is available now with "available_now"."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_stream_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    trigger: str = "5 minutes",
    name: str | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    compactor: Compactor | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch's output rows to the table at ``path``.

    ``mode="update"`` appends the windows changed in each batch; ``"append"``
    only final windows. A checkpoint is required: restarts resume from it.
    A ``compactor`` reduces the table to its current rows from time to time.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch, batch_id)
        else:
            write_batch(batch, path, batch_id)
        if compactor is not None:
            compactor.after_batch(batch_id)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()


def has_path(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_stream_table(spark: SparkSession, path: str, schema: StructType, batches: bool = True) -> DataFrame:
    """A live job's table with the columns its job writes; empty while the job has written nothing.

    ``batches`` adds the ``batch_id`` column that ``write_batch`` stores. Of a compacted table, these are the compacted rows
    and those of later batches.
    """
    if batches:
        schema = with_batch_id(schema)
    if not has_path(spark, path):
        return spark.createDataFrame([], schema)
    appended = spark.read.schema(schema).parquet(path)
    store = compacted_store(spark, path)
    versions = store.snapshots(ROWS) if batches else []
    if not versions:
        return appended
    # Both halves belong to one version, even if the job finishes another compaction meanwhile.
    compacted = store.read(ROWS, schema, version=versions[-1]).select(*schema.names)
    return compacted.unionByName(appended.where(F.col("batch_id") > last_batch_in(versions[-1])))


def newest_rows(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """The current row of each key: the one written by the highest batch id."""
    others = [c for c in table.columns if c not in (*key, "batch_id")]
    newest = table.groupBy(*key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return newest.select(*key, "_r.*")


def table_status(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct keys and stored rows of an appended table, in one aggregate."""
    per_key = table.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.count(F.lit(1)).alias("current_rows"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("stored_rows")
    )
