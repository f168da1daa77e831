"""Intermediate tables in the shared checkpoint folder, and batch-wise Python steps with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string
from pyspark.sql.window import Window

from candlelab.session import checkpoint_root, new_run_id

# Rows handed to Python code at once; texts are long, so slices are kept short.
SLICE_ROWS = 256


def stage_path(df: DataFrame, label: str) -> str:
    """A new folder for one run's table, in the storage that all executors share."""
    return f"{checkpoint_root(df.sparkSession)}/staged/{label}-{new_run_id()}"


def stage(df: DataFrame, label: str, file_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and return it read back.

    Later steps restart from the files, not from lost executors. The folder stays, as results read from it
    lazily; remove old ones with the checkpoint folder's own retention.

    Spark unpacks up to 4,096 rows of a file at once. Where rows are very large, ``file_rows`` keeps files, and so the
    memory of their readers, small.
    """
    path = stage_path(df, label)
    writer = df.write.option("compression", "zstd")
    (writer.option("maxRecordsPerFile", file_rows) if file_rows else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add a number to each row that stays the same whenever the rows are read again.

    It is made of the row's file and its place there, so rows of stored tables need no numbered copy; others are stored first.
    """
    try:
        place = df.metadataColumn("_metadata")
        located = df.select("*", place["file_path"].alias("_row_path"), place["row_index"].alias("_row_index"))
    except AnalysisException:
        return number_rows(stage(df, "rows-to-number"), name)
    # One row per file, as many as Spark's driver lists for a scan anyway.
    files = located.groupBy("_row_path").agg(F.max("_row_index").alias("last")).withColumn("_row_file", F.row_number().over(Window.orderBy("_row_path")))
    files = stage(files.select("_row_path", F.shiftleft(F.col("_row_file").cast("long"), 36).alias("_row_file")), "file-numbers")
    return located.join(files, "_row_path").withColumn(name, F.col("_row_file") + F.col("_row_index")).drop("_row_path", "_row_file", "_row_index")


def map_slices(df: DataFrame, step: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Apply Python code to short slices of rows.

    ``step()`` runs once per task and returns the function that turns a slice into columns, a dict from name to
    values. That function's state, such as a tokenizer, therefore lives as long as the task.
    """
    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = step()
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                columns = handle(batch.slice(lo, SLICE_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def schema_of(df: DataFrame, *columns: str) -> str:
    """The named columns of ``df`` as a schema string, for steps that pass them through."""
    fields = {f.name: f for f in df.schema}
    return ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in columns)


__all__ = ["StructType", "map_slices", "number_rows", "schema_of", "stage", "stage_path"]
