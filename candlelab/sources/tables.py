"""Written tables, replaced atomically.

A table is a folder ``<root>/<name>/`` holding one snapshot folder per run,
``snapshot=<run id>``. Run ids sort by time, and Spark marks a finished write
with ``_SUCCESS``, so the current table is the newest snapshot carrying that
marker. A run that fails part-way leaves no marker, and readers keep seeing
the previous snapshot: replacing a table never exposes half a table.
Nothing is deleted; older snapshots stay until an operator removes them.

A table laid out in folders can also be changed in parts. Such a run writes only
the folders that change, without the marker, and then a ``manifest=<run id>``
that names the snapshot holding the current version of every folder. The
manifest's own marker makes the change visible.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlelab.session import new_run_id, table_root


class TableStore:
    """Tables under one root folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or table_root(spark)).rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def snapshots(self, name: str) -> list[str]:
        """Finished versions of a table, full snapshots and manifests, oldest first."""
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        done = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(("snapshot=", "manifest=")):
                if fs.exists(child.suffix("/_SUCCESS")):
                    done.append(child.getName())
        return sorted(done, key=lambda version: version.split("=", 1)[1])

    def current_path(self, name: str) -> str:
        snaps = self.snapshots(name)
        if not snaps:
            raise FileNotFoundError(f"table {name!r} has no finished snapshot under {self.root}")
        return f"{self.root}/{name}/{snaps[-1]}"

    def exists(self, name: str) -> bool:
        return bool(self.snapshots(name))

    def read(self, name: str, schema: StructType | None = None, version: str | None = None) -> DataFrame:
        """The current version of a table, or the one named; if it was changed in parts, it may have a column ``snapshot`` too."""
        path = f"{self.root}/{name}/{version}" if version else self.current_path(name)
        if "/manifest=" not in path:
            return self.read_path(path, schema)
        folders = [f"{self.root}/{name}/{snapshot}/{folder}" for folder, snapshot in self.parts(name, version).items()]
        if not folders and schema is not None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        return (reader.schema(schema) if schema is not None else reader).parquet(*folders)

    def parts(self, name: str, version: str | None = None) -> dict[str, str]:
        """The folders of a table written with ``partition_by``, each with the snapshot that holds its current version."""
        path = f"{self.root}/{name}/{version}" if version else self.current_path(name)
        if "/manifest=" in path:
            return {r.folder: r.snapshot for r in self.spark.read.parquet(path).collect()}
        return dict.fromkeys(self._folders(path), path.rsplit("/", 1)[1])

    def _folders(self, snapshot_path: str) -> set[str]:
        """Folders with files in a snapshot, relative to it. Any schema will do, as no file is opened."""
        files = self.spark.read.schema("part string").parquet(snapshot_path).inputFiles()
        marker = f"/{snapshot_path.rsplit('/', 1)[1]}/"
        return {unquote(f).rsplit("/", 1)[0].split(marker, 1)[1] for f in files}

    def write_parts(self, df: DataFrame, name: str, partition_by: tuple[str, ...], run_id: str | None = None, sort_by: tuple[str, ...] = ()) -> None:
        """Replace the folders that ``df`` has rows for, and leave all others of the table as they are.

        Without rows the new version equals the one before. If another run changes the table meanwhile, the later
        manifest wins, so let one run at a time change a table.
        """
        run_id = run_id or new_run_id()
        current = self.parts(name)
        path = f"{self.root}/{name}/snapshot={run_id}"
        out = df.repartition(*partition_by).sortWithinPartitions(*partition_by, *sort_by)
        unmarked = out.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        unmarked.partitionBy(*partition_by).parquet(path)
        current |= dict.fromkeys(self._folders(path), f"snapshot={run_id}")
        manifest = self.spark.createDataFrame(sorted(current.items()), "folder string, snapshot string")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{name}/manifest={run_id}")

    def read_path(self, path: str, schema: StructType | None = None) -> DataFrame:
        """Read a snapshot; a ``schema`` also fixes the types of folder columns instead of inferring them."""
        reader = self.spark.read.option("basePath", path)
        return (reader.schema(schema) if schema is not None else reader).parquet(path)

    def write(
        self,
        df: DataFrame,
        name: str,
        run_id: str | None = None,
        sort_by: tuple[str, ...] = (),
        partition_by: tuple[str, ...] = (),
    ) -> str:
        """Write ``df`` as a new snapshot of ``name`` and return its path; readers switch once it finishes.

        With ``partition_by`` the snapshot is laid out in folders by those columns,
        one writer per folder, so readers filtering on them skip whole folders.
        """
        path = f"{self.root}/{name}/snapshot={run_id or new_run_id()}"
        out = df.repartition(*partition_by) if partition_by else df
        out = out.sortWithinPartitions(*sort_by) if sort_by else out
        out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def replace(
        self,
        df: DataFrame,
        name: str,
        run_id: str | None = None,
        sort_by: tuple[str, ...] = (),
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the table as now stored, columns in ``df``'s order."""
        stored = self.spark.read.parquet(self.write(df, name, run_id, sort_by, partition_by))
        return stored.select(*df.columns)


def register_views(store: TableStore, names: list[str] | None = None) -> list[str]:
    """Expose the current snapshot of each stored table as a temporary view for ``spark.sql``.

    Analysts can then query ``daily_candlesticks``, ``technical_indicators`` and
    the rest by name. Returns the names registered; tables never written are skipped.
    """
    registered = []
    for name in names or _table_names(store):
        if store.exists(name):
            store.read(name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def _table_names(store: TableStore) -> list[str]:
    p, fs = store._fs(store.root)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and not s.getPath().getName().startswith("_"))
