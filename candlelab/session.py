"""Session settings the jobs rely on, and where they keep state.

All calendar logic (days, months, five-minute windows) is defined in UTC, so
every job pins ``spark.sql.session.timeZone`` to UTC before planning.
Tables and streaming checkpoints live in shared storage named by the
cluster: ``spark.checkpoint.dir`` for lineage cuts and stream checkpoints,
and ``spark.candlelab.tableRoot`` (else ``spark.sql.warehouse.dir``) for
written tables. They are read from the session; ``local_session`` names its
own only where nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

TABLE_ROOT_CONF = "spark.candlelab.tableRoot"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as days and windows are UTC days, and let JSON objects repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "candlelab") -> SparkSession:
    """A local session for tests and small runs, with AQE on and the UI off.

    Checkpoint and table folders are fresh temporary folders unless the
    environment already names them.
    """
    scratch = tempfile.mkdtemp(prefix="candlelab-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config(TABLE_ROOT_CONF, f"{scratch}/tables")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _conf(spark, TABLE_ROOT_CONF):
        spark.conf.set(TABLE_ROOT_CONF, f"{scratch}/tables")
    checkpoint_root(spark)
    return use_utc(spark)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None) or None


def table_root(spark: SparkSession) -> str:
    """Where written tables live: ``spark.candlelab.tableRoot``, else the warehouse folder.

    On a cluster, a warehouse folder with a local path may be storage that all machines mount, or a folder of each
    machine's own, as where none is set. It is refused only if files written there do not arrive.
    """
    root = _conf(spark, TABLE_ROOT_CONF)
    if not root:
        root = _conf(spark, "spark.sql.warehouse.dir") or ""
        if is_unshared(root, spark.sparkContext.master) and not receives_files(spark, root):
            raise RuntimeError(f"the table root {root!r} is local: set {TABLE_ROOT_CONF} to a folder that all machines share")
    return root.rstrip("/")


def is_unshared(path: str, master: str) -> bool:
    """Whether ``path`` looks like a local folder while the session's master is a cluster."""
    return not master.startswith("local") and (path.startswith("file:") or ":" not in path)


def receives_files(spark: SparkSession, path: str) -> bool:
    """Whether this session finds the files that tasks on the cluster's machines write under ``path``; tried with one row a task."""
    tasks = max(spark.sparkContext.defaultParallelism, 2)
    trial = f"{path.rstrip('/')}/_trial-{new_run_id()}"
    spark.range(0, tasks, 1, tasks).write.parquet(trial)
    found = len(spark.read.schema("id long").parquet(trial).inputFiles())
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(trial)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return found == tasks


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    When the session names neither, checkpoints go under the table root, which
    is shared storage as well, and ``DataFrame.checkpoint`` is pointed there.
    """
    sc = spark.sparkContext
    root = _conf(spark, "spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        root = f"{table_root(spark)}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run: UTC time to the microsecond plus a random tail."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
