"""Spark session settings and the run folder where jobs write their tables.

Jobs write under the shared folder named by the cluster's
``spark.checkpoint.dir``.  Intermediate results go to a subfolder of the
running application; published tables are versioned in a lasting one, where
later applications find them.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_RUN_ROOTS: dict[str, str] = {}
# Per table the folders that this process wrote, and since when each is out of use.
_WRITTEN: dict[str, dict[str, float | None]] = {}
# Hours for which a replaced version stays readable, unless ``spark.merchantlens.tables.keepHours`` says otherwise.
KEEP_REPLACED_HOURS = 24

# Settings every job assumes: ANSI arithmetic, UTC wall clock for the few
# zoned timestamps, adaptive execution for runtime join and skew decisions,
# and streaming state kept in RocksDB on local disk (not the executor heap)
# with changelog checkpoints, since aggregation state holds one row per key.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "merchantlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``.  Only when
    neither is set and Spark runs in local mode (a laptop or a test) a fresh
    local folder is created and installed; on a cluster an unset folder is an
    error, since executors on other machines could not read a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="merchantlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_root(spark: SparkSession) -> str:
    """Folder for the tables written by this Spark application."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _RUN_ROOTS:
            base = checkpoint_root(spark).rstrip("/")
            _RUN_ROOTS[app] = f"{base}/tables-{uuid.uuid4().hex[:12]}"
        return _RUN_ROOTS[app]


def tables_root(spark: SparkSession) -> str:
    """Lasting folder of published tables, shared by all applications.

    ``spark.merchantlens.tables.dir`` if set, else a folder in the configured ``spark.checkpoint.dir``;
    with neither (a laptop or a test) the tables last as long as the application.
    """
    chosen = spark.conf.get("spark.merchantlens.tables.dir", None)
    if chosen:
        return chosen.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return f"{shared.rstrip('/')}/published" if shared else run_root(spark)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files even if the executors that
    produced them are gone.
    """
    path = f"{run_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def retire_versions(spark: SparkSession, table: str, written: str, current: Collection[str]) -> None:
    """Note a folder just written for ``table`` and delete replaced ones whose readers had long enough.

    Only folders that this process wrote itself are deleted, and only once they were not ``current`` for the
    hours that replaced versions are kept.
    """
    keep = 3600 * float(spark.conf.get("spark.merchantlens.tables.keepHours", str(KEEP_REPLACED_HOURS)))
    now = time.monotonic()
    with _LOCK:
        folders = _WRITTEN.setdefault(table, {})
        folders[written] = None
        for folder, since in folders.items():
            folders[folder] = None if folder in current else since or now
        expired = [folder for folder, since in folders.items() if since is not None and now - since >= keep]
        for folder in expired:
            del folders[folder]
    for folder in expired:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
