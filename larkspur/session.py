"""Session helpers: a configured builder and the shared working folder.

Jobs that write tables (ingest, exports, stream sinks, checkpoints) put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; it is read from the session and never replaced.
Only a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"

# Part of every job folder name.  Raise it whenever a job changes the layout
# of what it writes, so a new layout never resumes state or reuses tables
# written by an older one.
LAYOUT_VERSION = "7"


def build_session(master: str = "local[*]", app: str = "larkspur",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the session time zone is pinned to UTC; streaming state is kept in
    RocksDB.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Scan splits and post-shuffle partitions of a few hundred MB each.
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (three days of seen events for de-duplication) lives
        # in RocksDB off the JVM heap and is checkpointed as changelogs.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If
    neither is set and the session runs in local mode, a new folder is made and
    registered as the context's checkpoint folder; a cluster session without
    the setting is an error, because a machine-local folder is not visible to
    the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larkspur-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of ``job`` for ``inputs``, which holds its runs or tables that are written once."""
    key = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/larkspur/v{LAYOUT_VERSION}/{job}/{key}"


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new output folder for one run of ``job`` on ``inputs``.

    Results of earlier runs stay as they are for whoever still reads them.
    ``latest_run`` finds the newest folder.
    """
    run = f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{job_folder(spark, job, *inputs)}/{run}"


def latest_run(spark: SparkSession, last_table: str, job: str, *inputs: str) -> str | None:
    """The newest folder of ``job`` on ``inputs`` in which ``last_table`` is complete."""
    folder = job_folder(spark, job, *inputs)
    runs = sorted((name for name in folder_names(spark, folder) if name.startswith("run=")), reverse=True)
    return next((f"{folder}/{run}" for run in runs if is_complete(spark, f"{folder}/{run}/{last_table}")), None)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times.

    Jobs put it in their output folder name, so outputs written for one
    version of an input are reused only while that input is unchanged.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|"
                       f"{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def _store(spark: SparkSession, path: str):
    """(file system, path) of ``path`` on whatever store its scheme names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, not a file."""
    fs, hpath = _store(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none when it does not exist."""
    fs, hpath = _store(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever store its scheme names."""
    fs, hpath = _store(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a table whose write committed (``_SUCCESS``)."""
    return folder_exists(spark, f"{folder}/_SUCCESS")


def materialized(spark: SparkSession, folder: str, build) -> DataFrame:
    """The table at ``folder``, writing ``build()`` there first if it is not complete.

    For intermediate tables several reports share (keyed by their input's
    fingerprint in ``folder``): the first report writes it, later ones read
    it, and a rerun after a failed write rebuilds it.
    """
    if not is_complete(spark, folder):
        build().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    except Exception:
        # The session has already ended; its shared folder is left to the cluster's clean-up.
        return


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new, unused path in the shared folder for one run of ``job``.

    Results are lazy and may read it until the program ends, so it is removed
    when the Python process exits.
    """
    folder = f"{checkpoint_root(spark)}/larkspur/scratch/{job}-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, folder)
    return folder


def written(spark: SparkSession, df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back.

    This cuts the lineage at a table on shared storage: a lost executor costs
    a re-read, not a recomputation, and several consumers share one run.
    """
    folder = scratch_folder(spark, job)
    df.write.option("compression", compression).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
