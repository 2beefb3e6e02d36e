"""Session helpers: the shared working folder and tunables for large runs."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Tasks for each core when rows are dealt out, so that a slow one does not hold up the rest.
TASKS_PER_CORE = 3


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment; it is read, never
    invented.  A local-mode session without the setting gets a fresh private
    folder so that a single-machine run still works.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="postlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one write."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over all cores, for work that costs far more than reading them.

    Scans are cut by bytes, so a small file of many costly rows would be a single task.
    """
    return rows.repartition(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the paths, sizes and modification times of input files.

    Tables derived from the inputs are stored under this digest, so a
    changed or replaced input file leads to a fresh derivation.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{fs.makeQualified(p).toString()}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


# One lock for each folder, so that different tables and models are built side by side.
_BUILD_LOCKS: dict[str, threading.RLock] = {}


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Entries directly inside ``folder``, hidden ones (``_``, ``.``) left out."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    names = [str(st.getPath().toString()) for st in fs.listStatus(p)]
    return sorted(n for n in names if not n.rsplit("/", 1)[-1].startswith(("_", ".")))


def built_path(spark: SparkSession, base: str, done: str = "_SUCCESS") -> str | None:
    """Path of the first complete copy under ``base``, if there is one."""
    return next((entry for entry in list_entries(spark, base) if path_exists(spark, f"{entry}/{done}")), None)


def reuse_or_build(spark: SparkSession, base: str, build, done: str = "_SUCCESS") -> str:
    """Path of a complete copy under ``base``, building a new one if there is none.

    Each build writes into a fresh attempt folder ``<base>/<id>``; a copy
    counts once ``<copy>/<done>`` exists.  Nothing is overwritten or removed,
    so an interrupted attempt is simply left aside.
    """
    with _BUILD_LOCKS.setdefault(base, threading.RLock()):
        known = built_path(spark, base, done)
        if known is not None:
            return known
        path = f"{base}/{uuid.uuid4().hex[:12]}"
        build(path)
        return path


def derived_path(spark: SparkSession, name: str, inputs: list[str], build) -> str:
    """Path of the table ``name`` derived from ``inputs``, built first if needed.

    The table lives in the shared folder under a digest of the inputs, so
    every job over the same inputs reuses one written copy.
    """
    return reuse_or_build(spark, f"{shared_dir(spark)}/{name}-{input_fingerprint(spark, inputs)}", build)
