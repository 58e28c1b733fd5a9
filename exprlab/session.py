"""Spark session settings and the shared workspace folder.

Everything the library writes (materialised intermediate tables, saved models,
search results, streaming progress) goes below the folder that the cluster names
in ``spark.checkpoint.dir``. That folder is shared by all executors, so written
tables survive the loss of any executor and double as lineage cuts.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "exprlab"

# Session settings the jobs are written for: adaptive execution (runtime
# broadcast of small join sides, partition coalescing, skew splitting), UTC time
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
}

def build_session(app: str = "exprlab", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster does not already name
    one; on a cluster it must be a shared folder.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


# Session setting: whether jobs may reuse intermediate tables written by an
# earlier run over the same inputs (true by default).
REUSE_WRITTEN = "exprlab.reuseWritten"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is set.

    A local session without any setting gets a fresh temporary folder; on a
    cluster the folder must be configured, as it has to be shared.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current and not fallback and spark.sparkContext.master.startswith("local"):
        import tempfile
        fallback = tempfile.mkdtemp(prefix="exprlab-")
    if not current:
        if not fallback:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for written tables")
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def checkpoint_root(spark: SparkSession) -> str:
    return ensure_checkpoint_dir(spark)


def reuse_written(spark: SparkSession) -> bool:
    return spark.conf.get(REUSE_WRITTEN, "true").lower() == "true"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """How much the files below ``path`` hold together."""
    fs, hpath = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a file that readers see only once it is whole (hidden until it is renamed)."""
    fs, hidden = _hadoop_path(spark, f"{folder}/_{name}")
    out = fs.create(hidden, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(hidden, _hadoop_path(spark, f"{folder}/{name}")[1])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself earlier in this run."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the input files' names, sizes and modification times.

    Used to key written intermediate tables so that they are reused only for
    the very same inputs.
    """
    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, hpath = _hadoop_path(spark, path)
        digest.update(path.encode())
        if not fs.exists(hpath):
            digest.update(b"-missing")
            continue
        for st in fs.listStatus(hpath):
            digest.update(str(st.getPath().getName()).encode())
            digest.update(str(st.getLen()).encode())
            digest.update(str(st.getModificationTime()).encode())
    return digest.hexdigest()[:16]


def new_run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the workspace, unique to this run and sortable by time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return "/".join([checkpoint_root(spark).rstrip("/"), APP_FOLDER, *parts, stamp])


def latest_complete_run(spark: SparkSession, *parts: str, marker: str = "_COMPLETE") -> str | None:
    """The newest run folder under ``parts`` that holds the completion marker."""
    base = "/".join([checkpoint_root(spark).rstrip("/"), APP_FOLDER, *parts])
    for name in reversed(list_children(spark, base)):
        candidate = f"{base}/{name}"
        if path_exists(spark, f"{candidate}/{marker}"):
            return candidate
    return None


def mark_complete(spark: SparkSession, folder: str, marker: str = "_COMPLETE") -> None:
    """Write the completion marker of a run folder (a one-row table)."""
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.parquet(
        f"{folder}/{marker}")
