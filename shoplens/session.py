"""Session helpers: where jobs keep their tables, checkpoints and staging files.

Jobs never invent a machine-local folder. They use the shared folder the cluster
names in ``spark.checkpoint.dir`` (read from the session); each run takes a fresh
sub-folder so that runs never see each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder.

    It is named by ``spark.checkpoint.dir``. Only a session that runs in one local
    process may leave that unset; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def child_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders directly under ``path`` whose names start with ``prefix``, oldest first."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = [s for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return [s.getPath().toString() for s in sorted(found, key=lambda s: s.getModificationTime())]


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set.

    Clusters name a shared folder in ``spark.checkpoint.dir``; local runs and
    tests pass a scratch folder of their own as ``fallback``.
    """
    sc = spark.sparkContext
    if not spark.conf.get(CHECKPOINT_CONF, None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(fallback)
    return shared_dir(spark)
