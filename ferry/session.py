"""Where jobs keep their own output folders.

Jobs that must materialise files (conversions read back, quarantine folders,
streaming checkpoints) put them under the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir``.  A fresh sub-folder is taken per call so
that reruns never collide. Only folders that a job took for the time of its own run
are removed again (see ``passing_work_dir``).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the setting is required: work folders must be on storage every
    executor can reach.  A single-machine session (``local`` master) without it
    gets a fresh temporary folder, set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ferry-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/ferry-work/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh work folder that is removed when the block ends."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if ``path`` does not exist).

    A metadata call on the driver through the cluster's file system; no data is read.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, from the file system's own summary."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength())
