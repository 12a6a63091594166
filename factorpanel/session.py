"""Session helpers: where jobs put the tables they write.

Jobs that persist results write below a shared work folder. On a cluster that folder must be
visible to every executor, so it is taken from ``spark.checkpoint.dir`` (the same folder Spark
uses for reliable checkpoints). Only a local-mode session without that setting gets a private
temporary folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local session gets a
    fresh temporary folder; a cluster session raises, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorpanel-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path below the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, name: str):
    """A path and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


class FolderSize(NamedTuple):
    files: int
    bytes: int


def folder_size(spark: SparkSession, name: str) -> FolderSize:
    """Number and bytes of the files below a folder; none if it doesn't exist."""
    path, files = hadoop_path(spark, name)
    if not files.exists(path):
        return FolderSize(0, 0)
    found = files.getContentSummary(path)
    return FolderSize(found.getFileCount(), found.getLength())
