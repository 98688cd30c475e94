"""Session helpers: table loading and shared work folders.

Jobs that must write (new store versions, sinks, checkpoints) write under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is shared storage; a job never falls back to a machine-local temporary folder
there. Only a local-mode session without the setting gets a fresh temporary
folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load ``<base>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new temporary folder is made and registered
    as the checkpoint folder; on a cluster the setting is required.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
