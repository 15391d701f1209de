"""Session helpers: working folders and settings shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage where jobs write tables and cut lineage.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh temporary
    folder; a cluster session must name one, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = os.path.dirname(current.rstrip("/"))
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder on shared storage before running jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="marketmood-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/marketmood/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain Python file calls can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path
