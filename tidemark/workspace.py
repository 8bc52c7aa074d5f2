"""Where jobs keep the tables they write.

Every job that materialises a table (a mart, a history, a staged batch)
writes below the shared folder named by ``spark.checkpoint.dir``, so the
files survive the loss of any executor and are visible to all of them.
Only when that setting is absent *and* the session runs in local mode does
the package pick a private temporary folder; on a cluster it refuses to
guess, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    local = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_workspace(spark: SparkSession, job: str) -> str:
    """Return a fresh, unique folder path for one run of ``job``."""
    return f"{shared_dir(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
