"""Where jobs keep the tables they write and the state they restart from.

On a cluster ``spark.checkpoint.dir`` names shared storage; everything a job
writes goes below it.  Only a local-mode session without that setting (local
runs and tests) gets a fresh local folder; a cluster session without it is an
error, since executors on other machines could not read a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage before running these jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="blockmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"
