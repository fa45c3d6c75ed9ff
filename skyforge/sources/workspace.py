"""Where jobs put the tables, models and streaming checkpoints they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so that every executor and a restarted driver see the same files.  Only a
``local[...]`` session with no such setting gets a private temporary folder;
any other session without it is an error, because a machine-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_run_dir(current, spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="skyforge-")
    sc.setCheckpointDir(folder)
    return folder


def _parent_of_run_dir(current: str, spark: SparkSession) -> str:
    # SparkContext appends a per-application folder to the configured one; jobs
    # write next to it, under the configured root, when that root is known.
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or current).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/skyforge/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)
