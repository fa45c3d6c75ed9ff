"""Input tables, intermediate tables that several later steps read, and Python functions on workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import skyforge
from skyforge.sources.workspace import run_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The input table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and continue from the files.

    Every later reader sees the same rows, nothing upstream runs twice, and a lost
    executor costs a re-read of files that all machines can reach.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with this package importable on every worker.

    Workers then share what the package's modules keep in memory, such as encoded words,
    from task to task.  Spark sends the archive once to each executor of the application.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _sent:
        source = os.path.dirname(skyforge.__file__)
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="skyforge-code-"), "skyforge"), "zip",
                                      os.path.dirname(source), os.path.basename(source))
        context.addPyFile(archive)
        _sent.add(context.applicationId)
    return df.mapInArrow(function, schema)


_sent: set[str] = set()
