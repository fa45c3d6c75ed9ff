"""Tables that outlive a run and are replaced as a whole.

Each version has a folder of its own, and a marker file says that it is complete.  Readers take the
newest complete version, so a run that fails midway changes nothing for them, and files are never
written over.  Older versions stay until someone removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


class Versions:
    """The versions of one table, or of several that change together, under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, kind: str) -> list[int]:
        folder = self._hadoop.Path(f"{self.path}/{kind}")
        if not self._files.exists(folder):
            return []
        return [int(f.getPath().getName()) for f in self._files.listStatus(folder) if f.getPath().getName().isdigit()]

    def _mark(self, kind: str, number: int) -> bool:
        """Create a marker file; false if another run was first."""
        return self._files.createNewFile(self._hadoop.Path(f"{self.path}/{kind}/{number}"))

    def current(self) -> str | None:
        """Folder of the newest complete version; None before the first."""
        done = self._numbers("_complete")
        return f"{self.path}/{max(done)}" if done else None

    def replace(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder and make it the current version; returns the folder.

        If another run completed a version in the meantime, this one is an error and stays incomplete.
        """
        before = self.current()
        number = max(self._numbers("_started"), default=0) + 1
        while not self._mark("_started", number):
            number += 1
        write(f"{self.path}/{number}")
        if self.current() != before:
            raise RuntimeError(f"{self.path} was changed by another run; repeat this one")
        self._mark("_complete", number)
        return f"{self.path}/{number}"
