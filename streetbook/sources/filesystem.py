"""File system operations that Spark has no API for, on any storage that it supports."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the Hadoop file system determined by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as Spark reports file paths."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI for opening the path inside a task."""
        return re.sub(r"\As3a:", "s3:", self.uri())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def complete_folders(self) -> list[str]:
        """Return the names of the subdirectories that contain a ``_SUCCESS`` marker."""
        if not self.exists():
            return []
        children = (status.getPath() for status in self._fs.listStatus(self._path))
        return [
            path.getName()
            for path in children
            if self._fs.exists(path.suffix("/_SUCCESS"))
        ]


class ManagedFolder(StoragePath):
    """A directory that is safe to delete because this object created it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)
        self.path = path

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
