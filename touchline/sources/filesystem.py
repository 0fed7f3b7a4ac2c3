"""Utilities for small metadata files on any Spark-supported file system: HDFS, object storage or local disk."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark.sparkContext._jvm
        unqualified = self._java.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists. A file system outage raises rather than returning False."""
        return self._fs.exists(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")


class ManagedFolder(HadoopPath):
    """A uniquely named directory owned by this library, and the only kind of path it deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self, subfolder: str | None = None) -> None:
        self._fs.delete(
            self._path.suffix(f"/{subfolder}") if subfolder else self._path, True
        )

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
