"""Directory operations on any Spark-supported file system, via the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        file_path = self._new_path(self._path, name)
        if not self._fs.exists(file_path):
            return None
        stream = self._fs.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._new_path(self._path, f"{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not publish {self.path}/{name}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a unique temporary subdirectory and delete only that subdirectory on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._new_path(self._path, name)
        self._fs.mkdirs(temp_dir)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(temp_dir, True)
