"""Minimal file operations for tables on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, so that all readers resolve the same location."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._locate(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(subdir))
        )

    def make(self, subdir: str) -> None:
        """Create ``subdir`` and its parents."""
        self._files.mkdirs(self._locate(subdir))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 text file using :meth:`publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        staging_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._locate(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(staging_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory, failing if the destination exists."""
        if self.exists(dst):
            raise FileExistsError(self / dst)
        if not self._files.rename(self._locate(src), self._locate(dst)):
            raise OSError(f"could not rename {self / src} to {self / dst}")

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._locate(name))
        return self / name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the name of a new subdirectory that is deleted when the ``with`` block exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
