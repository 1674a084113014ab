"""Metadata operations on any file system that Spark can read. This module does not handle row data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or cloud storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.create()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def for_a_while(self) -> Iterator[Folder]:
        """Create a temporary folder and delete it when the context exits."""
        self.create_temporary()
        try:
            yield self
        finally:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        prefix_length = len(str(self)) + 1
        return [
            status.getPath().toString()[prefix_length:]
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, without fetching the other matches from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self}/{new_name}")
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self}")

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []
