"""Small-file I/O through the Hadoop FileSystem API, for any file system that Spark supports."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on a file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same path in every process."""
        return self._filesystem.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists() and self._filesystem.getFileStatus(self._hadoop_path).isFile()
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file at this file, directory or glob path."""
        filesystem, sizes = self._filesystem, {}
        pending = [
            (status, True) for status in filesystem.globStatus(self._hadoop_path) or []
        ]
        while pending:
            status, is_direct_match = pending.pop()
            path = status.getPath()
            name = path.toString()
            if not is_direct_match and name.rpartition("/")[2][0] in "._":
                continue
            if status.isDirectory():
                pending += [(child, False) for child in filesystem.listStatus(path)]
            else:
                sizes[name] = status.getLen()
        return sizes

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._filesystem.getContentSummary(self._hadoop_path).getLength()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path doesn't exist."""
        if not self.exists():
            return 0
        return self._filesystem.getFileStatus(self._hadoop_path).getModificationTime()

    def child_names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        children = self._filesystem.listStatus(self._hadoop_path)
        return [child.getPath().getName() for child in children]

    def fingerprint(self) -> str:
        """Return a metadata hash that changes when the file or directory contents are rewritten."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        summary = self._filesystem.getContentSummary(self._hadoop_path)
        metadata = (
            self.path,
            summary.getFileCount(),
            summary.getLength(),
            self.modified(),
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()

    def read_text(self) -> str:
        stream = self._filesystem.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create this directory. Raise ``FileExistsError`` if it exists and is not empty."""
        if self.child_names():
            raise FileExistsError(self.path)
        self._filesystem.mkdirs(self._hadoop_path)

    def create_text(self, text: str) -> None:
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.pending"
        )._hadoop_path
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._filesystem.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a new subdirectory that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            child._filesystem.delete(child._hadoop_path, True)

    def child_until_exit(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        child._filesystem.deleteOnExit(child._hadoop_path)
        return child

    def _new_child(self, prefix: str) -> Location:
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._filesystem.mkdirs(child._hadoop_path)
        return child

    @property
    def _hadoop_path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _filesystem(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
