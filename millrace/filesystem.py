"""Directory listing and small control file I/O on any file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for non-Spark readers."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def version(self, path: str) -> str:
        """Return a file's size and modification time as a fingerprint for detecting rewrites."""
        status = self._fs.getFileStatus(self._path(path))
        return f"{status.getLen()} bytes, modified {status.getModificationTime()}"

    def file_count(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getFileCount()

    def glob(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._statuses(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, without fetching the rest from the JVM."""
        statuses = self._statuses(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"{path} was written by another run")

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def _statuses(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or ()
