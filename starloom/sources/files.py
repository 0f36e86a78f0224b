"""Utilities for directories and small files on any file system that Spark can access."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class MissingTableError(FileNotFoundError):
    """Raised when a required table or stage directory is missing or only partially written."""


class Folder:
    """A path on a Hadoop file system. Meant for listings, summaries and commit records, not for data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the relative path `name` exists in this directory."""
        return self._file_system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file or subdirectory, computed recursively."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._root)
        )

    def write_text(self, name: str, text: str) -> None:
        """Write text as UTF-8, overwriting any existing file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes, overwriting any existing file."""
        stream = self._file_system.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON file, serializing dates and decimals as strings."""
        self.write_text(
            name, json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n"
        )

    def publish_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        self.write_json(temp_name, document)
        if not self._file_system.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"Could not publish {self.path}/{name}")

    def read_json(self, name: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        path = self._child(name)
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(self._root)
        self._file_system.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._root, True)


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve and return `path` if it is safe to overwrite: new, empty or previously reserved.

    The reservation is a marker file next to the directory, so it also covers an interrupted write.
    """
    parent, _, name = str(path).rstrip("/").rpartition("/")
    parent_dir = Folder(spark, parent or ".")
    marker = f"_{name}.starloom"
    if not parent_dir.holds(marker):
        if Folder(spark, path).names():
            raise FileExistsError(
                f"{path} holds files that no job wrote; choose another folder"
            )
        parent_dir.write_text(marker, "")
    return path
