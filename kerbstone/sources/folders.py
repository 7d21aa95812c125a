"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory path with the file system operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path().getName()

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self._qualified().getParent().toString())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, in the form that Spark's readers and writers accept."""
        return self._qualified().toString()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._qualified().toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._file_system().exists(self._hadoop_path(name))

    def last_name(self) -> str | None:
        """Return the lexicographically last non-hidden entry name, or None if there is none."""
        entries = self._file_system().globStatus(self._hadoop_path("[^._]*"))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def changed_at(self, name: str) -> float:
        """Return a file's modification time in seconds since the Unix epoch."""
        status = self._file_system().getFileStatus(self._hadoop_path(name))
        return status.getModificationTime() / 1000

    def touch(self, name: str) -> None:
        """Create or overwrite an empty marker file."""
        self._file_system().create(self._hadoop_path(name), True).close()

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        stream = self._file_system().open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Create a small JSON file with the same guarantees as ``add_bytes``."""
        self.add_bytes(name, json.dumps(content, indent=2, default=str).encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._file_system().create(self._hadoop_path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.finish_draft(temp_name, name)
        except FileExistsError:
            self._file_system().delete(self._hadoop_path(temp_name), False)
            raise

    def finish_draft(self, temp_name: str, name: str) -> None:
        """Rename a file or subdirectory to its final name, failing if that already exists.

        If concurrent runs race for the same name, exactly one succeeds.
        """
        if self.has(name) or not self._rename_if_free(self / temp_name, self / name):
            raise FileExistsError(f"{(self / name).path} was written by another run")

    def _rename_if_free(self, source: Folder, target: Folder) -> bool:
        file_system = self._file_system()
        paths = (source._hadoop_path(), target._hadoop_path())
        if file_system.getUri().getScheme() != "file":
            # If the target is an existing directory, rename moves the source into it.
            renamed = file_system.rename(*paths)
            is_directory = file_system.isDirectory(target._hadoop_path())
            return renamed and not (is_directory and target.has(source.name))
        # Hadoop's local rename overwrites files and copies into directories. These calls fail instead.
        src, dst = (
            folder._qualified().toUri().getPath() for folder in (source, target)
        )
        try:
            if os.path.isdir(src):
                os.rename(src, dst)
            else:
                os.link(src, dst)
                file_system.delete(source._hadoop_path(), False)
        except OSError:
            # Either the target exists or the mount does not support hard links.
            return not os.path.exists(dst) and file_system.rename(*paths)
        return True

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system().mkdirs(self._hadoop_path())

    def create_temporary(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and delete it when the application exits.

        Returns a cleanup function that deletes it immediately.
        """
        file_system = self._file_system()
        path = self._hadoop_path()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return lambda: file_system.delete(path, True)

    def _hadoop_path(self, name: str | None = None) -> Any:
        location = self / name if name else self
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location.path)

    def _qualified(self) -> Any:
        return self._file_system().makeQualified(self._hadoop_path())

    def _file_system(self) -> Any:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
