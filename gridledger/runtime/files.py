"""Basic file operations on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

# Snappy, the default codec, barely compresses numeric strings and hex digests.
PARQUET_CODEC = "zstd"


class Folder:
    """A directory accessed through Hadoop's ``FileSystem``, supporting local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden staging path, then rename it to ``name`` so readers never see partial output."""
        target_path = self._child(name)
        staging_path = self._child(f"_draft-{uuid.uuid4().hex}")
        write(staging_path.toString())
        if self._fs.exists(target_path) or not self._fs.rename(
            staging_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job in the meantime"
            )

    def publish_text(self, name: str, text: str) -> None:
        def write(path: str) -> None:
            with closing(self._fs.create(self._path_class(path), False)) as stream:
                stream.write(bytearray(text.encode()))

        self.publish(name, write)

    def _child(self, name: str):
        return self._path_class(self._path, name)
