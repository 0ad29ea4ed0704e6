"""Path operations for any Hadoop-compatible file system.

This is the only module that moves or deletes files, and it does so only for paths created by the current
process. Data from earlier runs is superseded, never deleted. The only cross-run rename is
``finish_publishing_as``, which publishes an interrupted run's staged output without making it deletable.
"""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Empty marker file indicating that its sibling folders are fully written and ready to publish.
READY = "_READY"

_made_by_this_run: set[str] = set()


class DirectoryEntry(NamedTuple):
    name: str
    is_folder: bool


class Location:
    """A file or folder path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toString()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def entries(self) -> list[DirectoryEntry]:
        """Return the direct children sorted by name, or an empty list if the folder does not exist."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, update: bool = False) -> None:
        self.write_bytes(text.encode(), update)

    def write_bytes(self, content: bytes, update: bool = False) -> None:
        """Write a small file. Fail if it exists, unless ``update`` is set to overwrite a pointer file."""
        stream = self._fs.create(self._hadoop_path, update)
        try:
            stream.write(content)
        finally:
            stream.close()

    def link_to(self, sibling: Location) -> None:
        """Atomically make this path a symlink to a sibling. This is a no-op on non-local file systems."""
        if self._fs.getUri().getScheme() != "file":
            return
        link = Path(self._fs.makeQualified(self._hadoop_path).toUri().getPath())
        if link.exists() and not link.is_symlink():
            raise FileExistsError(f"{link} is in the way of a link")
        temp_link = link.with_name(f".{link.name}-{uuid4().hex}")
        temp_link.symlink_to(sibling.name)
        temp_link.replace(link)

    def ensure_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def create_own_folder(self, until_exit: bool = False) -> Location:
        """Create a new folder owned by this run, optionally deleting it on exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.ensure_folder()
        _made_by_this_run.add(self.path)
        if until_exit:
            self._fs.deleteOnExit(self._hadoop_path)
        return self

    def is_own(self) -> bool:
        """Return whether this run created the path or one of its ancestors."""
        parts = self.path.split("/")
        for depth in range(len(parts), 0, -1):
            if "/".join(parts[:depth]) in _made_by_this_run:
                return ".." not in parts[depth:]
        return False

    def publish_as(self, target: Location) -> None:
        """Publish this run's completed output to ``target`` with a single rename."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not written by this run")
        self._rename(target)
        _made_by_this_run.add(target.path)

    def finish_publishing_as(self, target: Location) -> None:
        """Publish a folder that an interrupted run marked as ready, without taking ownership of it."""
        if not (Location(self.spark, self.path.rpartition("/")[0]) / READY).exists():
            raise PermissionError(f"{self.path} was not left ready for publishing")
        self._rename(target)

    def discard_if_own(self) -> None:
        """Delete the path if this run created it; otherwise do nothing."""
        if self.is_own():
            self._fs.delete(self._hadoop_path, True)
            _made_by_this_run.discard(self.path)

    def _rename(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests every file, including those moved in with an old modification time.

    By default, Spark silently skips files more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
