"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those that start with _ or a dot, as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_files(self) -> list[str]:
        """Return the sorted names of non-empty hidden files, excluding checksum files."""
        if not self.exists():
            return []
        pattern = self._spark._jvm.org.apache.hadoop.fs.Path(self._path, "[_.]*")
        statuses = (
            s for s in self._fs.globStatus(pattern) or () if s.isFile() and s.getLen()
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.endswith(".crc"))

    def overlaps(self, other: Folder) -> bool:
        """Return whether the directories are the same or one contains the other."""
        self_uri, other_uri = (
            f"{f._fs.makeQualified(f._path).toString()}/" for f in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def publish(self, name: str, write_fn: Callable[[str], object]) -> bool:
        """Atomically publish the output of ``write_fn`` as the subdirectory ``name``.

        Files are written to a hidden staging directory that is then renamed, so the file system
        must support atomic directory renames. Return False without writing if the subdirectory
        already exists.
        """
        target = self.child(name)
        if target.exists():
            return False
        staging = self.child(f"_staging-{uuid.uuid4().hex}")
        write_fn(staging.path)
        if target.exists() or not self._fs.rename(staging._path, target._path):
            raise OSError(
                f"could not publish {target.path}; is another run writing to it?"
            )
        return True

    def publish_next(self, prefix: str, write_fn: Callable[[str], object]) -> str:
        """Publish to the first unused of ``prefix=1``, ``prefix=2``, ... and return its path."""
        names = (f"{prefix}={number}" for number in count(1))
        return self.child(
            next(name for name in names if self.publish(name, write_fn))
        ).path
