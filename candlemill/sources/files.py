"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def changed_at(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path does not exist."""
        return (
            self._files.getFileStatus(self._location).getModificationTime()
            if self.exists()
            else 0
        )

    def has(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._child(name), True).close()

    def find(self, pattern: str) -> list[str]:
        """List the paths directly under this directory that match the glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def publish_as(self, target: "Folder") -> None:
        """Rename this fully written directory to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[Folder]:
    """Create a uniquely named staging directory, and delete it if the block succeeds.

    This is the only place where the library deletes files. On failure the directory is kept, since recovery
    may need it. The success marker is deleted first, so a partially deleted directory never appears complete.
    """
    staging_dir = Folder(spark, f"{prefix}{uuid.uuid4().hex}")
    staging_dir._files.mkdirs(staging_dir._location)
    yield staging_dir
    staging_dir._files.delete(staging_dir._child(SUCCESS_MARKER), False)
    staging_dir._files.delete(staging_dir._location, True)
