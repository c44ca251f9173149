"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def data_version(self) -> tuple[str, int, int] | None:
        """Return the name, mtime and size of this file or one data file directly in this folder."""
        statuses = (
            self._system.listStatusIterator(self._path) if self.exists() else None
        )
        while statuses and statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")):
                return name, status.getModificationTime(), status.getLen()
        return None

    def matching_names(self) -> Iterator[str]:
        """Expand the path as a glob pattern and return the matching names in reverse order."""
        matches = self._system.globStatus(self._path) or []
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        with self.creating() as staging_path:
            stream = self._system.create(
                Location(self.spark, staging_path)._path, False
            )
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def creating(self) -> Iterator[str]:
        """Yield a sibling staging path and rename it to this path if the block succeeds.

        The final path therefore never holds partial output. Existing data is never overwritten,
        and a failure deletes only this call's staging path.
        """
        self._refuse_if_taken()
        staging_name = f"_draft-{uuid.uuid4().hex}"
        parent, separator, _ = self.path.rpartition("/")
        staging = Location(self.spark, parent + separator + staging_name)
        try:
            yield staging.path
            self._refuse_if_taken()
            if not self._system.rename(staging._path, self._path):
                raise OSError(f"could not move {staging.path} to {self.path}")
        except Exception:
            self._system.delete(staging._path, True)
            raise

    def _refuse_if_taken(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")


class OwnedFolder(Location):
    """A uniquely named folder that is private to its creator, who can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)
