"""Minimal file operations for any file system Spark is configured to use."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def is_empty_folder(self) -> bool:
        """Return whether this is an empty directory, without listing all of its entries."""
        return self.exists() and not self._fs.listStatusIterator(self._path).hasNext()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def stamp(self) -> tuple[int, int] | None:
        """Return the modification time and size, or ``None`` if this is not a regular file."""
        if not self._fs.isFile(self._path):
            return None
        status = self._fs.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        """Move the file or directory to ``target``, which must not already exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file by renaming a temporary file, so readers never see a partial write."""
        temp_file = Location(self._spark, f"{self.path}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedPath(Location):
    """A file or directory created by the current run. Only managed paths are ever deleted."""

    def remove(self) -> None:
        """Delete this path recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class ManagedDirectory(ManagedPath):
    """A directory with a unique name generated by the current run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
