"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Location:
        """Return the fully qualified location, with its file system scheme and absolute path."""
        return Location(
            self.spark, self._file_system.makeQualified(self._handle).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def children(self) -> list[str]:
        """List the names of the entries in this directory."""
        # Join the paths inside the JVM to avoid several Py4J calls per entry.
        entries = self._file_system.listStatus(self._handle)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def last_child(self, pattern: str) -> Location | None:
        """Return the last entry in sort order that matches a glob pattern, or None."""
        matches = self._file_system.globStatus((self / pattern)._handle)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def fingerprint(self) -> str:
        """Return a change-detection string of path, file count, size and modification time."""
        summary = self._file_system.getContentSummary(self._handle)
        modified_at = self._file_system.getFileStatus(
            self._handle
        ).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.pending")
        stream = self._file_system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._handle, self._handle
        ):
            self._file_system.delete(temp_file._handle, False)
            raise FileExistsError(self.path)


class UniqueFolder(Location):
    """A uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)
        self._file_system.cancelDeleteOnExit(self._handle)

    def move_to(self, destination: Location) -> None:
        """Rename the completed directory to ``destination``, which must not already exist."""
        self._file_system.mkdirs(destination._handle.getParent())
        if destination.exists() or not self._file_system.rename(
            self._handle, destination._handle
        ):
            raise FileExistsError(destination.path)

    def create_until_exit(self) -> None:
        """Create the directory and mark it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._handle)
        self._file_system.deleteOnExit(self._handle)
