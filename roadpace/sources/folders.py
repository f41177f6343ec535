"""Folder operations on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or any other file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path does not exist."""
        return (
            self._files.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """List the sorted entry names, excluding those Spark treats as hidden. Empty if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the path already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()

    def move_to(self, destination: Folder) -> None:
        """Move the folder with a single rename. `destination` must not already exist."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"could not move {self.path} to {destination.path}")
        self.path, self._path = destination.path, destination._path

    def remove_entry(self, name: str) -> None:
        """Delete one of the entries that this run wrote to the folder."""
        self._files.delete(self._path.suffix(f"/{name}"), True)

    def remove(self) -> None:
        """Recursively delete the folder and everything this run wrote to it."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
