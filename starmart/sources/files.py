"""File operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from dataclasses import dataclass, replace
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A fully qualified path with the subset of Hadoop FileSystem operations that the jobs need."""

    url: str
    _file_system: JavaObject
    _path_class: JavaClass

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Resolve a path or URL against the session's Hadoop configuration."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(location)
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            file_system.makeQualified(path).toString().rstrip("/"),
            file_system,
            path_class,
        )

    def __str__(self) -> str:
        return self.url

    def __truediv__(self, name: str) -> Self:
        return replace(self, url=f"{self.url}/{name}")

    @property
    def _path(self) -> JavaObject:
        return self._path_class(self.url)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def create(self, temporary: bool = False) -> None:
        """Create the folder. If `temporary`, it is deleted when the application exits."""
        self._file_system.mkdirs(self._path)
        if temporary:
            self._file_system.deleteOnExit(self._path)

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Self) -> None:
        """Rename to `target`, which must not exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete the folder recursively. Jobs call this only on folders they created."""
        self._file_system.delete(self._path, True)

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._file_system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file from a path or URL."""
    folder, _, name = Folder.at(spark, location).url.rpartition("/")
    return Folder.at(spark, f"{folder}/").read_text(name)
