"""Basic file operations for any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def folder_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_subfolder(prefix)
        self._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self._new_subfolder(prefix)
        try:
            yield folder
        finally:
            self._files.delete(folder._path, True)

    def names(self) -> list[str]:
        """Return this folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def last_match(self, pattern: str) -> Location | None:
        """Return the last entry by name that matches a glob pattern, or None if none match."""
        matches = self._files.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a text file in this folder."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        target_file = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target_file.exists() or not self._files.rename(
            temp_file._path, target_file._path
        ):
            raise FileExistsError(target_file.uri)

    def _new_subfolder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder
