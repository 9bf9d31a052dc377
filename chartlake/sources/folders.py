"""Basic folder operations on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder whose fully qualified ``path`` is resolved as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._location.toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._system.mkdirs(self._location)

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        hadoop_path = self._inside(subfolder)
        if not self._system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(hadoop_path)
        )

    def data_files(self, subfolder: str) -> list[str]:
        """Return ``names``, excluding the hidden entries that Spark's readers ignore."""
        return [name for name in self.names(subfolder) if name[0] not in "._"]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._inside(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, which must not already exist."""
        with closing(self._system.create(self._inside(f"{name}.partial"))) as file:
            file.write(text.encode())
        self.rename(f"{name}.partial", name)

    def has(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._system.exists(self._inside(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a relative path. The destination must not already exist."""
        if self.has(new_name) or not self._system.rename(
            self._inside(name), self._inside(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    @contextmanager
    def scratch(
        self, prefix: str = "_scratch", keep_on_error: bool = False
    ) -> Iterator[str]:
        """Yield the name of a temporary subfolder that Spark's readers ignore; delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        has_failed = True
        self._system.mkdirs(self._inside(name))
        try:
            yield name
            has_failed = False
        finally:
            if not (has_failed and keep_on_error):
                self._system.delete(self._inside(name), True)

    def _inside(self, name: str):
        return self._path_type(f"{self.path}/{name}")
