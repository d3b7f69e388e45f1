"""File system operations not covered by Spark's readers and writers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._client.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._client.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern."""
        statuses = self._client.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._client.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._client.mkdirs(self._path(directory))

    @contextmanager
    def passing_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent_dir`` and delete it on exit."""
        temp_dir = f"{parent_dir}/passing-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._client.delete(self._path(temp_dir), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = temp_path_for(path)
        stream = self._client.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)


def temp_path_for(path: str) -> str:
    """Return a unique sibling of ``path``, hidden from Spark's readers, for write-then-rename."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
