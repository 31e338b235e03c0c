"""Minimal file system operations for the jobs, on any storage that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_SYMBOL = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_SYMBOL.sub(r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of `base_dir`. Does not expose arbitrary deletes."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(base_dir).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist.")
        return self._system.getContentSummary(self._path(path)).getLength()

    def facts(self, path: str) -> tuple[str, int, int]:
        """Return a file's fully qualified path, size and modification time."""
        status = self._system.getFileStatus(self._path(path))
        return (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

    def names(self, directory: str, pattern: str) -> Iterator[str]:
        """Lazily yield the names in a directory that match a glob pattern, in reverse order."""
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return (status.getPath().getName() for status in reversed(statuses or []))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> None:
        """Copy the file `source` to `target`, overwriting it if it exists."""
        input_stream = self._system.open(self._path(source))
        output_stream = self._system.create(self._path(target), True)
        self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            input_stream, output_stream, self._settings
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} could not be moved to {target}.")

    def folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = f"{self._folder}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = f"{self._folder}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
