"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system at ``location``: HDFS, an object store or a mounted directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._system.isFile(self._path(path))

    def names_in(self, folder: str, prefix: str = "") -> list[str]:
        """Return sorted visible names starting with ``prefix``; empty if ``folder`` is missing."""
        return sorted(
            name for name in self._visible_names(folder) if name.startswith(prefix)
        )

    def any_name_in(self, folder: str) -> str | None:
        """Return the name of any visible entry in ``folder``, or None if there is none."""
        return next(self._visible_names(folder), None)

    def _visible_names(self, folder: str) -> Iterator[str]:
        """Yield entry names, skipping those with a leading dot or underscore, as Spark does."""
        if not self.exists(folder):
            return
        for entry in self._system.listStatus(self._path(folder)):
            if not (name := entry.getPath().getName()).startswith((".", "_")):
                yield name

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically, so readers never see partial content."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, staged_path: str, target_path: str) -> None:
        """Atomically rename a staged file or directory to its final path.

        An existing file is overwritten. A non-empty directory is never replaced.
        """
        target = self._path(target_path)
        self._system.mkdirs(target.getParent())
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context.rename(self._path(staged_path), target, options)


class ManagedDirectory(FileSystemClient):
    """A new, uniquely named directory under ``parent_dir``; the only kind this library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._path(self.path), True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._system.deleteOnExit(self._path(self.path))


@contextmanager
def drafts_in(spark: SparkSession, folder: str) -> Iterator[ManagedDirectory]:
    """Yield a temporary hidden staging directory inside ``folder``, so publishing is a rename."""
    staging = ManagedDirectory(spark, folder, "_drafts")
    try:
        yield staging
    finally:
        staging.discard()
