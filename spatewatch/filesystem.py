"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileMetadata(NamedTuple):
    is_folder: bool
    size: int
    modified_millis: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or cloud object storage."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = sc._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def facts(self, path: str) -> FileMetadata:
        status = self._files.getFileStatus(self._path(path))
        return FileMetadata(
            status.isDirectory(), status.getLen(), status.getModificationTime()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI for ``path``, so it resolves identically in every process."""
        return self._files.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"Cannot create the folder {path}")

    def find(self, directory: str, pattern: str) -> list[str]:
        """List paths under ``directory`` that match a glob pattern, fetched from the JVM as a single string."""
        statuses = self._files.globStatus(
            self._path(f"{literal_glob(directory)}/{pattern}")
        )
        if not statuses:
            return []
        paths = self._gateway.jvm.scala.Predef.genericWrapArray(
            self._hadoop.FileUtil.stat2Paths(statuses)
        )
        return paths.mkString("\0").split("\0")

    def levels(self, directory: str) -> Iterator[list[str]]:
        """Traverse ``directory`` breadth-first, yielding one list of paths per depth."""
        return takewhile(
            bool, (self.find(directory, "/".join("*" * depth)) for depth in count(1))
        )

    def read(self, path: str, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` from the start of a file into memory."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def write(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file. Intended for small files."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(content)

    def copy_from(self, source_fs: "FileSystem", source: str, target: str) -> None:
        source = self._path(source)
        target = self._path(target)
        self._hadoop.FileUtil.copy(
            source_fs._files, source, self._files, target, False, self._settings
        )

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Rename ``source`` to ``target`` in one operation. Fail if ``target`` exists unless ``replace`` is set."""
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def scratch_beside(self, path: str) -> Iterator[str]:
        """Create a hidden staging directory next to ``path`` and delete it on exit."""
        staging_dir = self._path(
            self._path(path).getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        self.make_folder(staging_dir.toString())
        try:
            yield staging_dir.toString()
        finally:
            self._files.delete(staging_dir, True)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]
