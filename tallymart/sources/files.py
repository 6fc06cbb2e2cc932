"""Basic file operations on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str
    size: int
    is_folder: bool


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _list_entries(statuses: Iterable, depth: int) -> list[FileEntry]:
    entries = []
    for status in statuses:
        path = status.getPath().toString()
        entries.append(
            FileEntry(
                "/".join(path.split("/")[-depth:]),
                path,
                status.getLen(),
                status.isDirectory(),
            )
        )
    return sorted(entries)


class Files:
    """Wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        # The local file system keeps a checksum file for each file, which fails for names containing a colon.
        if ":" in path.rpartition("/")[2] and fs.getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs, hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, directory: str) -> list[FileEntry]:
        """List the direct children of ``directory``, sorted by name."""
        fs, hadoop_path = self._locate(directory)
        return _list_entries(fs.listStatus(hadoop_path), depth=1)

    def matching(self, directory: str, pattern: str) -> list[FileEntry]:
        """List the entries under ``directory`` that match a glob pattern, named by relative path."""
        fs, hadoop_path = self._locate(f"{literal_path(directory)}/{pattern}")
        return _list_entries(fs.globStatus(hadoop_path), depth=pattern.count("/") + 1)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits. ``parent`` is kept."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def passing_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the ``with`` block exits. ``parent`` is kept."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    def touch(self, path: str) -> None:
        """Create an empty file if it does not already exist."""
        fs, hadoop_path = self._locate(path)
        fs.createNewFile(hadoop_path)

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories as needed. ``target`` must not exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._new_path(source), target_path):
            raise OSError(f"Could not move {source} to {target}.")
