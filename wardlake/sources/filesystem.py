"""Folder listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to make a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Entry:
    """File or folder metadata; ``modified`` is in epoch milliseconds, and ``size`` applies only to files."""

    path: str
    name: str
    is_folder: bool
    modified: int
    size: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry."""
        return self.name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` in the URI format that Spark uses for ``_metadata.file_path``."""
        return self._path(self.qualify(path)).toUri().toString()

    def entry(self, path: str) -> Entry:
        return self._entry(self._fs.getFileStatus(self._path(path)))

    def entries(self, folder: str) -> list[Entry]:
        """List the direct children of ``folder``, sorted by name."""
        if not self.exists(folder):
            raise FileNotFoundError(folder)
        return sorted(
            map(self._entry, self._fs.listStatus(self._path(folder))),
            key=lambda entry: entry.name,
        )

    def matches(self, folder: str, pattern: str) -> list[Entry]:
        """List the direct children of ``folder`` whose names match the glob ``pattern``."""
        return list(
            map(
                self._entry,
                self._fs.globStatus(self._path(join_path(escape_glob(folder), pattern)))
                or [],
            )
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file, each terminated by a line feed."""
        decoder = getattr(self._jvm, "java.io.InputStreamReader")(
            self._fs.open(self._path(path)), "UTF-8"
        )
        with closing(getattr(self._jvm, "java.io.BufferedReader")(decoder)) as reader:
            while (line := reader.readLine()) is not None:
                yield line + "\n"

    def read_text(self, path: str) -> str:
        return "".join(self.lines(path))

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def temporary_folder(self, parent: str, prefix: str) -> OwnedFolder:
        """Create a unique folder in ``parent`` that is deleted on close or on application exit."""
        folder = self.new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder.path))
        return folder

    def new_folder(self, parent: str, prefix: str) -> OwnedFolder:
        """Create a unique folder in ``parent`` that is deleted on close."""
        path = join_path(parent, unique_name(prefix))
        return OwnedFolder(self._fs, self._path(path), path)

    @staticmethod
    def _entry(status) -> Entry:
        path = status.getPath().toString()
        return Entry(
            path,
            path.rpartition("/")[2],
            status.isDirectory(),
            status.getModificationTime(),
            status.getLen(),
        )


class OwnedFolder:
    """A folder created by this process and deleted on close. The library never deletes any other path."""

    def __init__(self, fs, hadoop_path, path: str):
        self._fs = fs
        self._hadoop_path = hadoop_path
        self.path = path
        self.name = path.rpartition("/")[2]
        fs.mkdirs(hadoop_path)

    def close(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)
