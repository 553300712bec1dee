"""Path, listing and rename helpers for any Hadoop-compatible file system. Table data is never read or written here."""

import copy
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, the file stream source ignores newly copied files whose modification time is over a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_MAX_CONCURRENT_CALLS = 16


def new_staging_name() -> str:
    """Return a unique name that Spark readers ignore, for staging output before it is renamed into place."""
    return f"_draft-{uuid.uuid4().hex}"


def for_each_concurrently(names: Iterable[str], action: Callable[[str], None]) -> None:
    """Run an I/O-bound action, such as a rename, on each name in a thread pool. Exceptions propagate to the caller."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(action, names))


class StoragePath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Self:
        return self._at(self._path.suffix(f"/{name}"))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def full_name(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._files.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "[!_.]*") -> list[str]:
        """Return sorted entry names matching a glob (non-hidden by default), or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def empty_files(self) -> list[str]:
        statuses = self._files.listStatus(self._path)
        return [
            status.getPath().getName()
            for status in statuses
            if not status.getLen() and status.isFile()
        ]

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_file = self._at(self._path.getParent().suffix(f"/{new_staging_name()}"))
        with closing(self._files.create(staging_file._path, False)) as stream:
            stream.write(text.encode())
        staging_file.rename(self)

    def rename(self, target: Self) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Only use it on uniquely named paths that the caller has just written."""
        self._files.delete(self._path, True)

    def _at(self, path: JavaObject) -> Self:
        clone = copy.copy(self)
        clone._path = path
        return clone
