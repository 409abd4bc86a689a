"""Lightweight file operations on any Hadoop-compatible file system available to Spark.

Only temporary folders from :meth:`FileSystem.own_folder` are ever deleted.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

REPLACED_OUTPUTS = "_replaced"


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, suitable for path comparisons."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of the files in a folder and its subfolders."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def count_files(self, folder: str) -> int:
        """Count the files in a folder and its subfolders."""
        return self._fs.getContentSummary(self._path(folder)).getFileCount()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        return sorted(self.last_names_first(folder))

    def last_names_first(self, folder: str) -> Iterator[str]:
        """Yield a folder's entry names in descending order, fetching them lazily from the JVM."""
        if self.exists(folder):
            entries = self._matching(f"{escape_glob(folder)}/*")
            for index in reversed(range(len(entries))):
                yield entries[index].getPath().getName()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def merge_into(self, source: str, target: str) -> None:
        """Move the part files of a small Spark output into ``target``, one at a time."""
        if not self.exists(target):
            self.move(source, target)
            return
        source = self.qualified(source)
        level_glob = escape_glob(source)
        while self._matching(f"{level_glob}/*"):
            for file_status in self._matching(f"{level_glob}/part-*"):
                path = file_status.getPath()
                destination = target + path.toString().removeprefix(source)
                # A plain rename is enough unless the destination folder does not exist yet.
                if not self._fs.rename(path, self._path(destination)):
                    self.move(path.toString(), destination)
            level_glob += "/*"

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path in ``parent`` and delete anything left there on exit."""
        folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _matching(self, pattern: str):
        """Return the file statuses that match a glob pattern, sorted by path."""
        return self._fs.globStatus(self._path(pattern))

    def _path(self, path: str):
        return self._path_class(str(path))


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path for a Spark output that replaces ``folder`` on success.

    If the write fails, the previous output is left untouched. If it succeeds, the previous output
    is archived under a timestamped name in a sibling ``_replaced`` folder.

    Raises ``FileExistsError`` if ``folder`` is not empty and is not a Spark output.
    """
    filesystem = FileSystem(spark, folder)
    folder = filesystem.qualified(folder)
    parent, name = posixpath.split(folder)
    if not filesystem.exists(f"{folder}/_SUCCESS") and any(
        filesystem.last_names_first(folder)
    ):
        raise FileExistsError(f"{folder} is not empty and is not an earlier output")
    with filesystem.own_folder(parent, "_unfinished") as staging_path:
        yield staging_path
        if filesystem.exists(folder):
            backup_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            filesystem.move(
                folder, posixpath.join(parent, REPLACED_OUTPUTS, backup_name)
            )
        filesystem.move(staging_path, folder)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of a missing or empty folder, or raise ``FileExistsError``."""
    filesystem = FileSystem(spark, folder)
    if any(filesystem.last_names_first(folder)):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.qualified(folder)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if one path contains the other, as a job could overwrite its input."""
    source_uri, output_uri = (
        f"{FileSystem(spark, path).qualified(path)}/" for path in (source, output)
    )
    if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
        raise ValueError(f"the output {output} overlaps the input {source}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
