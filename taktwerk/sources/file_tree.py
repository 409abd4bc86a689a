"""Distributed listing and moving of the files in a folder tree.

Spark's built-in file sources list everything in one process, and skip empty files and names that
start with ``_`` or ``.``.
"""

import os
import posixpath
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import compute, fs
from pyspark.sql import DataFrame, SparkSession

from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.scratch import materialize
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.runtime.task_files import resolve_filesystem

MAX_FILES_MOVED_DIRECTLY = 32

_ENTRY_SCHEMA = (
    "rel_path string, is_folder boolean, size_bytes bigint, modified_us bigint"
)
_LEVELS_PER_JOB = 4
_BATCH_ROWS = 10_000


def list_files_recursive(
    spark: SparkSession, root: str, pattern: str = "*"
) -> DataFrame:
    """Recursively list files whose names match ``pattern``: ``rel_path, size_bytes, modified_us``.

    Folders are repartitioned across tasks at each level, so deep trees are listed in parallel.
    """
    expand = partial(_expand_folders, root=root, pattern=pattern)
    entries_df = create_local_dataframe(spark, [("", True, None, None)], _ENTRY_SCHEMA)
    file_dfs = []
    while True:
        for level in range(_LEVELS_PER_JOB):
            if level or file_dfs:
                entries_df = entries_df.repartition(
                    spark.sparkContext.defaultParallelism, "rel_path"
                )
            entries_df = entries_df.mapInArrow(expand, _ENTRY_SCHEMA)
        listing_df = materialize(entries_df)
        file_dfs.append(listing_df.filter("NOT is_folder").drop("is_folder"))
        entries_df = listing_df.filter("is_folder")
        if entries_df.count() == 0:
            return reduce(DataFrame.union, file_dfs)


def merge_output(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files of a Spark output into ``target``, preserving their relative paths.

    Part files have unique names, so nothing is overwritten. Each step is a single rename, so an
    interrupted merge can be resumed by calling this again. Small outputs are moved by the driver
    and larger ones by the executors.
    """
    filesystem = FileSystem(spark, source)
    if (
        not filesystem.exists(target)
        or filesystem.count_files(source) <= MAX_FILES_MOVED_DIRECTLY
    ):
        filesystem.merge_into(source, target)
        return
    source = filesystem.qualified(source)
    target = filesystem.qualified(target)
    move = partial(_move_files, source=source, target=target)
    list_files_recursive(spark, source, "*part-*").select("rel_path").mapInArrow(
        move, "rel_path string"
    ).count()


def _expand_folders(
    batches: Iterable[pa.RecordBatch], root: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with rows for its entries; file rows pass through."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(compute.invert(batch["is_folder"]))
        rows = (
            (posixpath.join(folder, name), is_folder, size, modified_ns // 1000)
            for folder in batch.filter(batch["is_folder"])["rel_path"].to_pylist()
            for name, is_folder, size, modified_ns in _iter_folder_entries(
                filesystem, f"{base_path}/{folder}"
            )
            if is_folder or fnmatchcase(name, pattern)
        )
        for chunk in batched(rows, _BATCH_ROWS):
            yield pa.record_batch([*map(list, zip(*chunk))], batch.schema)


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, int | None, int]]:
    """Yield a folder's entries. Mounted folders are streamed, so they can be arbitrarily large."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(folder.rstrip("/"), allow_not_found=True)
        ):
            yield info.base_name, not info.is_file, info.size, info.mtime_ns or 0
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                info = filesystem.get_file_info(entry.path)
                if info.type in (fs.FileType.File, fs.FileType.Directory):
                    yield entry.name, not info.is_file, info.size, info.mtime_ns or 0


def _move_files(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    (filesystem, source), (_, target) = resolve_filesystem(source), resolve_filesystem(
        target
    )
    for batch in batches:
        for path in batch["rel_path"].to_pylist():
            # On a task retry, some files may already have been moved.
            if filesystem.get_file_info(f"{source}/{path}").is_file:
                filesystem.create_dir(posixpath.dirname(f"{target}/{path}"))
                filesystem.move(f"{source}/{path}", f"{target}/{path}")
        yield batch
