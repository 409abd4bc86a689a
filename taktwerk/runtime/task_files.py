"""File access from inside Python tasks, on mounted folders, HDFS and object stores."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or mounted path to an Arrow file system and a path within it."""
    if root.startswith("file:"):
        root = re.sub(r"\Afile:(//)?", "", root)
    elif "://" in root:
        filesystem, path = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", root))
        return filesystem, path.rstrip("/")
    return fs.LocalFileSystem(), os.path.abspath(root)


def open_input(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is atomically committed to ``location`` on success.

    A lost task leaves at most a hidden temporary file, and a retry overwrites its earlier output.
    """
    filesystem, path = resolve_filesystem(location)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
