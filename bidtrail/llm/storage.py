"""Direct file I/O for Spark tasks, on a shared mount or any filesystem that Arrow supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from os.path import abspath
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    if is_local_path(path):
        return fs.LocalFileSystem(), abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def is_local_path(path: str) -> bool:
    """Return whether the path is on a local or mounted filesystem and can therefore be memory-mapped."""
    return path.startswith("file:") or "://" not in path


def create_output_folder(folder: str) -> None:
    """Create an output folder. Raise ``FileExistsError`` if it is not empty; existing files are never deleted."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    if filesystem.get_file_info(fs.FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")


@contextmanager
def create(file: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``file`` on success.

    This prevents a failed task from publishing partial output, and concurrent task attempts from interleaving writes.
    """
    filesystem, path = resolve_filesystem(file)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(file: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local paths and range reads otherwise."""
    filesystem, path = resolve_filesystem(file)
    return (
        pa.memory_map(path) if is_local_path(file) else filesystem.open_input_file(path)
    )
