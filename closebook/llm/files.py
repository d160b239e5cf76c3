"""File I/O for tasks on shared storage: a mounted filesystem, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so readers never see a failed task's partial output."""
    filesystem, path = _resolve_filesystem(location)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for ``read_at(length, offset)``."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_buffer(location: str) -> pa.Buffer:
    """Read an entire file, memory-mapping it if it is locally mounted and downloading it otherwise."""
    filesystem, path = _resolve_filesystem(location)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return source.read_buffer()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )
