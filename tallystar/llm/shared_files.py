"""Binary file I/O for tasks, using storage shared by all executors."""

from __future__ import annotations

import mmap
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallystar.sources.files import FileSystem


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return the absolute path that tasks need to write to it."""
    filesystem = FileSystem(spark, path)
    filesystem.make_folder(path)
    return filesystem.absolute(path)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so a failed task leaves no partial target."""
    filesystem, path = _resolve(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def memory_map(uri: str) -> mmap.mmap | bytes:
    """Memory-map a local file read-only. Remote files are read into memory instead."""
    filesystem, path = _resolve(uri)
    if filesystem.type_name == "local":
        with open(path, "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    with filesystem.open_input_file(path) as remote_file:
        return remote_file.read()
