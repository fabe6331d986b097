"""Direct file I/O from Python tasks to a directory shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from gridledger.runtime.files import Folder


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.qualified()


@contextmanager
def open_atomic_writer(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``path``."""
    filesystem, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path}.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to a single-row, uncompressed Arrow file so they can be memory-mapped."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(columns, list(arrays))
    with open_atomic_writer(path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Load a file's named arrays, memory-mapping locally mounted files and reading remote ones into memory."""
    filesystem, source = _resolve_filesystem(path)
    stream = (
        pa.memory_map(source)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(source)
    )
    with stream:
        batch = pa.ipc.open_file(stream).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style path to an Arrow filesystem and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
