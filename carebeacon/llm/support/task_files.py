"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from carebeacon.sources import files


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its fully qualified path. Raise if it is not empty."""
    if files.matches(spark, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")
    files.make_folder(spark, output_dir)
    return files.qualify_path(spark, output_dir)


@contextmanager
def create(address: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write.

    Each task attempt writes to its own hidden temporary file and then renames it, so a failed or
    speculative attempt never leaves a partial file at the final path.
    """
    filesystem, path = _resolve_filesystem(address)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(address: str) -> pa.NativeFile:
    """Open a file for `read_range`, memory-mapping it if it is on a locally mounted filesystem."""
    filesystem, path = _resolve_filesystem(address)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def read_range(source: pa.NativeFile, offset: int, length: int) -> pa.Buffer:
    """Read exactly `length` bytes from `offset`. Reads from a memory-mapped file are zero-copy."""
    if offset < 0 or offset + length > source.size():
        raise EOFError(
            f"Bytes {offset} to {offset + length} lie outside a file of {source.size()}"
        )
    if not length:
        return pa.py_buffer(b"")
    source.seek(offset)
    return source.read_buffer(length)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Map a Hadoop path, which is not percent-encoded and uses `s3a` for S3, to its Arrow equivalent."""
    if address.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", address)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", address))
