"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they support any path that Spark can read.
"""

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

from pyspark.sql import SparkSession

_LISTING_THREADS = 16


class FileEntry(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip the file because its name starts with `_` or `.`."""
        return self.path.rpartition("/")[2].startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uris(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Convert full paths to the URI format used by the `_metadata.file_path` column."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [path_class(path).toUri().toString() for path in paths]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the folder's entries that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def list_files(
    spark: SparkSession, path: str, skip: re.Pattern | None = None
) -> list[FileEntry]:
    """Recursively list the files at a path, excluding subfolders whose path matches `skip`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}")

    def list_children(folder) -> list[tuple[FileEntry, object]]:
        children = []
        for status in fs.listStatus(folder):
            child = status.getPath()
            entry = FileEntry(
                child.toString(), status.getLen(), status.getModificationTime()
            )
            children.append((entry, child if status.isDirectory() else None))
        return children

    file_entries, pending_folders = [], [hadoop_path]
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while pending_folders:
            children = list(
                chain.from_iterable(pool.map(list_children, pending_folders))
            )
            file_entries += [entry for entry, folder in children if folder is None]
            pending_folders = [
                folder
                for entry, folder in children
                if folder is not None and not (skip and skip.search(entry.path))
            ]
    return sorted(file_entries)


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching name in sort order, without fetching the others from the JVM."""
    statuses = _glob(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising `FileExistsError` if the target exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` of a file, decompressing it based on its extension."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def read_parquet_schema(spark: SparkSession, path: str) -> str:
    """Return a file's native Parquet schema, which includes details that Spark's types omit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file with the same guarantees as `create_bytes`."""
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Never overwrites an existing file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


class TempFolder:
    """A randomly named temporary folder. These are the only paths this package ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
