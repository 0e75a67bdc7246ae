"""Helpers for running NumPy code on text columns in Spark tasks, in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carebeacon.sources.files import create_bytes
from carebeacon.sources.scratch import create_session_folder

# Intermediate arrays are many times larger than the input text, so batches are kept small.
# This is a soft limit: an oversized text is never split across batches.
MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_ROWS = 1 << 15

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def apply_arrow_udf(
    spark: SparkSession, func: Callable[..., list], schema: str, *text_cols: str
) -> Column:
    """Apply `func` to `text_cols` as an Arrow UDF and return a struct column matching `schema`.

    `func` receives one null-free Arrow array per column and returns one sequence per field.
    Other columns never leave the JVM.
    """
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        row_sizes = sum(np.diff(to_utf8_buffers(column)[1]) for column in columns)
        outputs = (
            func(*(column[chunk] for column in columns)) for chunk in slices(row_sizes)
        )
        result = pa.concat_arrays(
            [_to_record_batch(out, arrow_schema).to_struct_array() for out in outputs]
        )
        _release_memory()
        return result

    return arrow_udf(apply_in_batches, spark_schema)(*map(text_or_empty, text_cols))


def with_arrow_udf_columns(
    df: DataFrame, func: Callable[..., list], schema: str, *text_cols: str
) -> DataFrame:
    """Add the fields returned by `apply_arrow_udf` as columns, replacing any with the same name."""
    result = apply_arrow_udf(df.sparkSession, func, schema, *text_cols)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields batches as one sequence per column of `schema`."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `MAX_BATCH_ROWS` rows and about `MAX_BATCH_BYTES` of `text_col`."""
    for batch in batches:
        for chunk in slices(
            np.diff(to_utf8_buffers(batch[text_col])[1])
            + MAX_BATCH_BYTES // MAX_BATCH_ROWS
        ):
            yield batch[chunk]


def slices(sizes: np.ndarray, limit: int = MAX_BATCH_BYTES) -> list[slice]:
    """Return consecutive slices whose total size, excluding their last item, is below `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the n + 1 value offsets."""
    values = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Return each numeric or boolean list as a NumPy array. Null lists become empty arrays."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = lists.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
    return [values[start:end] for start, end in pairwise([0, *ends])]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so current and future executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("carebeacon", resources.files("carebeacon"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_session_folder(spark, 'code')}/carebeacon-tasks.zip"
    create_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers don't hold their peak allocation in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
