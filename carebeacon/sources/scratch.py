"""Intermediate results, kept where they outlive any executor: under `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carebeacon.sources.files import TempFolder, escape_glob, qualify_path

_scope_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder path on shared storage, deleted when the enclosing `scratch_scope` exits."""
    folder = TempFolder(spark, _get_scratch_root(spark), f"carebeacon-{label}")
    folders = _scope_folders.get()
    if folders is not None:
        folders.append(folder)
    return folder.path


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Return the fully qualified path of a new folder on shared storage.

    No `scratch_scope` cleans it up, so do not use it for personal data.
    """
    return qualify_path(
        spark, TempFolder(spark, _get_scratch_root(spark), f"carebeacon-{label}").path
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, as they may hold personal data."""
    folders: list[TempFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carebeacon-"))
    return sc.getCheckpointDir()
