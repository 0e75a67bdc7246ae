"""Versioned table folders with atomic multi-table commits.

A job writes its tables to a new subfolder, then commits a small manifest that lists the parts
(data paths) of every table. Readers use the latest manifest, so they never see partial writes.
Files are never overwritten, and an append does not copy existing data::

    <folder>/_versions/00000002.json
    <folder>/_data/00000002-1f0c9a7e/<table>/part-....parquet

A folder with no manifest is version 0, whose tables are stored directly as `<table>.parquet`.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from carebeacon.schemas import TABLE_SCHEMAS
from carebeacon.sources import files
from carebeacon.sources.threads import map_concurrently

# Maximum number of parts to merge on read before an upserted table is compacted into one.
MAX_UPSERT_PARTS = 16

_WRITTEN_IN = "written_in_version"
_PARTITION_COLUMN = "partition"

_log = logging.getLogger(__name__)


class ConcurrentUpdateError(RuntimeError):
    """Another job published this version first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the whole table with `rows`.

    With `own_schema`, the DataFrame's schema overrides the declared one, so selecting a declared
    column that it lacks fails instead of returning null.
    """

    rows: DataFrame
    format: str = "parquet"
    own_schema: bool = False


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions present in `rows`, using `label` as the integer partition ID.

    Partitions in `cleared` are emptied unless they receive rows. All others are left unchanged.
    `buckets` is stored in the manifest for tables whose partition ID is a hash modulo that count.
    """

    rows: DataFrame
    label: Column
    cleared: Collection[int] = ()
    buckets: int = 0


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert `rows`, replacing all existing rows with the same key."""

    rows: DataFrame
    key: Sequence[str]


Change = Replace | ReplacePartitions | Append | Upsert


@dataclass(frozen=True)
class TableManifestEntry:
    """A table's entry in a manifest. `schema` is None when the declared schema applies."""

    parts: list[str]
    schema: dict | None = None
    format: str = "parquet"
    upsert_key: list[str] = field(default_factory=list)
    part_bytes: list[int] = field(
        default_factory=list
    )  # Set only for partitioned tables.
    buckets: int = 0


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder's tables, unaffected by later commits."""

    spark: SparkSession
    folder: str
    number: int = 0
    tables: Mapping[str, TableManifestEntry] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        """Return whether the table exists in this version."""
        return name in self.tables or files.exists(self.spark, self.paths(name)[0])

    def paths(self, name: str) -> list[str]:
        """Return the paths of the files or folders that make up a table."""
        return [self.locate(part) for part in self._entry(name).parts]

    def locate(self, part: str) -> str:
        """Resolve a part to its full path. Parts inside the folder are stored as relative paths."""
        return part if ":/" in part else f"{self.folder}/{part}"

    def labels(self, name: str) -> set[int]:
        """Return the IDs of a partitioned table's non-empty partitions."""
        return (
            set(map(_parse_partition_id, self.tables[name].parts))
            if name in self.tables
            else set()
        )

    def read(self, name: str, labels: Collection[int] | None = None) -> DataFrame:
        """Read a table, or only the partition IDs in `labels`, with its declared or stored schema."""
        entry = self._entry(name)
        if entry.schema is None and name not in TABLE_SCHEMAS:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        schema = (
            StructType.fromJson(entry.schema) if entry.schema else TABLE_SCHEMAS[name]
        )
        parts = [
            part
            for part in entry.parts
            if labels is None or _parse_partition_id(part) in labels
        ]
        if not parts:
            return create_empty_dataframe(self.spark, schema)
        paths = [files.escape_glob(self.locate(part)) for part in parts]
        df = self.spark.read.load(paths, entry.format, schema)
        if not entry.upsert_key:
            return df
        return (
            _get_latest_records(df, entry.upsert_key)
            if len(paths) > 1
            else df.drop(_WRITTEN_IN)
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a declared table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else create_empty_dataframe(self.spark, TABLE_SCHEMAS[name])
        )

    def draft(self) -> DraftVersion:
        """Start a draft of the next version."""
        return DraftVersion(self)

    def _entry(self, name: str) -> TableManifestEntry:
        return self.tables.get(name) or TableManifestEntry([f"{name}.parquet"])


class DraftVersion:
    """An uncommitted version, invisible to readers until it is published."""

    def __init__(self, base: Version):
        self.base = base
        self._number = base.number + 1
        self._subfolder = f"_data/{self._number:08d}-{uuid.uuid4().hex[:8]}"
        self._tables = dict(base.tables)
        self._written_schemas: dict[str, StructType] = {}

    def write(self, changes: Mapping[str, Change]) -> DraftVersion:
        """Write one change per table, concurrently. A draft can change each table at most once."""

        def write_table(name: str) -> None:
            if isinstance(changes[name], ReplacePartitions):
                self._save_partitions(name, changes[name])
                return
            df = self._prepare(name, changes[name])
            path = self.base.locate(self._part(name))
            df.write.save(path, self._tables[name].format, ignoreNullFields=False)

        map_concurrently(self.base.spark, write_table, list(changes))
        return self

    def written(self, name: str) -> DataFrame:
        """Read back only the rows this draft wrote to a table, including any extra columns."""
        path = files.escape_glob(self.base.locate(self._part(name)))
        return self.base.spark.read.load(
            path, self._tables[name].format, self._written_schemas[name]
        )

    def reserve(self, name: str, file_format: str) -> str:
        """Register an artifact that has its own writer, such as a model, and return its path."""
        self._tables[name] = TableManifestEntry([self._part(name)], format=file_format)
        return self.base.locate(self._part(name))

    def borrow(self, source: Version, names: Iterable[str]) -> DraftVersion:
        """Shallow-clone tables from another folder. The source files must not be deleted."""
        for name in names:
            parts = [
                files.qualify_path(source.spark, path) for path in source.paths(name)
            ]
            self._tables[name] = replace(source._entry(name), parts=parts)
        return self

    def create(self, names: Iterable[str]) -> DraftVersion:
        """Create empty declared tables if they do not exist."""
        self._tables |= {
            name: TableManifestEntry([]) for name in names if not self.base.has(name)
        }
        return self

    def preview(self) -> Version:
        """Return a snapshot of the draft without publishing it."""
        return replace(self.base, number=self._number, tables=dict(self._tables))

    def publish(self, **notes: Any) -> Version:
        """Commit the draft. `notes` are logged, stored in the manifest and kept in later versions."""
        version = replace(self.preview(), notes={**self.base.notes, **notes})
        manifest = {
            "tables": {name: asdict(entry) for name, entry in version.tables.items()},
            "notes": version.notes,
        }
        path = _manifest_path(version.folder, version.number)
        try:
            files.create_text(version.spark, path, json.dumps(manifest, indent=1))
        except FileExistsError:
            raise ConcurrentUpdateError(
                f"{path} was published by another job"
            ) from None
        _log.info(
            "Published version %d of %s %s", version.number, version.folder, notes or ""
        )
        return version

    def _part(self, name: str) -> str:
        return f"{self._subfolder}/{name}"

    def _save_partitions(self, name: str, change: ReplacePartitions) -> None:
        path = self.base.locate(self._part(name))
        partitioned_df = change.rows.withColumn(_PARTITION_COLUMN, change.label).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        part_sizes: Counter[str] = Counter()
        for entry in files.list_files(self.base.spark, path):
            if not entry.is_hidden:
                part_sizes[
                    f"{self._part(name)}/{entry.path.split('/')[-2]}"
                ] += entry.size
        replaced_ids = {*change.cleared, *map(_parse_partition_id, part_sizes)}
        base_entry = self.base.tables.get(name, TableManifestEntry([]))
        for part, size in zip(base_entry.parts, base_entry.part_bytes, strict=True):
            if _parse_partition_id(part) not in replaced_ids:
                part_sizes[part] = size
        schema = change.rows.schema.jsonValue()
        self._tables[name] = TableManifestEntry(
            list(part_sizes),
            schema,
            part_bytes=list(part_sizes.values()),
            buckets=change.buckets,
        )

    def _prepare(self, name: str, change: Change) -> DataFrame:
        """Record a change in the draft's manifest and return the DataFrame to write."""
        df, file_format, key = change.rows, "parquet", []
        if isinstance(change, Replace):
            retained_parts, file_format = [], change.format
        elif isinstance(change, Append) and self.base._entry(name).upsert_key:
            raise ValueError(f"{name} is kept by upserts and cannot be appended to")
        else:
            retained_parts = self.base._entry(name).parts if self.base.has(name) else []
        if isinstance(change, Upsert):
            key = list(change.key)
            df = df.withColumn(_WRITTEN_IN, lit(self._number))
            if retained_parts and (
                len(retained_parts) >= MAX_UPSERT_PARTS
                or self.base._entry(name).upsert_key != key
            ):
                existing_df = self.base.read(name).withColumn(
                    _WRITTEN_IN, lit(self.base.number)
                )
                merged_df = _get_latest_records(existing_df.unionByName(df), key)
                retained_parts = []
                df = merged_df.withColumn(_WRITTEN_IN, lit(self._number))
        use_declared_schema = name in TABLE_SCHEMAS and not (
            isinstance(change, Replace) and change.own_schema
        )
        schema = None if use_declared_schema and not key else df.schema.jsonValue()
        self._tables[name] = TableManifestEntry(
            [*retained_parts, self._part(name)], schema, file_format, key
        )
        self._written_schemas[name] = df.schema
        return df


def open_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Version:
    """Open the current version of a table folder, or the version with the given number."""
    folder = folder.rstrip("/")
    if number is None:
        latest_manifest = files.find_last_match(spark, f"{folder}/_versions", "*.json")
        number = int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
    if number == 0:
        return Version(spark, folder)
    manifest = json.loads(files.read_text(spark, _manifest_path(folder, number)))
    tables = {
        name: TableManifestEntry(**entry) for name, entry in manifest["tables"].items()
    }
    return Version(spark, folder, number, tables, manifest["notes"])


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    row_type = f"STRUCT<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def publish(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], **notes: Any
) -> Version:
    """Overwrite the given tables of a folder in a single new version."""
    changes = {name: Replace(df) for name, df in tables.items()}
    return open_version(spark, folder).draft().write(changes).publish(**notes)


def list_unreferenced_data_dirs(
    spark: SparkSession, folder: str, keep: int = 1
) -> list[str]:
    """List data folders not referenced by the last `keep` versions, for a retention job to delete.

    Drafts newer than the current version are excluded, as a job may still be writing them.
    """
    if keep < 1:
        raise ValueError("At least the current version must be kept")
    current = open_version(spark, folder)
    version_numbers = range(max(current.number - keep, 0) + 1, current.number + 1)
    retained_versions = [
        open_version(spark, folder, number) for number in version_numbers
    ]
    referenced_paths = {
        path
        for version in retained_versions
        for name in current.tables
        for path in version.paths(name)
    }
    table_dirs = [
        current.locate(f"_data/{version_dir}/{name}")
        for version_dir in files.matches(spark, current.locate("_data"), "*-*")
        if int(version_dir.partition("-")[0]) <= current.number
        for name in files.matches(spark, current.locate(f"_data/{version_dir}"), "*")
    ]
    data_dirs = []
    for path in table_dirs:
        partitions = files.matches(spark, path, f"{_PARTITION_COLUMN}=*")
        data_dirs += [f"{path}/{name}" for name in partitions] or [path]
    unversioned_paths = [
        current.locate(f"{name}.parquet")
        for name in current.tables
        if keep <= current.number
    ]
    return [
        path
        for path in unversioned_paths + data_dirs
        if path not in referenced_paths and files.exists(spark, path)
    ]


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/_versions/{number:08d}.json"


def _parse_partition_id(part: str) -> int:
    return int(part.rpartition(f"/{_PARTITION_COLUMN}=")[2])


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    version_rank = rank().over(Window.partitionBy(*key).orderBy(desc(_WRITTEN_IN)))
    return (
        df.withColumn("_age", version_rank).filter("_age = 1").drop("_age", _WRITTEN_IN)
    )
