"""Table groups used by jobs, and helpers to read them from a folder with their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carebeacon.schemas import LINKAGE_TABLES, REGISTRY_TABLES
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.versions import Version, open_version


class Linkage(NamedTuple):
    """Record linkage output tables: people, their records, source rows and model labels."""

    people: DataFrame
    records: DataFrame
    source_rows: DataFrame
    labels: DataFrame


class Registry(NamedTuple):
    """The tables that serve lookups: individuals, their identifiers and their events."""

    individuals: DataFrame
    identifiers: DataFrame
    events: DataFrame

    @classmethod
    def of(cls, version: Version) -> "Registry":
        """Read the registry tables from the given version."""
        return cls(*(version.read(name) for name in REGISTRY_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by stored table name."""
        return dict(zip(REGISTRY_TABLES, self))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the current version of a folder."""
    return open_version(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same version of a folder."""
    version = open_version(spark, folder)
    return [version.read(name) for name in names]


def read_linkage(spark: SparkSession, folder: str) -> Linkage:
    """Read all linkage tables from the same version."""
    return Linkage(*read_tables(spark, folder, *LINKAGE_TABLES))


def read_registry(spark: SparkSession, folder: str) -> Registry:
    """Read all registry tables from the same version."""
    return Registry.of(open_version(spark, folder))


def create_empty_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Version:
    """Initialize a folder with empty tables, leaving existing tables unchanged."""
    return open_version(spark, folder).draft().create(names).publish()


def create_shallow_clone(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Clone tables into a scratch folder without copying their data files, and return its path.

    Use the clone for dry runs: jobs that write to it leave the original folder unchanged.
    """
    clone = Version(spark, create_scratch_folder(spark, "trial"))
    return clone.draft().borrow(open_version(spark, folder), names).publish().folder


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as settings or metadata.

    Converting through Arrow gives a relation of known size that needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
