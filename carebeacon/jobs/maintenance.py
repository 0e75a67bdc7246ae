"""Registry maintenance jobs: erasure, compaction, schema migration and identity resolution."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from carebeacon.operators import maintenance
from carebeacon.operators.identity import find_identity_clusters, merge_people
from carebeacon.schemas import (
    COUNTERS,
    EVENTS,
    IDENTIFIERS,
    INDIVIDUALS,
    LOAD_CONFLICTS,
    LOAD_QUARANTINE,
    REGISTRY_TABLES,
)
from carebeacon.sources.datasets import find_datasets, read_by_schema
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.tables import read_registry
from carebeacon.sources.versions import Replace, Version, open_version, publish

PERSON_MAP = "person_map"

# Person ID columns in the registry tables and in the auxiliary tables written by loads.
_PERSON_COLUMNS = {
    INDIVIDUALS: ("id",),
    IDENTIFIERS: ("individuo_id",),
    EVENTS: ("individuo_id",),
    LOAD_CONFLICTS: ("id_pessoa_novo", "id_pessoa_existente"),
    LOAD_QUARANTINE: ("id_pessoa",),
}


@scratch_scope()
def erase_people(people: DataFrame, registry: str) -> Version:
    """Publish a registry version with all rows for the given `individuo_id` values deleted.

    The `erased_rows` note records the deleted row count per table. Earlier versions still contain
    the rows until their files are removed; see `list_unreferenced_data_dirs`.
    """
    base_version = open_version(people.sparkSession, registry)
    erased_ids_df = materialize(people.select("individuo_id").distinct())
    retained_dfs = {
        table: maintenance.exclude_people(
            base_version.read(table), erased_ids_df, *columns
        )
        for table, columns in _PERSON_COLUMNS.items()
        if table in REGISTRY_TABLES or base_version.has(table)
    }
    draft = base_version.draft().write(
        {table: Replace(df) for table, df in retained_dfs.items()}
    )
    delta_dfs = (
        df.selectExpr(f"'{table}' AS table_name", f"{sign} AS balance")
        for table in retained_dfs
        for df, sign in ((base_version.read(table), 1), (draft.written(table), -1))
    )
    erased_counts = dict(
        reduce(DataFrame.union, delta_dfs)
        .groupBy("table_name")
        .sum("balance")
        .collect()
    )
    return draft.publish(
        erased_rows={table: erased_counts.get(table, 0) for table in retained_dfs}
    )


def compact_events(spark: SparkSession, registry: str) -> DataFrame:
    """Remove duplicate events left by reloads, then publish and return the events with counts."""
    version = open_version(spark, registry)
    draft = version.draft()
    draft.write(
        {EVENTS: Replace(maintenance.compact_events(version.read(EVENTS)))}
    ).publish()
    return draft.written(EVENTS)


def compact_registry(spark: SparkSession, registry: str) -> Version:
    """Compact tables that loads have fragmented into many small parts, without changing rows."""
    version = open_version(spark, registry)
    append_tables = {
        name: table for name, table in version.tables.items() if not table.part_bytes
    }
    fragmented_tables = [
        name for name, table in append_tables.items() if len(table.parts) > 1
    ]
    changes = {
        name: Replace(version.read(name).hint("rebalance"))
        for name in fragmented_tables
    }
    return version.draft().write(changes).publish() if changes else version


def upgrade_events(spark: SparkSession, paths: Sequence[str], output: str) -> Version:
    """Migrate event files with any mix of legacy schemas to one table in the current schema."""
    source_dfs = read_by_schema(spark, find_datasets(spark, paths, EVENTS))
    events_df = reduce(DataFrame.union, map(maintenance.upgrade_events, source_dfs))
    return publish(spark, output, {EVENTS: events_df})


def upgrade_counters(spark: SparkSession, paths: Sequence[str], output: str) -> Version:
    """Migrate counter files, with or without a method column, to one table with it in the key."""
    source_dfs = read_by_schema(spark, find_datasets(spark, paths, COUNTERS))
    return publish(spark, output, {COUNTERS: maintenance.upgrade_counters(*source_dfs)})


@scratch_scope()
def consolidate_people(staged: DataFrame, registry: str, output: str) -> Version:
    """Write a trial registry with one person per identity cluster, plus the person ID mapping.

    The `staged` result rows are used only to link people. The source registry is not modified.
    """
    spark = staged.sparkSession
    source_registry = read_registry(spark, registry)
    draft = open_version(spark, output).draft()
    draft.write(
        {
            PERSON_MAP: Replace(
                find_identity_clusters(staged, source_registry.identifiers)
            )
        }
    )
    merged_registry = merge_people(source_registry, draft.written(PERSON_MAP))
    return draft.write(
        {name: Replace(df) for name, df in merged_registry.by_name().items()}
    ).publish()
