"""Registry maintenance: constraint checks, erasure, event deduplication and schema migration."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from carebeacon.operators.counters import aggregate_counters
from carebeacon.operators.joins import join_many_to_one
from carebeacon.operators.merge import HAS_PROVENANCE
from carebeacon.operators.staging import find_missing_columns
from carebeacon.operators.violations import count_violations
from carebeacon.schemas import (
    COUNTER_KEY,
    COUNTERS,
    TABLE_SCHEMAS,
    EVENT_CONTENT_COLUMNS,
    EVENT_KEY,
    EVENTS,
    IDENTIFIER_KEY,
    IDENTIFIERS,
    INDIVIDUALS,
    PROVENANCE_COLUMNS,
)
from carebeacon.sources.tables import Registry
from carebeacon.vocabulary import METHODS, NO_METHOD, PROVENANCE_SOURCES

_NO_PROVENANCE = (
    "banco_origem_identificacao IS NULL AND id_registro_identificacao IS NULL"
)

# Backfill values for columns that are missing from older event schemas.
_EVENT_DEFAULTS = {
    "metodo_identificacao": NO_METHOD,
    "banco_origem_identificacao": None,
    "id_registro_identificacao": None,
    "gera_alerta": False,
}


def count_constraint_violations(registry: Registry, counters: DataFrame) -> DataFrame:
    """Count violations per table and constraint, since file storage does not enforce them."""
    tables = {**registry.by_name(), COUNTERS: counters}
    source_col, record_id_col = PROVENANCE_COLUMNS
    row_rules = {
        name: {"not_null": _any_required_null(df)} for name, df in tables.items()
    }
    row_rules[EVENTS] |= {
        "method_domain": f"metodo_identificacao NOT IN {METHODS}",
        "source_domain": f"{source_col} NOT IN {PROVENANCE_SOURCES}",
        "provenance_pair": f"({source_col} IS NULL) <> ({record_id_col} IS NULL)",
    }
    violation_counts = [
        *(
            (name, count_violations(tables[name], **rules))
            for name, rules in row_rules.items()
        ),
        (
            INDIVIDUALS,
            _count_duplicate_keys(registry.individuals, ["id"], "primary_key"),
        ),
        (
            IDENTIFIERS,
            _count_duplicate_keys(registry.identifiers, ["id"], "primary_key"),
        ),
        (
            IDENTIFIERS,
            _count_duplicate_keys(
                registry.identifiers, IDENTIFIER_KEY, "unique_identifier"
            ),
        ),
        (IDENTIFIERS, _count_orphans(registry.identifiers, registry.individuals)),
        (EVENTS, _count_duplicate_keys(registry.events, ["id"], "primary_key")),
        (
            EVENTS,
            _count_duplicate_keys(
                registry.events.filter(HAS_PROVENANCE), EVENT_KEY, "unique_provenance"
            ),
        ),
        (EVENTS, _count_orphans(registry.events, registry.individuals)),
        (COUNTERS, _count_duplicate_keys(counters, COUNTER_KEY, "primary_key")),
    ]
    with_table_name = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in violation_counts
    )
    return reduce(DataFrame.union, with_table_name)


def count_rows_per_person(
    registry: Registry, previous_individuals: DataFrame
) -> DataFrame:
    """Count identifiers and events per registered person, and flag people who are new."""
    identifier_counts = registry.identifiers.groupBy("individuo_id").agg(
        expr("count(*) AS identifiers")
    )
    event_counts = registry.events.groupBy("individuo_id").agg(
        expr("count(*) AS events"),
        expr(f"count_if({_NO_PROVENANCE}) AS events_without_provenance"),
    )
    existing_people = previous_individuals.selectExpr(
        "id AS individuo_id", "false AS is_new"
    )
    return (
        registry.individuals.selectExpr("id AS individuo_id")
        .join(existing_people, "individuo_id", "left")
        .join(identifier_counts, "individuo_id", "left")
        .join(event_counts, "individuo_id", "left")
        .fillna(
            {
                "is_new": True,
                "identifiers": 0,
                "events": 0,
                "events_without_provenance": 0,
            }
        )
    )


def exclude_people(df: DataFrame, people: DataFrame, *person_cols: str) -> DataFrame:
    """Drop rows where any of `person_cols` matches one of the distinct `individuo_id` in `people`."""
    excluded_ids = people.selectExpr("individuo_id AS _person")
    for column in person_cols:
        with_join_key = df.withColumn("_person", col(column).try_cast("bigint"))
        df = join_many_to_one(with_join_key, excluded_ids, "_person", "left_anti").drop(
            "_person"
        )
    return df


def compact_events(events: DataFrame) -> DataFrame:
    """Deduplicate events without provenance, keeping the oldest and its number of `copies`.

    Reloading a file appends these events again. The duplicates do not affect any lookup answer.
    """
    deduplicated = (
        events.filter(_NO_PROVENANCE)
        .groupBy(*EVENT_CONTENT_COLUMNS)
        .agg(expr("min(struct(created_at, id)) AS oldest"), expr("count(*) AS copies"))
        .selectExpr(*EVENT_CONTENT_COLUMNS, "oldest.*", "copies")
    )
    with_provenance = events.filter(f"NOT ({_NO_PROVENANCE})").selectExpr(
        "*", "1L AS copies"
    )
    return with_provenance.unionByName(deduplicated)


def upgrade_events(events: DataFrame) -> DataFrame:
    """Migrate events to the current schema. Events that predate `gera_alerta` never alert."""
    return _conform_to_schema(events, EVENTS, _EVENT_DEFAULTS)


def upgrade_counters(*counter_tables: DataFrame) -> DataFrame:
    """Migrate counters from older schemas into one table, with a non-null method in the key."""
    conformed = (
        _conform_to_schema(
            df.withColumnRenamed("data", "dia"),
            COUNTERS,
            {"metodo_identificacao": None},
        )
        for df in counter_tables
    )
    return aggregate_counters(reduce(DataFrame.union, conformed))


def _conform_to_schema(
    df: DataFrame, table_name: str, defaults: dict[str, object]
) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    default_cols = {
        name: lit(value) for name, value in defaults.items() if name not in df.columns
    }
    with_defaults = df.withColumns(default_cols)
    if missing_cols := find_missing_columns(with_defaults.schema, schema.names):
        raise ValueError(
            f"Rows for {table_name} lack the columns {', '.join(missing_cols)}"
        )
    return with_defaults.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def _any_required_null(df: DataFrame) -> str:
    return " OR ".join(
        f"{name} IS NULL" for name in df.columns if name not in PROVENANCE_COLUMNS
    )


def _count_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], rule_name: str
) -> DataFrame:
    return count_violations(df.groupBy(*key_cols).count(), **{rule_name: "count - 1"})


def _count_orphans(df: DataFrame, individuals: DataFrame) -> DataFrame:
    rows_per_person = df.groupBy(expr("individuo_id AS id")).count()
    return count_violations(
        rows_per_person.join(individuals, "id", "left_anti"), foreign_key="count"
    )
