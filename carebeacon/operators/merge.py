"""Compute the rows to insert into the registry from staged results.

Files are logically loaded in sequence, but the load is insert-only: a later file never updates
rows from an earlier one. Ranking the candidates by `file_seq` therefore gives the same result in a
single pass, and each new row keeps the `file_seq` of the file that inserts it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from carebeacon.operators.joins import (
    join_many_to_one,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebeacon.schemas import (
    EVENT_CONTENT_COLUMNS,
    EVENT_KEY,
    IDENTIFIER_KEY,
    PROVENANCE_COLUMNS,
)
from carebeacon.sources.scratch import materialize
from carebeacon.sources.tables import Registry

HAS_PROVENANCE = (
    "banco_origem_identificacao IS NOT NULL AND id_registro_identificacao IS NOT NULL"
)

# Number of interleaved id sequences for new rows. Each sequence is generated within one task.
_ID_SEQUENCES = 16_384

# Deduplication order: for each event key, the load keeps the minimum of this struct.
_LOAD_ORDER = """struct(file_seq, -unix_date(data_identificacao) AS age,
                        NOT gera_alerta AS unflagged, data_identificacao, gera_alerta)"""


def find_new_individuals(staged: DataFrame, individuals: DataFrame) -> DataFrame:
    """Return the staged people who are not yet in the registry."""
    return (
        staged.groupBy(expr("id_pessoa AS id"))
        .agg(expr("min(file_seq) AS file_seq"))
        .join(individuals, "id", "left_anti")
    )


def find_new_identifiers(staged: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return staged identifiers not yet in the registry, each assigned to its first claimant."""
    return _exclude_existing(
        _get_first_claims(staged).drop("has_rivals"), identifiers, IDENTIFIER_KEY
    )


def find_new_events(
    staged: DataFrame, events: DataFrame, skip_duplicates: bool = False
) -> DataFrame:
    """Return the staged events to insert.

    Events with provenance are inserted once per key and never updated. Events without it have no
    key, so they are inserted once per file unless `skip_duplicates` deduplicates them by content.
    """
    staged_events = staged.withColumnRenamed("id_pessoa", "individuo_id")
    keyed = (
        staged_events.filter(HAS_PROVENANCE)
        .groupBy(*EVENT_KEY)
        .agg(expr(f"min({_LOAD_ORDER}) AS first"))
        .transform(_exclude_existing, events.filter(HAS_PROVENANCE), EVENT_KEY)
        .selectExpr(*EVENT_KEY, "first.*")
        .selectExpr("file_seq", *EVENT_CONTENT_COLUMNS)
    )
    unkeyed = staged_events.filter(f"NOT ({HAS_PROVENANCE})").selectExpr(
        "file_seq", *EVENT_CONTENT_COLUMNS
    )
    if not skip_duplicates:
        return keyed.unionByName(unkeyed.distinct())
    dedup_columns = [
        name for name in EVENT_CONTENT_COLUMNS if name not in PROVENANCE_COLUMNS
    ]
    new_unkeyed = (
        unkeyed.groupBy(*EVENT_CONTENT_COLUMNS)
        .agg(expr("min(file_seq) AS file_seq"))
        .transform(
            _exclude_existing, events.filter(f"NOT ({HAS_PROVENANCE})"), dedup_columns
        )
    )
    return keyed.unionByName(new_unkeyed)


def prefilter_registry(registry: Registry, staged: DataFrame) -> Registry:
    """Prefilter the registry by the staged keys, for computing inserts and conflicts."""
    return Registry(
        prefilter_by_keys(registry.individuals, staged.selectExpr("id_pessoa AS id")),
        prefilter_by_keys(registry.identifiers, staged.selectExpr(*IDENTIFIER_KEY)),
        prefilter_by_keys(
            registry.events, staged.selectExpr("id_pessoa AS individuo_id")
        ),
    )


def compute_inserts(
    staged: DataFrame, registry: Registry, skip_duplicates: bool = False
) -> Registry:
    """Return the rows to insert into each of the three registry tables."""
    return Registry(
        find_new_individuals(staged, registry.individuals),
        find_new_identifiers(staged, registry.identifiers),
        find_new_events(staged, registry.events, skip_duplicates),
    )


def get_max_id(stored: DataFrame) -> int:
    """Return the table's maximum id, or 0 if it is empty. New ids are assigned above this value."""
    return stored.agg(expr("coalesce(max(id), 0)")).first()[0]


def assign_ids_and_created_at(
    new_rows: DataFrame, max_id: int, run_time: datetime
) -> DataFrame:
    """Add `created_at` and, if the column is missing, an `id` greater than `max_id`.

    The ids are deterministic given the row contents, so a retried task assigns the same ones. They
    are unique but not consecutive, which allows them to be generated in parallel.
    """
    if "id" not in new_rows.columns:
        row_number = F.row_number().over(
            Window.partitionBy("_sequence").orderBy(*new_rows.columns)
        )
        offset = expr(f"(_position - 1L) * {_ID_SEQUENCES} + _sequence + 1")
        new_rows = (
            new_rows.withColumn(
                "_sequence", expr(f"pmod(xxhash64(*), {_ID_SEQUENCES})")
            )
            .withColumn("_position", row_number)
            .withColumn("id", max_id + offset)
            .drop("_sequence", "_position")
        )
    return new_rows.withColumn("created_at", lit(run_time))


def find_identifier_conflicts(staged: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Count staged rows whose identifier belongs to someone else, per file, identifier and person.

    The owner is the person in the registry, falling back to the first claimant, so conflicts within
    a single file are also detected.
    """
    contested = _find_contested_identifiers(staged, identifiers)
    claims = staged.selectExpr(
        "file_seq", *IDENTIFIER_KEY, "id_pessoa AS id_pessoa_novo"
    )
    return (
        join_many_to_one(claims, materialize_unless_small(contested), IDENTIFIER_KEY)
        .filter("id_pessoa_novo <> id_pessoa_existente")
        .groupBy(*claims.columns, "id_pessoa_existente")
        .agg(expr("count(*) AS n_rows"))
    )


def filter_conflict_candidates(
    staged: DataFrame, identifiers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the few staged rows and stored identifiers that can conflict in any subset of files."""
    contested = materialize(
        _find_contested_identifiers(staged, identifiers).select(*IDENTIFIER_KEY)
    )
    claims = staged.select("file_seq", "id_pessoa", *IDENTIFIER_KEY)
    return (
        materialize(join_many_to_one(claims, contested, IDENTIFIER_KEY, "left_semi")),
        materialize(identifiers.join(contested, list(IDENTIFIER_KEY), "left_semi")),
    )


def sample_conflicts(conflicts: DataFrame, max_per_file: int = 5) -> DataFrame:
    """Return the first `max_per_file` conflicts of each file, as examples for troubleshooting."""
    file_window = Window.partitionBy("file_seq").orderBy(
        *IDENTIFIER_KEY, "id_pessoa_novo"
    )
    ranked = conflicts.withColumn("_position", F.row_number().over(file_window))
    return ranked.filter(f"_position <= {max_per_file:d}").drop("_position")


def find_blocked_corrections(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Return event keys whose latest staged date or flag differs from the retained version."""
    latest_expr = "max(struct(file_seq, data_identificacao, gera_alerta)) AS latest"
    staged_versions = (
        staged.withColumnRenamed("id_pessoa", "individuo_id")
        .filter(HAS_PROVENANCE)
        .groupBy(*EVENT_KEY)
        .agg(expr(f"min({_LOAD_ORDER}) AS first"), expr(latest_expr))
    )
    stored_versions = (
        events.filter(HAS_PROVENANCE)
        .groupBy(*EVENT_KEY)
        .agg(expr("min(struct(id, data_identificacao, gera_alerta)) AS stored"))
    )
    return (
        staged_versions.join(stored_versions, list(EVENT_KEY), "left")
        .selectExpr(
            *EVENT_KEY,
            "coalesce(stored.data_identificacao, first.data_identificacao) AS kept_date",
            "coalesce(stored.gera_alerta, first.gera_alerta) AS kept_flag",
            "latest.file_seq",
            "latest.data_identificacao AS latest_date",
            "latest.gera_alerta AS latest_flag",
        )
        .filter("kept_date <> latest_date OR kept_flag <> latest_flag")
    )


def _find_contested_identifiers(staged: DataFrame, identifiers: DataFrame) -> DataFrame:
    stored_owners = identifiers.groupBy(*IDENTIFIER_KEY).agg(
        expr("min(individuo_id) AS stored_owner")
    )
    return (
        _get_first_claims(staged)
        .join(stored_owners, list(IDENTIFIER_KEY), "left")
        .filter("has_rivals OR stored_owner <> individuo_id")
        .selectExpr(
            *IDENTIFIER_KEY,
            "coalesce(stored_owner, individuo_id) AS id_pessoa_existente",
        )
    )


def _get_first_claims(staged: DataFrame) -> DataFrame:
    return (
        staged.groupBy(*IDENTIFIER_KEY)
        .agg(
            expr("min(struct(file_seq, id_pessoa AS individuo_id)) AS first"),
            expr("min(id_pessoa) <> max(id_pessoa) AS has_rivals"),
        )
        .selectExpr(
            *IDENTIFIER_KEY, "first.individuo_id", "first.file_seq", "has_rivals"
        )
    )


def _exclude_existing(
    candidates: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    # The optimizer may push an anti join below the aggregation that produced the candidates,
    # exposing it to skew from duplicate hot keys. An outer join is not pushed down.
    existing_keys = stored.selectExpr(*key).distinct().withColumn("_stored", lit(True))
    return (
        candidates.join(existing_keys, list(key), "left")
        .filter("_stored IS NULL")
        .drop("_stored")
    )
