"""Named queries on the stored registry: alerts, integrity checks and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from carebeacon.jobs import maintenance
from carebeacon.operators import alerts, identity
from carebeacon.operators.maintenance import count_constraint_violations
from carebeacon.operators.roster import get_roster_people
from carebeacon.plans.demo import RUN_TIME
from carebeacon.plans.loading.queries import stage_results
from carebeacon.schemas import (
    COUNTERS,
    EVENTS,
    IDENTIFIERS,
    INDIVIDUALS,
    LOOKUPS,
    REGISTRY_TABLES,
    ROSTER,
)
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import (
    Registry,
    read_linkage,
    read_registry,
    read_table,
    create_shallow_clone,
)


def best_alert_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event that a lookup would report for each person and event type."""
    return alerts.select_best_events(read_table(spark, data_dir, EVENTS))


def person_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize whether each person has a flagged event, listing flagged and unflagged methods."""
    return alerts.summarize_person_alerts(read_table(spark, data_dir, EVENTS))


def flag_flip_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose alert would appear or change if every evaluated event were flagged."""
    return alerts.flag_flip_impact(read_table(spark, data_dir, EVENTS))


def first_alert_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days from an event to the load that first exposes it to clinics."""
    return alerts.compute_alert_delays(read_table(spark, data_dir, EVENTS))


def registry_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the registry's key, foreign key, allowed value and provenance rules."""
    counters = read_table(spark, data_dir, COUNTERS)
    return count_constraint_violations(read_registry(spark, data_dir), counters)


def erase_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase everyone on the roster from a registry clone and return the remaining rows."""
    roster_people = get_roster_people(read_table(spark, data_dir, ROSTER))
    output_version = maintenance.erase_people(
        roster_people, create_shallow_clone(spark, data_dir, REGISTRY_TABLES)
    )

    def read_remaining_rows(
        table: str, person_id_col: str = "individuo_id"
    ) -> DataFrame:
        df = output_version.read(table)
        return df.selectExpr(
            f"'{table}' AS table_name", "id", f"{person_id_col} AS individuo_id"
        )

    return (
        read_remaining_rows(INDIVIDUALS, "id")
        .union(read_remaining_rows(IDENTIFIERS))
        .union(read_remaining_rows(EVENTS))
    )


def compact_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that remain after removing duplicates created by reloads."""
    deduplicated_events = maintenance.compact_events(
        spark, create_shallow_clone(spark, data_dir, [EVENTS])
    )
    return deduplicated_events.select("id", "individuo_id", "created_at", "copies")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person ids linked transitively by shared identifiers, as possible duplicates."""
    identifiers = read_table(spark, data_dir, IDENTIFIERS)
    return identity.find_identity_clusters(stage_results(spark, data_dir), identifiers)


def consolidate_split_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each identity cluster into one person in a scratch registry and report their alert."""
    output_dir = create_scratch_folder(spark, "consolidated")
    output_version = maintenance.consolidate_people(
        stage_results(spark, data_dir), data_dir, output_dir
    )
    clusters = output_version.read(maintenance.PERSON_MAP)
    return identity.summarize_clusters(
        clusters, read_registry(spark, data_dir), Registry.of(output_version)
    )
