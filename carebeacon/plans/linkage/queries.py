"""Named queries on the linkage tables: the extract, its intermediate datasets and its audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carebeacon.jobs.extract import write_extract_changes, run_extract
from carebeacon.operators import (
    cohort,
    detection,
    extract,
    linkage_quality,
    linked_identifiers,
)
from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules
from carebeacon.plans import demo
from carebeacon.schemas import EVENTS, EXTRACT, IDENTIFIERS, SOURCE_ROWS
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_linkage, read_table


def cohort_people(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the study cohort and whether each member visited a participating facility."""
    return cohort.cohort_people(read_linkage(spark, data_dir), rules)


def detected_events(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return all violence events detected in the cohort by notifications or the two models."""
    return detection.get_detected_events(read_linkage(spark, data_dir), rules)


def person_identifiers(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return each cohort member's CPF and CNS numbers from the source systems."""
    return linked_identifiers.get_person_identifiers(
        read_linkage(spark, data_dir), rules
    )


def extract_alert_results(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Extract each facility visitor's latest event per method and identifier, plus probe rows."""
    output_dir = create_scratch_folder(spark, "extract")
    output_version = run_extract(
        spark, data_dir, output_dir, demo.RUN_TIME.date(), rules, demo.PROBES
    )
    return output_version.read(EXTRACT)


def extract_with_unflagged(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Extract everyone with an event, setting the alert flag only for facility visitors."""
    output_dir = create_scratch_folder(spark, "extract")
    output_version = run_extract(
        spark, data_dir, output_dir, demo.RUN_TIME.date(), rules, keep_unflagged=True
    )
    return output_version.read(EXTRACT)


def extract_changes(
    spark: SparkSession,
    data_dir: str,
    previous_run: date = demo.PREVIOUS_EXTRACT_DATE,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return rows added or updated relative to an extract of the records before `previous_run`."""
    linkage = read_linkage(spark, data_dir)
    previous_records = linkage.records.filter(
        f"dt_registro < TIMESTAMP_NTZ '{previous_run}'"
    )
    changes = write_extract_changes(
        extract.build_extract(linkage._replace(records=previous_records), rules),
        extract.build_extract(linkage, rules),
        create_scratch_folder(spark, "changes"),
    )
    return changes.selectExpr(
        *extract.EXTRACT_KEY,
        "change",
        "old_date",
        "old_record_id",
        "data_identificacao AS new_date",
        "id_registro_identificacao AS new_record_id",
    )


def extract_funnel(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count the records and people that pass each filter of the extract."""
    return extract.compute_extract_funnel(read_linkage(spark, data_dir), rules)


def extract_registry_diff(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile registry alerts with a fresh extract: confirmed, missing, stale or unsupported."""
    events = read_table(spark, data_dir, EVENTS)
    return extract.compare_with_registry(read_linkage(spark, data_dir), events, rules)


def lost_cns_audit(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Find CNS numbers left out of the extract because another source system takes precedence."""
    return linkage_quality.find_lost_health_cards(read_linkage(spark, data_dir), rules)


def source_identifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the quality of the CPF and CNS values in each source system."""
    return linkage_quality.profile_identifier_quality(
        read_table(spark, data_dir, SOURCE_ROWS)
    )


def linkage_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken references, duplicates and invalid values as a pre-extract check."""
    return linkage_quality.count_integrity_violations(read_linkage(spark, data_dir))


def overlinked_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids that likely merge several patients and could alert on the wrong one."""
    return linkage_quality.find_overlinked_people(read_linkage(spark, data_dir))


def misattributed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers that the registry and the linked records assign to different people."""
    identifiers = read_table(spark, data_dir, IDENTIFIERS)
    return linkage_quality.find_misattributed_identifiers(
        read_linkage(spark, data_dir), identifiers
    )
