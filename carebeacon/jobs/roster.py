"""Audit a roster file against the registry without modifying the registry."""

from pyspark.sql import DataFrame, SparkSession

from carebeacon.operators.roster import audit_roster, find_invalid_id_rows
from carebeacon.schemas import EVENTS, INDIVIDUALS
from carebeacon.sources.roster import read_roster
from carebeacon.sources.scratch import scratch_scope
from carebeacon.sources.versions import Version, open_version, publish

ROSTER_REPORT = "roster_report"
ROSTER_QUARANTINE = "roster_quarantine"


def build_roster_tables(roster: DataFrame, registry: Version) -> dict[str, DataFrame]:
    """Return the roster audit report and the quarantined rows, keyed by output table name."""
    report = audit_roster(roster, registry.read(INDIVIDUALS), registry.read(EVENTS))
    return {ROSTER_REPORT: report, ROSTER_QUARANTINE: find_invalid_id_rows(roster)}


@scratch_scope()
def audit_roster_file(
    spark: SparkSession, roster_csv: str, registry: str, output: str
) -> Version:
    """Write the alert status of everyone in a roster and quarantine rows with non-numeric IDs."""
    registry_version = open_version(spark, registry)
    tables = build_roster_tables(read_roster(spark, roster_csv), registry_version)
    return publish(spark, output, tables, registry_version=registry_version.number)
