"""Named queries on the stored roster."""

from pyspark.sql import DataFrame, SparkSession

from carebeacon.models.roster_matching import ROSTER_MATCHES, match_roster
from carebeacon.operators import roster
from carebeacon.schemas import EVENTS, INDIVIDUALS, PEOPLE, ROSTER
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_registry, read_table, read_tables


def audit_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each person on the roster is in the alert registry, and by which methods."""
    return roster.audit_roster(
        *read_tables(spark, data_dir, ROSTER, INDIVIDUALS, EVENTS)
    )


def roster_lookup_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people on the roster who have an alert in the audit that no lookup would return."""
    return roster.find_unreachable_alerts(
        read_table(spark, data_dir, ROSTER), read_registry(spark, data_dir)
    )


def link_roster_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manually entered names and birth dates to linked people using a trained model."""
    roster_entries, people = read_tables(spark, data_dir, ROSTER, PEOPLE)
    return match_roster(
        roster_entries, people, create_scratch_folder(spark, "matches")
    ).read(ROSTER_MATCHES)
