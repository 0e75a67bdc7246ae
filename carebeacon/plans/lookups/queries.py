"""Named queries on decoded lookups."""

from pyspark.sql import DataFrame, SparkSession
from carebeacon.operators import lookup_history, sketches
from carebeacon.operators.alerts import build_alert_index
from carebeacon.operators.lookups import (
    ANSWER_COLUMNS,
    count_identifier_frequencies,
    find_invalid_lookups,
)
from carebeacon.operators.merge import find_new_events, find_new_identifiers
from carebeacon.plans.loading.queries import stage_results
from carebeacon.schemas import EVENTS, IDENTIFIERS, LOOKUPS
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_table, read_tables


def invalid_lookup_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each invalid lookup, so clients can be told what to fix."""
    return find_invalid_lookups(read_table(spark, data_dir, LOOKUPS)).drop(
        "identificadores"
    )


def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's point-in-time answer and whether the current answer would differ."""
    tables = read_tables(spark, data_dir, LOOKUPS, IDENTIFIERS, EVENTS)
    return lookup_history.answer_as_of_request(*tables).drop(
        "request_ts", "individuo_id"
    )


def load_impact_on_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how the answers to past lookups would change if the pending delivery were loaded."""
    lookups, identifiers, events = read_tables(
        spark, data_dir, LOOKUPS, IDENTIFIERS, EVENTS
    )
    staged = stage_results(spark, data_dir)
    post_load_index = build_alert_index(
        identifiers.unionByName(
            find_new_identifiers(staged, identifiers), allowMissingColumns=True
        ),
        events.unionByName(find_new_events(staged, events), allowMissingColumns=True),
    )
    return lookup_history.count_answer_transitions(
        lookups, build_alert_index(identifiers, events), post_load_index
    )


def identifier_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates by identifier type and how often a match is on a placeholder value."""
    return lookup_history.identifier_hit_rates(
        *read_tables(spark, data_dir, LOOKUPS, IDENTIFIERS)
    )


def alert_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people with an alert who were looked up, by method and evidence age."""
    return lookup_history.alert_reach(
        *read_tables(spark, data_dir, LOOKUPS, IDENTIFIERS, EVENTS)
    )


def approx_hot_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot identifiers: test and placeholder values queried enough to skew the counters."""
    return sketches.find_hot_identifiers(read_table(spark, data_dir, LOOKUPS))
