"""Named queries on the pending delivery, whose result files are combined in one table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from carebeacon.operators import merge
from carebeacon.operators.maintenance import count_rows_per_person
from carebeacon.operators.staging import validate_rows, filter_loadable_rows
from carebeacon.plans.demo import RUN_TIME, BAD_FILE_SEQ
from carebeacon.schemas import (
    DELIVERED_RESULTS,
    EVENT_CONTENT_COLUMNS,
    EVENTS,
    IDENTIFIER_KEY,
    IDENTIFIERS,
    INDIVIDUALS,
    REGISTRY_TABLES,
)
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_registry, read_table, create_shallow_clone


def stage_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable result rows with normalized identifiers, dates and provenance."""
    return filter_loadable_rows(
        validate_rows(read_table(spark, data_dir, DELIVERED_RESULTS))
    )


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered identifiers that are already assigned to a different person."""
    identifiers = read_table(spark, data_dir, IDENTIFIERS)
    return merge.find_identifier_conflicts(stage_results(spark, data_dir), identifiers)


def blocked_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date and flag corrections that a load ignores because the event already exists."""
    events = read_table(spark, data_dir, EVENTS)
    return merge.find_blocked_corrections(stage_results(spark, data_dir), events)
