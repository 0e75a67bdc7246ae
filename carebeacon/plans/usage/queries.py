"""Named queries that maintain and report on the daily counters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from carebeacon.jobs.maintenance import upgrade_counters
from carebeacon.jobs.refresh import refresh
from carebeacon.operators import usage_reports
from carebeacon.operators.usage_reports import REPORTING_START
from carebeacon.plans.demo import PROBES, RUN_TIME
from carebeacon.schemas import COUNTERS, LOOKUPS, REGISTRY_TABLES
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_table, create_shallow_clone
from carebeacon.sources.versions import open_version
from carebeacon.vocabulary import VIOLENCE


def migrate_legacy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the daily counters to the schema where the method is a non-null key column."""
    paths = open_version(spark, data_dir).paths(COUNTERS)
    return upgrade_counters(
        spark, paths, create_scratch_folder(spark, "counters")
    ).read(COUNTERS)


def report_positivity_summary(
    spark: SparkSession,
    data_dir: str,
    event_type: str = VIOLENCE,
    since: date = REPORTING_START,
) -> DataFrame:
    """Report total calls, positive answers and the positivity rate."""
    return usage_reports.positivity_summary(
        _read_report_counters(spark, data_dir, event_type, since)
    )


def report_method_distribution(
    spark: SparkSession,
    data_dir: str,
    event_type: str = VIOLENCE,
    since: date = REPORTING_START,
) -> DataFrame:
    """Report the distribution of calls and positive answers by detection method."""
    return usage_reports.method_distribution(
        _read_report_counters(spark, data_dir, event_type, since)
    )


def report_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    event_type: str = VIOLENCE,
    since: date = REPORTING_START,
) -> DataFrame:
    """Report calls, positive answers and the positivity rate by month."""
    return usage_reports.monthly_trend(
        _read_report_counters(spark, data_dir, event_type, since)
    )


def rolling_positivity(
    spark: SparkSession,
    data_dir: str,
    event_type: str = VIOLENCE,
    since: date = REPORTING_START,
) -> DataFrame:
    """Return a gap-filled daily series with rolling 7-day positivity, to spot outages and drift."""
    return usage_reports.rolling_positivity(
        _read_report_counters(spark, data_dir, event_type, since)
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the extract, load and lookups, then report calls by month and method."""
    lookups = read_table(spark, data_dir, LOOKUPS)
    registry_dir = create_shallow_clone(spark, data_dir, REGISTRY_TABLES)
    output_dir = create_scratch_folder(spark, "refresh")
    return refresh(lookups, data_dir, registry_dir, output_dir, RUN_TIME, probes=PROBES)


def _read_report_counters(
    spark: SparkSession, data_dir: str, event_type: str, since: date
) -> DataFrame:
    return usage_reports.filter_report_scope(
        read_table(spark, data_dir, COUNTERS), event_type, since
    )
