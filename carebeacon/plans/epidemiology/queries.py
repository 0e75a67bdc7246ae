"""Named queries that describe and model the detections in the cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carebeacon.models.facility_forecast import FORECASTS, forecast_detections
from carebeacon.models.method_accuracy import estimate_method_accuracy
from carebeacon.models.notification_risk import RISK_SCORES, train_risk_model
from carebeacon.operators import epidemiology
from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules
from carebeacon.operators.detection import aggregate_person_findings
from carebeacon.operators.lookup_history import answer_as_of_request
from carebeacon.operators.rollout import rollout_plan, find_uncovered_people
from carebeacon.operators.sketches import estimate_source_overlap
from carebeacon.operators.survival import compute_follow_up_times, notified_share
from carebeacon.plans import demo
from carebeacon.schemas import EVENTS, IDENTIFIERS, LOOKUPS
from carebeacon.sources.scratch import create_scratch_folder
from carebeacon.sources.tables import read_linkage, read_tables


def method_overlap(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Group cohort members by the methods that detected them, to show model-only detections."""
    return epidemiology.method_overlap(read_linkage(spark, data_dir), rules)


def notification_lead_time(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lead time of model detections over each official notification."""
    return epidemiology.compute_notification_lead_time(
        read_linkage(spark, data_dir), rules
    )


def notification_after_alert(
    spark: SparkSession,
    data_dir: str,
    rules: CohortRules = DEFAULT_RULES,
    last_day: date = demo.LAST_STUDY_DAY,
) -> DataFrame:
    """Compute Kaplan-Meier curves of time from first lookup to notification, by lookup answer."""
    answers = answer_as_of_request(
        *read_tables(spark, data_dir, LOOKUPS, IDENTIFIERS, EVENTS)
    )
    return notified_share(
        compute_follow_up_times(answers, read_linkage(spark, data_dir), last_day, rules)
    )


def event_episodes(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Group each person's detections into episodes, to separate recurrence from one incident."""
    return epidemiology.build_event_episodes(read_linkage(spark, data_dir), rules)


def facility_monthly_detection(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Rank facilities within each month by the number of people detected but never notified."""
    return epidemiology.aggregate_detection_by_facility_month(
        read_linkage(spark, data_dir), rules
    )


def detection_by_demographics(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count people seen, detected and notified by year, age band and race, with all subtotals."""
    return epidemiology.aggregate_detection_by_demographics(
        read_linkage(spark, data_dir), rules
    )


def violence_type_pairs(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how often pairs of violence types co-occur in the same person."""
    return epidemiology.compute_violence_type_lift(read_linkage(spark, data_dir), rules)


def estimate_undetected_cases(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the affected people missed by both notifications and models in each quarter."""
    return epidemiology.undetected_cases(read_linkage(spark, data_dir), rules)


def facility_rollout_plan(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Greedily select the next ten facilities to enrol, maximizing new alert coverage."""
    return rollout_plan(find_uncovered_people(read_linkage(spark, data_dir), rules))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people each pair of source systems shares, as a linkage sanity check."""
    linkage = read_linkage(spark, data_dir)
    return estimate_source_overlap(linkage.records, linkage.source_rows)


def notification_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = demo.RISK_CUTOFF,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a model and predict each person's probability of a notification after `cutoff`."""
    linkage = read_linkage(spark, data_dir)
    return train_risk_model(
        linkage, cutoff, create_scratch_folder(spark, "risk"), rules
    ).read(RISK_SCORES)


def forecast_facility_detections(
    spark: SparkSession,
    data_dir: str,
    first_week: date = demo.FIRST_FORECAST_WEEK,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return an eight-week forecast of records with detections per facility, alongside actuals."""
    linkage = read_linkage(spark, data_dir)
    output_version = forecast_detections(
        linkage, first_week, create_scratch_folder(spark, "forecast"), rules
    )
    return output_version.read(FORECASTS).drop("expected")


def method_accuracy_model(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each method's sensitivity and false positive rate from agreement among the three."""
    return estimate_method_accuracy(
        aggregate_person_findings(read_linkage(spark, data_dir), rules)
    )
