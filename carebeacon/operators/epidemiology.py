"""Epidemiological metrics for the cohort: detection coverage, lead time, recurrence and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    lower,
    trunc,
    unix_date,
)

from carebeacon.functions.dates import format_year_month
from carebeacon.functions.numbers import percent
from carebeacon.functions.text import trim_to_null
from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_people,
    filter_eligible_records,
)
from carebeacon.operators.detection import (
    METHOD_FLAGS,
    RECORD_ID,
    assess_records,
    aggregate_detection_days,
    aggregate_person_findings,
    filter_violence_labels,
)
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.tables import Linkage

SUBTOTAL = "ALL"
UNKNOWN_RACE = "ignorado"


def method_overlap(linkage: Linkage, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Count cohort people by the combination of methods that detected them."""
    overlap_counts = (
        aggregate_person_findings(linkage, rules)
        .groupBy(*METHOD_FLAGS)
        .agg(expr("count(*) AS people"), expr("count_if(visitor) AS visitors"))
    )
    # The unpartitioned window is safe because three flags produce at most eight rows.
    with_total = overlap_counts.withColumn("cohort", expr("sum(people) OVER ()"))
    return with_total.withColumn("pct", percent("people", "cohort")).drop("cohort")


def compute_notification_lead_time(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize prior model detections and their lead time, per person and notification day."""
    person_window = Window.partitionBy("id_pessoa").orderBy("day_number")
    prior_window = person_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_year_window = person_window.rangeBetween(-365, -1)
    return (
        aggregate_detection_days(linkage, rules)
        .withColumns(
            {
                "day_number": unix_date("day"),
                "model_day": expr("if(semantic OR classifier, day, NULL)"),
            }
        )
        .select(
            "id_pessoa",
            "notified",
            expr("day AS notified_on"),
            count("model_day").over(prior_window).alias("model_days_before"),
            count("model_day").over(prior_year_window).alias("model_days_last_year"),
            F.min("model_day").over(prior_window).alias("first_model_day"),
            F.max("model_day").over(prior_window).alias("last_model_day"),
        )
        .filter("notified")
        .drop("notified")
        .withColumn("lead_days", datediff("notified_on", "first_model_day"))
    )


def build_event_episodes(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each person's detections into episodes, splitting on gaps over `max_gap_days`."""
    person_window = Window.partitionBy("id_pessoa").orderBy("day")
    is_episode_start = expr(f"gap IS NULL OR gap > {max_gap_days:d}")
    best_method_cases = " ".join(
        f"WHEN bool_or({flag}) THEN '{method}'" for flag, method in METHOD_FLAGS.items()
    )
    return (
        aggregate_detection_days(linkage, rules)
        .withColumn("gap", datediff("day", lag("day").over(person_window)))
        .withColumn(
            "episode", count_if(is_episode_start).over(person_window).cast("int")
        )
        .groupBy("id_pessoa", "episode")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("sum(records) AS records"),
            expr(f"CASE {best_method_cases} END AS best_method"),
            expr("min_by(gap, day) AS days_since_previous"),
        )
    )


def aggregate_detection_by_facility_month(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count people seen, detected, and detected but never notified anywhere, per facility and month."""
    attendances = (
        assess_records(linkage, rules)
        .groupBy("id_pessoa", "codigo_cnes", trunc("day", "month").alias("month"))
        .agg(
            expr("bool_or(detected) AS with_signs"),
            expr("bool_or(notified) AS notified"),
        )
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
    )
    # Window partitions stay bounded: each person has at most one row per facility and month.
    ever_notified = expr("bool_or(notified) OVER (PARTITION BY id_pessoa)")
    month_rank = expr("rank() OVER (PARTITION BY mes ORDER BY never_notified DESC)")
    return (
        attendances.withColumn("ever_notified", ever_notified)
        .filter("codigo_cnes IS NOT NULL")
        .groupBy("codigo_cnes", format_year_month("month").alias("mes"))
        .agg(
            expr("count(*) AS people"),
            expr("count_if(with_signs) AS detected"),
            expr("count_if(with_signs AND NOT ever_notified) AS never_notified"),
        )
        .withColumns(
            {"detected_pct": percent("detected", "people"), "month_rank": month_rank}
        )
    )


def aggregate_detection_by_demographics(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count people seen, detected and notified by year, age band and race, with all subtotals.

    A person can appear in several years and age bands, so those subtotals are deduplicated per
    person first. Each person has a single race, so race subtotals are additive.
    """
    age_band = """CASE WHEN idade_pessoa_registro >= 60 THEN '60+'
                       WHEN idade_pessoa_registro >= 45 THEN '45-59'
                       WHEN idade_pessoa_registro >= 30 THEN '30-44'
                       WHEN idade_pessoa_registro >= 18 THEN '18-29'
                       ELSE '0-17' END AS age_band"""
    flag_aggs = [
        expr("bool_or(detected) AS detected"),
        expr("bool_or(notified) AS notified"),
    ]
    race = coalesce(lower(trim_to_null("raca_cor")), lit(UNKNOWN_RACE))
    race_by_person = filter_eligible_people(linkage, rules).select(
        "id_pessoa", race.alias("race")
    )
    return (
        assess_records(linkage, rules)
        .groupBy(
            "id_pessoa",
            expr("CAST(year(day) AS STRING) AS record_year"),
            expr(age_band),
        )
        .agg(*flag_aggs)
        .join(race_by_person, "id_pessoa")
        .transform(_explode_with_subtotal, "record_year")
        .transform(_explode_with_subtotal, "age_band")
        .groupBy("id_pessoa", "record_year", "age_band", "race")
        .agg(*flag_aggs)
        .transform(_explode_with_subtotal, "race")
        .groupBy("record_year", "age_band", "race")
        .agg(
            expr("count(*) AS people"),
            expr("count_if(detected) AS detected"),
            expr("count_if(notified) AS notified"),
        )
    )


def compute_violence_type_lift(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lift for each pair of violence types that co-occur in the same person.

    People are first counted by their set of violence types. Pairs are generated from those few
    sets, so the pair count depends on the number of distinct types rather than the data volume.
    """
    labels = filter_violence_labels(linkage).select(RECORD_ID, "tipo_violencia")
    type_set_counts = (
        join_many_to_one(labels, filter_eligible_records(linkage, rules), RECORD_ID)
        .groupBy("id_pessoa")
        .agg(expr("array_sort(collect_set(tipo_violencia)) AS kinds"))
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
        .groupBy("kinds")
        .agg(expr("count(*) AS people"))
    )
    # Include self-pairs so that the diagonal of the co-occurrence matrix holds each type's total.
    pair_counts = (
        type_set_counts.selectExpr("*", "posexplode(kinds) AS (position, kind_a)")
        .selectExpr("*", "explode(slice(kinds, position + 1, size(kinds))) AS kind_b")
        .groupBy("kind_a", "kind_b")
        .agg(
            expr("sum(people) AS people_both"),
            expr("sum(if(kind_b = kinds[0], people, 0)) AS counted_once"),
        )
    )
    return (
        pair_counts.selectExpr(
            "kind_a",
            "kind_b",
            "max(people_both) OVER (PARTITION BY kind_a) AS people_a",
            "max(people_both) OVER (PARTITION BY kind_b) AS people_b",
            "people_both",
            "sum(counted_once) OVER () AS affected",
        )
        .filter("kind_a < kind_b")
        .withColumn(
            "lift", expr("1D * people_both * affected / (1D * people_a * people_b)")
        )
        .drop("affected")
    )


def undetected_cases(linkage: Linkage, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Estimate the people missed by every method per quarter, using Chapman's estimator.

    This capture-recapture estimate assumes that notifications and models are independent. They are
    positively correlated in practice, so treat it as a lower bound.
    """
    return (
        aggregate_detection_days(linkage, rules)
        .groupBy("id_pessoa", trunc("day", "quarter").alias("quarter_start"))
        .agg(
            expr("bool_or(notified) AS by_notification"),
            expr("bool_or(semantic OR classifier) AS by_model"),
        )
        .groupBy("quarter_start")
        .agg(
            expr("count_if(by_notification) AS notified"),
            expr("count_if(by_model) AS modelled"),
            expr("count_if(by_notification AND by_model) AS in_both"),
        )
        .selectExpr(
            "*",
            "(notified + 1D) * (modelled + 1) / (in_both + 1) - 1 AS estimated_total",
            "1D * (notified - in_both) * (modelled - in_both) / (in_both + 1) AS estimated_missed",
        )
    )


def _explode_with_subtotal(rows: DataFrame, dimension: str) -> DataFrame:
    return rows.withColumn(
        dimension, expr(f"explode(array({dimension}, '{SUBTOTAL}'))")
    )
