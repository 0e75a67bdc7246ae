"""Survival analysis of the time from a person's first lookup to an official notification."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    product,
)

from carebeacon.functions.dates import to_local_date
from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules, cohort_people
from carebeacon.operators.detection import aggregate_detection_days
from carebeacon.sources.tables import Linkage


def compute_follow_up_times(
    answers: DataFrame,
    linkage: Linkage,
    last_day: date,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first `answer` and follow-up time of each cohort member looked up by `last_day`.

    `days` runs from the first lookup to the next notification if `is_notified`. Otherwise the
    observation is right-censored at `last_day`.
    """
    first_lookup_sql = "min(struct(request_ts, request_id, coalesce(metodo_identificacao, outcome) AS answer))"
    first_lookups = (
        answers.filter(
            isnotnull("individuo_id") & (to_local_date("request_ts") <= last_day)
        )
        .groupBy(expr("individuo_id AS id_pessoa"))
        .agg(expr(f"{first_lookup_sql} AS first"))
        .select(
            "id_pessoa",
            "first.answer",
            to_local_date("first.request_ts").alias("start"),
        )
        .join(cohort_people(linkage, rules), "id_pessoa")
    )
    is_notified_by_last_day = col("notified") & (col("day") <= last_day)
    notifications = aggregate_detection_days(linkage, rules).filter(
        is_notified_by_last_day
    )
    return (
        first_lookups.join(notifications, "id_pessoa", "left")
        .groupBy("id_pessoa", "answer", "start")
        .agg(expr("min(day) FILTER (WHERE day >= start) AS notified_on"))
        .select(
            "id_pessoa",
            "answer",
            datediff(coalesce("notified_on", lit(last_day)), "start").alias("days"),
            isnotnull("notified_on").alias("is_notified"),
        )
    )


def notified_share(follow_up_times: DataFrame) -> DataFrame:
    """Estimate the cumulative share of people notified per answer, using Kaplan-Meier.

    Each curve has one row per follow-up day with a notification or a censored observation.
    """
    cumulative_window = Window.partitionBy("answer").orderBy("days")
    at_risk_window = Window.partitionBy("answer").orderBy(desc("days"))
    return (
        follow_up_times.groupBy("answer", "days")
        .agg(
            expr("count_if(is_notified) AS notified"),
            expr("count_if(NOT is_notified) AS censored"),
        )
        .withColumn("at_risk", F.sum(expr("notified + censored")).over(at_risk_window))
        .select("answer", "days", "at_risk", "notified", "censored")
        .withColumn(
            "notified_share",
            1 - product(expr("1 - notified / at_risk")).over(cumulative_window),
        )
    )
