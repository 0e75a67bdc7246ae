"""Detect signs of violence in linked records using three methods.

A record is flagged `notified` if it is an official notification, `semantic` if it is a primary-care
visit whose text matched a pattern, and `classifier` if the classifier labelled it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from carebeacon.functions.numbers import parse_unsigned_int
from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_people,
    filter_eligible_records,
    filter_to_cohort,
)
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.tables import Linkage
from carebeacon.vocabulary import (
    CLASSIFIER_METHOD,
    CLASSIFIER_LABEL,
    NOTIFICATION_METHOD,
    NOTIFICATION_SOURCE,
    NOTIFICATION_SYSTEM,
    PRIMARY_CARE_SOURCE,
    PRIMARY_CARE_SYSTEM,
    SEMANTIC_METHOD,
    SEMANTIC_LABEL,
)

RECORD_ID = "id_registro_linkage"

# Maps each flag column to its detection method, strongest evidence first.
METHOD_FLAGS = {
    "notified": NOTIFICATION_METHOD,
    "semantic": SEMANTIC_METHOD,
    "classifier": CLASSIFIER_METHOD,
}
ANY_FINDING = " OR ".join(METHOD_FLAGS)


def filter_violence_labels(linkage: Linkage) -> DataFrame:
    """Return the semantic and classifier labels that have a violence type."""
    return linkage.labels.filter(
        f"tipo_violencia IS NOT NULL AND tipo_metodo IN ('{SEMANTIC_LABEL}', '{CLASSIFIER_LABEL}')"
    )


def provenance_source() -> Column:
    """Map `metodo_identificacao` to its source system, or to null for the classifier."""
    return expr(f"""CASE metodo_identificacao
              WHEN '{NOTIFICATION_METHOD}' THEN '{NOTIFICATION_SOURCE}'
              WHEN '{SEMANTIC_METHOD}' THEN '{PRIMARY_CARE_SOURCE}'
            END AS banco_origem_identificacao""")


def summarize_records(
    linkage: Linkage,
    extra_systems: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per record with a flag per method, its max source IDs and any `extra_aggs`.

    Source rows and labels are unioned and aggregated rather than joined, which avoids a
    many-to-many row explosion. `extra_aggs` are computed in the same pass. Their input also
    includes the rows from `extra_systems` and the label rows, which have a null `fonte`.
    """
    is_notification = f"""CASE fonte WHEN '{NOTIFICATION_SYSTEM}' THEN true
                                     WHEN '{PRIMARY_CARE_SYSTEM}' THEN false END"""
    source_rows = linkage.source_rows.filter(
        col("fonte").isin(NOTIFICATION_SYSTEM, PRIMARY_CARE_SYSTEM, *extra_systems)
    ).withColumns(
        {
            "is_notification": expr(is_notification),
            "nu_not": parse_unsigned_int("nu_not"),
        }
    )
    label_rows = filter_violence_labels(linkage).selectExpr(
        RECORD_ID, f"tipo_metodo = '{SEMANTIC_LABEL}' AS is_pattern"
    )
    return (
        source_rows.unionByName(label_rows, allowMissingColumns=True)
        .groupBy(RECORD_ID)
        .agg(
            expr("bool_or(is_notification) IS TRUE AS notified"),
            expr(
                "(bool_or(NOT is_notification) AND bool_or(is_pattern)) IS TRUE AS semantic"
            ),
            expr("bool_or(NOT is_pattern) IS TRUE AS classifier"),
            expr("max(if(is_notification, nu_not, NULL)) AS notification_id"),
            expr("max(if(NOT is_notification, cd_tba_co_seq_atend, NULL)) AS visit_id"),
            *extra_aggs,
        )
    )


def get_record_findings(linkage: Linkage) -> DataFrame:
    """Return the `summarize_records` rows that are flagged by at least one method."""
    return summarize_records(linkage).filter(ANY_FINDING)


def assess_records(
    linkage: Linkage,
    rules: CohortRules = DEFAULT_RULES,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Left-join eligible records to their findings, setting `detected` on those that have any.

    Pass `summaries` to reuse a precomputed `summarize_records` result.
    """
    findings = (
        get_record_findings(linkage)
        if summaries is None
        else summaries.filter(ANY_FINDING)
    )
    flag_cols = {flag: expr(f"{flag} IS TRUE") for flag in METHOD_FLAGS}
    return (
        filter_eligible_records(linkage, rules)
        .join(findings, RECORD_ID, "left")
        .withColumns({**flag_cols, "detected": expr("notified IS NOT NULL")})
    )


def aggregate_person_findings(
    linkage: Linkage,
    rules: CohortRules = DEFAULT_RULES,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cohort person with `visitor`, a flag per method and `latest_events`.

    `latest_events` holds at most one event per method: the most recent, with ties broken by the
    highest source ID.
    """
    source_id_exprs = {
        "notified": "notification_id",
        "semantic": "visit_id",
        "classifier": "NULL",
    }
    latest_event_exprs = [
        f"""max(struct(day AS data_identificacao,
                       CAST({source_id_exprs[flag]} AS BIGINT) AS id_registro_identificacao,
                       '{method}' AS metodo_identificacao)) FILTER (WHERE {flag})"""
        for flag, method in METHOD_FLAGS.items()
    ]
    return (
        assess_records(linkage, rules, summaries)
        .groupBy("id_pessoa")
        .agg(
            expr("bool_or(visit) AS visitor"),
            *(
                expr(f"bool_or({flag}) AS {flag}")
                for flag in (*METHOD_FLAGS, "detected")
            ),
            expr(
                f"array_compact(array({', '.join(latest_event_exprs)})) AS latest_events"
            ),
        )
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
    )


def aggregate_detection_days(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate findings per cohort person and day, with a flag per method and a record count.

    Each person has at most one row per day, so windows partitioned by person stay bounded.
    """
    return (
        filter_eligible_records(linkage, rules)
        .join(get_record_findings(linkage), RECORD_ID)
        .groupBy("id_pessoa", "day")
        .agg(
            expr("count(*) AS records"),
            *(expr(f"bool_or({flag}) AS {flag}") for flag in METHOD_FLAGS),
        )
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
    )


def get_detected_events(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cohort's full detection history, with one row per record, method and source ID."""
    labels = filter_violence_labels(linkage)
    semantic_record_ids = (
        labels.filter(f"tipo_metodo = '{SEMANTIC_LABEL}'").select(RECORD_ID).distinct()
    )
    visits = linkage.source_rows.filter(f"fonte = '{PRIMARY_CARE_SYSTEM}'")
    notifications = linkage.source_rows.filter(f"fonte = '{NOTIFICATION_SYSTEM}'")
    matching_visits = join_many_to_one(
        visits.select(RECORD_ID, "cd_tba_co_seq_atend"),
        semantic_record_ids,
        RECORD_ID,
        "left_semi",
    )
    classifier_labels = labels.filter(f"tipo_metodo = '{CLASSIFIER_LABEL}'")
    evidence = (
        _select_evidence(
            notifications, NOTIFICATION_METHOD, parse_unsigned_int("nu_not")
        )
        .union(
            _select_evidence(
                matching_visits, SEMANTIC_METHOD, col("cd_tba_co_seq_atend")
            )
        )
        .union(_select_evidence(classifier_labels, CLASSIFIER_METHOD, lit(None)))
        .distinct()
    )
    records = filter_eligible_records(linkage, rules).select(
        RECORD_ID, "id_pessoa", "day"
    )
    return filter_to_cohort(
        join_many_to_one(evidence, records, RECORD_ID), linkage, rules
    ).select(
        RECORD_ID,
        "id_pessoa",
        "metodo_identificacao",
        expr("day AS data_identificacao"),
        provenance_source(),
        "id_registro_identificacao",
    )


def _select_evidence(df: DataFrame, method: str, source_id: Column) -> DataFrame:
    return df.select(
        RECORD_ID,
        lit(method).alias("metodo_identificacao"),
        source_id.alias("id_registro_identificacao"),
    )
