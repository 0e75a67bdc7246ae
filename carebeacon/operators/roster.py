"""Audit a roster: a spreadsheet of people whose alert status needs to be checked."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carebeacon.functions.numbers import parse_unsigned_int
from carebeacon.operators.alerts import summarize_person_alerts, get_reachable_people
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.tables import Registry
from carebeacon.vocabulary import NO_METHOD, VIOLENCE

# Audit status labels, in the wording that the report's users expect.
NO_ID = "id_pessoa vazio na planilha (linkage não identificou)"
NOT_REGISTERED = "id_pessoa não encontrado na base"
NO_EVENTS = "encontrado, sem evento registrado"
ALERTED = "NO BANCO DE ALERTA"
NOT_ALERTED = "avaliado, sem alerta"

_REPORT_COLUMNS = ("row_id", "nome", "nome_encontrado", "id_pessoa")


def get_roster_people(roster: DataFrame) -> DataFrame:
    """Return the distinct valid person ids in a roster."""
    person_ids = roster.select(parse_unsigned_int("id_pessoa").alias("individuo_id"))
    return person_ids.dropna().distinct()


def find_invalid_id_rows(roster: DataFrame) -> DataFrame:
    """Return rows whose id is non-empty but not an unsigned integer, such as `123.0` or `#N/D`."""
    return roster.filter(
        (col("id_pessoa") != "") & parse_unsigned_int("id_pessoa").isNull()
    )


def audit_roster(
    roster: DataFrame, individuals: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the alert status of each distinct roster row, sorted by `in_report_order`."""
    registered = individuals.selectExpr("id AS individuo_id", "true AS registered")
    people = registered.join(summarize_person_alerts(events), "individuo_id", "full")
    status_expr = f"""CASE WHEN id_pessoa IS NULL THEN '{NO_ID}'
                      WHEN registered IS NULL THEN '{NOT_REGISTERED}'
                      WHEN n_events IS NULL THEN '{NO_EVENTS}'
                      WHEN esta_no_alerta THEN '{ALERTED}'
                      ELSE '{NOT_ALERTED}' END AS status"""
    return (
        join_many_to_one(_prepare_audit_rows(roster), people, "individuo_id", "left")
        .selectExpr(
            *_REPORT_COLUMNS,
            "esta_no_alerta",
            "metodo_com_alerta",
            "metodo_avaliado_sem_alerta",
            status_expr,
        )
        .transform(in_report_order)
    )


def in_report_order(report: DataFrame) -> DataFrame:
    """Sort audit rows numerically by `row_id`, with missing or non-numeric values last."""
    return report.orderBy(
        parse_unsigned_int("row_id").asc_nulls_last(), *_REPORT_COLUMNS
    )


def find_unreachable_alerts(roster: DataFrame, registry: Registry) -> DataFrame:
    """Return roster people with an alert in the audit that no lookup can return, with a `reason`."""
    roster_counts = (
        _prepare_audit_rows(roster)
        .groupBy("individuo_id")
        .agg(expr("count(*) AS roster_rows"))
    )
    registered = registry.individuals.selectExpr("id AS individuo_id")
    is_violence_event = f"tipo_evento = '{VIOLENCE}'"
    flagged_people = (
        registry.events.filter("gera_alerta")
        .groupBy("individuo_id")
        .agg(
            expr(f"bool_or({is_violence_event}) AS has_type"),
            expr(
                f"bool_or({is_violence_event} AND metodo_identificacao <> '{NO_METHOD}') AS alerts"
            ),
        )
    )
    reason_expr = """CASE WHEN NOT has_type THEN 'other_event_type' WHEN NOT alerts THEN 'only_n_a'
                     WHEN is_reachable IS NULL THEN 'no_identifier' END AS reason"""
    return (
        roster_counts.join(registered, "individuo_id", "left_semi")
        .join(flagged_people, "individuo_id")
        .join(get_reachable_people(registry.identifiers), "individuo_id", "left")
        .selectExpr("individuo_id AS id_pessoa", reason_expr, "roster_rows")
        .filter("reason IS NOT NULL")
    )


def _prepare_audit_rows(roster: DataFrame) -> DataFrame:
    return (
        roster.selectExpr(
            *(f"nullif({name}, '') AS {name}" for name in _REPORT_COLUMNS)
        )
        .distinct()
        .withColumn("individuo_id", parse_unsigned_int("id_pessoa"))
        .filter("id_pessoa IS NULL OR individuo_id IS NOT NULL")
    )
