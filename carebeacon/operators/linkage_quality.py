"""Data quality checks for linkage issues that drop extract rows or alert on the wrong person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, when

from carebeacon.functions.numbers import percent, parse_unsigned_int
from carebeacon.functions.text import digits_only, is_placeholder
from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_people,
)
from carebeacon.operators.detection import RECORD_ID
from carebeacon.operators.joins import join_many_to_one, materialize_unless_small
from carebeacon.operators.linked_identifiers import get_recorded_identifiers
from carebeacon.operators.violations import count_violations
from carebeacon.schemas import IDENTIFIER_KEY
from carebeacon.sources.scratch import materialize
from carebeacon.sources.tables import Linkage
from carebeacon.vocabulary import (
    CNS,
    CNS_LENGTH,
    CPF,
    CPF_LENGTH,
    NOTIFICATION_SYSTEM,
    PRIMARY_CARE_SYSTEM,
)

MAX_PLAUSIBLE_AGE = 120

_HAS_FULL_LENGTH = (
    f"length(digits) = if(tipo_identificador = '{CPF}', {CPF_LENGTH}, {CNS_LENGTH})"
)


def count_integrity_violations(linkage: Linkage) -> DataFrame:
    """Count violations per rule: orphans, duplicates, and invalid dates, ages and numbers.

    Each table is aggregated by foreign key before the join, so a hot key joins as a single row.
    """
    known_people = linkage.people.selectExpr("id_pessoa", "true AS known")
    known_records = linkage.records.selectExpr(RECORD_ID, "true AS known")
    is_plausible_age = f"idade_pessoa_registro BETWEEN 0 AND {MAX_PLAUSIBLE_AGE}"
    is_invalid_number = (col("fonte") == NOTIFICATION_SYSTEM) & parse_unsigned_int(
        "nu_not"
    ).isNull()
    orphan_count_expr = "if(known, 0, n)"
    duplicate_count_expr = f"if({RECORD_ID} IS NULL, 0, n - n_distinct)"

    record_counts = linkage.records.groupBy("id_pessoa").agg(
        expr("count(*) AS n"),
        expr("count_if(dt_registro IS NULL) AS undated"),
        expr(f"count_if(({is_plausible_age}) IS NOT TRUE) AS bad_ages"),
    )
    source_row_counts = linkage.source_rows.groupBy(RECORD_ID).agg(
        expr("count(*) AS n"),
        expr("count(DISTINCT fonte) AS n_distinct"),
        count_if(is_invalid_number).alias("bad_numbers"),
    )
    label_counts = linkage.labels.groupBy(RECORD_ID).agg(
        expr("count(*) AS n"), expr("count(DISTINCT id_rotulo) AS n_distinct")
    )
    record_violations = count_violations(
        record_counts.join(known_people, "id_pessoa", "left"),
        no_person="if(id_pessoa IS NULL, n, 0)",
        unknown_person="if(id_pessoa IS NULL OR known, 0, n)",
        no_date="undated",
        bad_age="bad_ages",
    )
    source_row_violations = count_violations(
        source_row_counts.join(known_records, RECORD_ID, "left"),
        orphan_source_row=orphan_count_expr,
        repeated_source_row=duplicate_count_expr,
        bad_notification_number="bad_numbers",
    )
    label_violations = count_violations(
        label_counts.join(known_records, RECORD_ID, "left"),
        orphan_label=orphan_count_expr,
        repeated_label=duplicate_count_expr,
    )
    return record_violations.union(source_row_violations).union(label_violations)


def profile_identifier_quality(source_rows: DataFrame) -> DataFrame:
    """Count missing, malformed and clean values per source system and identifier type."""
    quality = (
        when(isnull("value"), "missing")
        .when(expr("digits = ''"), "no_digits")
        .when(is_placeholder("digits"), "placeholder")
        .when(~expr(_HAS_FULL_LENGTH), "wrong_length")
        .when(expr("digits <> value"), "formatted")
        .otherwise("clean")
    )
    return (
        _unpivot_identifiers(source_rows, "fonte")
        .filter(f"tipo_identificador = '{CNS}' OR fonte = '{PRIMARY_CARE_SYSTEM}'")
        .groupBy("fonte", "tipo_identificador", quality.alias("quality"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT nullif(digits, '')) AS distinct_values"),
        )
        .withColumn(
            "total", expr("sum(n_rows) OVER (PARTITION BY fonte, tipo_identificador)")
        )
        .withColumn("pct", percent("n_rows", "total"))
        .drop("total")
    )


def find_lost_health_cards(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Find cohort members' cards that a higher-priority system suppresses wherever they appear.

    `unreachable` flags people left with no identifier, who can therefore never trigger an alert.
    """
    identifier_status = materialize(
        get_recorded_identifiers(linkage, rules)
        .groupBy("id_pessoa", *IDENTIFIER_KEY)
        .agg(
            expr("bool_or(takes) AS taken"),
            expr(f"count(DISTINCT if(takes, NULL, {RECORD_ID})) AS records"),
        )
    )
    affected_people = (
        identifier_status.groupBy("id_pessoa")
        .agg(
            expr("NOT bool_or(taken) AS unreachable"),
            expr("bool_and(taken) AS complete"),
        )
        .filter("NOT complete")
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
    )
    lost_cards = join_many_to_one(
        identifier_status.filter("NOT taken"),
        materialize_unless_small(affected_people),
        "id_pessoa",
    )
    return lost_cards.select(
        "id_pessoa", "valor_identificador", "records", "unreachable"
    )


def find_overlinked_people(
    linkage: Linkage, min_cpfs: int = 2, min_cards: int = 4
) -> DataFrame:
    """Find people with too many usable CPFs or cards for one patient, and their most frequent CPF."""
    overlinked_people = (
        _count_usable_identifiers(linkage)
        .withColumn("is_cpf", expr(f"tipo_identificador = '{CPF}'"))
        .groupBy("id_pessoa")
        .agg(
            expr("count_if(is_cpf) AS cpfs"),
            expr("count_if(NOT is_cpf) AS cards"),
            expr("min(if(is_cpf, struct(-holders, digits), NULL)).digits AS main_cpf"),
        )
        .filter(f"cpfs >= {min_cpfs:d} OR cards >= {min_cards:d}")
    )
    record_counts = linkage.records.groupBy("id_pessoa").agg(
        expr("count(*) AS records")
    )
    return record_counts.join(overlinked_people, "id_pessoa")


def find_misattributed_identifiers(
    linkage: Linkage, identifiers: DataFrame
) -> DataFrame:
    """Find registered identifiers that appear on more records of another person than of the owner.

    The first owner is never overwritten, so looking up such an identifier returns the wrong person.
    `likely_owner` is the person with the most records for it, with ties broken by lowest id.
    """
    registered = identifiers.selectExpr(
        "tipo_identificador", "valor_identificador AS digits", "individuo_id"
    ).distinct()
    return (
        join_many_to_one(
            _count_usable_identifiers(linkage),
            registered,
            ["tipo_identificador", "digits"],
        )
        .groupBy(
            "tipo_identificador", expr("digits AS valor_identificador"), "individuo_id"
        )
        .agg(
            expr("sum(if(id_pessoa = individuo_id, holders, 0)) AS owner_records"),
            expr("min(struct(-holders, id_pessoa)).id_pessoa AS likely_owner"),
            expr("max(holders) AS likely_owner_records"),
        )
        .filter("likely_owner_records > owner_records")
    )


def _count_usable_identifiers(linkage: Linkage) -> DataFrame:
    """Count records per person and full-length, non-placeholder identifier."""
    usable_identifiers = (
        _unpivot_identifiers(linkage.source_rows, RECORD_ID)
        .filter(expr(_HAS_FULL_LENGTH) & ~is_placeholder("digits"))
        .drop("value")
    )
    records = linkage.records.filter("id_pessoa IS NOT NULL").select(
        RECORD_ID, "id_pessoa"
    )
    return (
        join_many_to_one(usable_identifiers, records, RECORD_ID)
        .distinct()
        .groupBy("id_pessoa", "tipo_identificador", "digits")
        .agg(expr("count(*) AS holders"))
    )


def _unpivot_identifiers(source_rows: DataFrame, keep_col: str) -> DataFrame:
    return source_rows.select(
        keep_col,
        expr(
            f"stack(2, '{CPF}', nu_doc, '{CNS}', nu_cns) AS (tipo_identificador, value)"
        ),
    ).withColumn("digits", digits_only("value"))
