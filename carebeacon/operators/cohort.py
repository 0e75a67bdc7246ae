"""Select the study cohort: the linked records and people in scope for the extract."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from carebeacon.operators.joins import join_many_to_one, materialize_unless_small
from carebeacon.sources.tables import Linkage


@dataclass(frozen=True)
class CohortRules:
    """Cohort inclusion criteria and the facilities that participate in the alert programme.

    A cohort record is dated `since` or later and belongs to a person of `sex` who was at least
    `min_age` at the time. A visitor has a cohort record at one of the `facilities` (CNES codes).
    """

    since: date = date(2025, 1, 1)
    min_age: int = 18
    sex: str = "F"
    facilities: tuple[int, ...] = (22187, 28665, 9384324)


DEFAULT_RULES = CohortRules()


def filter_eligible_records(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the records that meet the date and age criteria, adding `day` and a `visit` flag.

    The caller must apply the person-level filter. Applying it after aggregating per person avoids
    shuffling the largest table by its most skewed column.
    """
    is_recent = f"dt_registro >= TIMESTAMP_NTZ '{rules.since}'"
    is_adult = f"idade_pessoa_registro >= {rules.min_age:d}"
    return linkage.records.filter(
        f"id_pessoa IS NOT NULL AND {is_recent} AND {is_adult}"
    ).withColumns(
        {
            "day": to_date("dt_registro"),
            "visit": col("codigo_cnes").isin(list(rules.facilities)).eqNullSafe(True),
        }
    )


def filter_eligible_people(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the people who meet the cohort's person-level criterion, `rules.sex`."""
    return linkage.people.filter(col("sexo") == rules.sex)


def filter_to_cohort(
    df: DataFrame, linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the rows of eligible people, using a semi join that tolerates skew on `id_pessoa`."""
    people = filter_eligible_people(linkage, rules).select("id_pessoa")
    return join_many_to_one(
        df, materialize_unless_small(people), "id_pessoa", "left_semi"
    )


def cohort_people(linkage: Linkage, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Return each cohort person's record count, first and last day, and `visitor` flag."""
    return (
        filter_eligible_records(linkage, rules)
        .groupBy("id_pessoa")
        .agg(
            expr("count(*) AS records"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("bool_or(visit) AS visitor"),
        )
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
    )
