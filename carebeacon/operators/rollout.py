"""Select the facilities that should join the alert programme next."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, desc, expr

from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_people,
)
from carebeacon.operators.detection import assess_records
from carebeacon.operators.linked_identifiers import get_people_with_identifiers
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.tables import Linkage, create_local_dataframe

_PLAN_SCHEMA = "pick INT, codigo_cnes INT, new_people BIGINT, covered_people BIGINT"


def find_uncovered_people(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return people who would have an alert if one of their `facilities` joined the programme."""
    return (
        assess_records(linkage, rules)
        .groupBy("id_pessoa")
        .agg(
            expr("bool_or(detected) AND NOT bool_or(visit) AS waiting"),
            expr("array_sort(collect_set(codigo_cnes)) AS facilities"),
        )
        .filter("waiting")
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
        .join(get_people_with_identifiers(linkage, rules), "id_pessoa", "left_semi")
        .drop("waiting")
    )


@scratch_scope()
def rollout_plan(waiting: DataFrame, picks: int = 10) -> DataFrame:
    """Select up to `picks` facilities by greedy maximum coverage of the uncovered people.

    People who attend the same facilities are grouped into one weighted row. Each iteration runs one
    aggregation over the remaining rows and collects only the facility that covers the most people.
    """
    uncovered_groups = materialize(
        waiting.groupBy("facilities").agg(expr("count(*) AS people"))
    )
    plan: list[dict[str, int]] = []
    covered_count = 0
    for pick in range(1, picks + 1):
        top_facility = (
            uncovered_groups.selectExpr("explode(facilities) AS codigo_cnes", "people")
            .groupBy("codigo_cnes")
            .agg(expr("sum(people) AS new_people"))
            .orderBy(desc("new_people"), "codigo_cnes")
            .first()
        )
        if top_facility is None:
            break
        covered_count += top_facility.new_people
        plan.append(
            {"pick": pick, **top_facility.asDict(), "covered_people": covered_count}
        )
        uncovered_groups = uncovered_groups.filter(
            ~array_contains("facilities", top_facility.codigo_cnes)
        )
    return create_local_dataframe(waiting.sparkSession, plan, _PLAN_SCHEMA)
