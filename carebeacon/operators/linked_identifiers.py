"""Extract the CPF and CNS identifiers used to look up cohort members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, expr

from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_records,
    filter_to_cohort,
)
from carebeacon.operators.detection import RECORD_ID
from carebeacon.operators.joins import join_many_to_one
from carebeacon.schemas import IDENTIFIER_KEY
from carebeacon.sources.tables import Linkage
from carebeacon.vocabulary import CNS, CPF, LINKED_SYSTEMS, PRIMARY_CARE_SYSTEM

HAS_SUPPRESSED_CARD = "hidden_systems <> 0"

# Encode each source system as a bit flag; lower bits have higher priority.
_SYSTEM_BIT_CASES = " ".join(
    f"WHEN '{name}' THEN {1 << rank}" for rank, name in enumerate(LINKED_SYSTEMS)
)
_SYSTEM_BIT_EXPR = f"CASE fonte {_SYSTEM_BIT_CASES} END"
_CPF_EXPR = f"if(fonte = '{PRIMARY_CARE_SYSTEM}', trim(nu_doc), NULL)"
_HAS_CARD = "trim(nu_cns) <> ''"


def hidden_systems() -> Column:
    """Aggregate a record's source rows into a bitmask of the systems whose card is suppressed.

    A system suppresses all lower-priority systems if all of its rows for the record have a non-null
    `nu_cns`, even a blank one. Using a single aggregation avoids joining the five systems.
    """
    suppressing_mask = _system_bitmask("true").bitwiseAND(
        bitwise_not(_system_bitmask("nu_cns IS NULL"))
    )
    # Set all bits up to and including the lowest set bit, or every bit if none is set.
    visible_mask = suppressing_mask.bitwiseXOR(suppressing_mask - 1)
    return (
        _system_bitmask(_HAS_CARD)
        .bitwiseAND(bitwise_not(visible_mask))
        .alias("hidden_systems")
    )


def get_recorded_identifiers(
    linkage: Linkage,
    rules: CohortRules = DEFAULT_RULES,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return every non-blank CPF and CNS on eligible records; `takes` flags those to extract.

    Pass `summaries` to reuse precomputed `hidden_systems` values for the records.
    """
    source_rows = _filter_linked_source_rows(linkage)
    if summaries is None:
        summaries = source_rows.groupBy(RECORD_ID).agg(hidden_systems())
    suppression_masks = summaries.filter(HAS_SUPPRESSED_CARD).select(
        RECORD_ID, "hidden_systems"
    )
    records = filter_eligible_records(linkage, rules).join(
        suppression_masks, RECORD_ID, "left"
    )
    identifiers = source_rows.selectExpr(
        RECORD_ID,
        f"{_SYSTEM_BIT_EXPR} AS system",
        f"{_CPF_EXPR} AS cpf",
        "trim(nu_cns) AS cns",
    )
    is_visible = "hidden_systems IS NULL OR (hidden_systems & system) = 0"
    return (
        join_many_to_one(
            identifiers.filter("cpf <> '' OR cns <> ''"), records, RECORD_ID
        )
        .selectExpr(
            RECORD_ID,
            "id_pessoa",
            f"""stack(2, '{CPF}', cpf, true, '{CNS}', cns, {is_visible})
                AS (tipo_identificador, valor_identificador, takes)""",
        )
        .filter("valor_identificador <> ''")
    )


def get_selected_identifiers(
    linkage: Linkage,
    rules: CohortRules = DEFAULT_RULES,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct identifiers selected from eligible records, with no cohort filter."""
    selected = get_recorded_identifiers(linkage, rules, summaries).filter("takes")
    return selected.select("id_pessoa", *IDENTIFIER_KEY).distinct()


def get_people_with_identifiers(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the people in `get_selected_identifiers`, without shuffling the identifier values."""
    has_cpf = expr(f"bool_or({_CPF_EXPR} <> '')")
    has_visible_card = _system_bitmask(_HAS_CARD) != hidden_systems()
    records_with_identifiers = (
        _filter_linked_source_rows(linkage)
        .groupBy(RECORD_ID)
        .agg((has_cpf | has_visible_card).alias("identifies"))
        .filter("identifies")
    )
    records = filter_eligible_records(linkage, rules).join(
        records_with_identifiers, RECORD_ID, "left_semi"
    )
    return records.select("id_pessoa").distinct()


def get_person_identifiers(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per cohort member and identifier. Punctuation is stripped later, at load."""
    return filter_to_cohort(get_selected_identifiers(linkage, rules), linkage, rules)


def _filter_linked_source_rows(linkage: Linkage) -> DataFrame:
    return linkage.source_rows.filter(f"fonte IN {LINKED_SYSTEMS}")


def _system_bitmask(condition: str) -> Column:
    return expr(f"bit_or(if({condition}, {_SYSTEM_BIT_EXPR}, 0))")
