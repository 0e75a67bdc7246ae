"""Build the extract: each person's latest event per method, with one row per identifier."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from carebeacon.operators.alerts import filter_alertable_events
from carebeacon.operators.cohort import DEFAULT_RULES, CohortRules
from carebeacon.operators.detection import (
    ANY_FINDING,
    aggregate_person_findings,
    provenance_source,
    summarize_records,
)
from carebeacon.operators.joins import (
    join_many_to_one,
    materialize_unless_small,
    prefilter_by_keys,
)
from carebeacon.operators.linked_identifiers import (
    HAS_SUPPRESSED_CARD,
    hidden_systems,
    get_people_with_identifiers,
    get_selected_identifiers,
)
from carebeacon.schemas import TABLE_SCHEMAS, EXTRACT, IDENTIFIER_KEY
from carebeacon.sources.scratch import materialize
from carebeacon.sources.sizes import fits_broadcast
from carebeacon.sources.tables import Linkage, create_local_dataframe
from carebeacon.vocabulary import CPF, LINKED_SYSTEMS, VIOLENCE

EXTRACT_KEY = ("id_pessoa", "metodo_identificacao", *IDENTIFIER_KEY)

FUNNEL_RULES = (
    "all",
    "known_person",
    "since",
    "adult",
    "female",
    "with_event",
    "with_identifier",
    "visitor",
)


@dataclass(frozen=True)
class Probe:
    """A synthetic person with a known alert, used by clinics to test their integration."""

    id_pessoa: int
    metodo_identificacao: str
    valor_identificador: str
    tipo_identificador: str = CPF
    banco_origem_identificacao: str | None = None
    id_registro_identificacao: int | None = None


def build_extract(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES, keep_unflagged: bool = False
) -> DataFrame:
    """Build the extract rows for visitors of participating facilities, all flagged to raise alerts.

    With `keep_unflagged`, other cohort people with a detection are included unflagged, so that the
    registry can distinguish "evaluated, no alert" from "never seen".
    """
    summaries = _materialize_shared_summaries(linkage)
    people = aggregate_person_findings(linkage, rules, summaries).filter(
        "detected" if keep_unflagged else "detected AND visitor"
    )
    events = materialize_unless_small(
        people.select("id_pessoa", "visitor", "latest_events")
    )
    filtered_linkage = linkage._replace(
        records=prefilter_by_keys(linkage.records, events.select("id_pessoa"))
    )
    return (
        join_many_to_one(
            get_selected_identifiers(filtered_linkage, rules, summaries),
            events,
            "id_pessoa",
        )
        .selectExpr("id_pessoa", *IDENTIFIER_KEY, "visitor", "inline(latest_events)")
        .select(
            "id_pessoa",
            lit(VIOLENCE).alias("tipo_evento"),
            "metodo_identificacao",
            "data_identificacao",
            *IDENTIFIER_KEY,
            provenance_source(),
            "id_registro_identificacao",
            expr("visitor AS gera_alerta"),
        )
    )


def append_probes(
    extract: DataFrame, probes: Sequence[Probe], run_date: date
) -> DataFrame:
    """Append one flagged row per probe, dated `run_date`. Probes bypass all cohort rules."""
    if not probes:
        return extract
    common_fields = {
        "tipo_evento": VIOLENCE,
        "data_identificacao": run_date,
        "gera_alerta": True,
    }
    rows = [asdict(probe) | common_fields for probe in probes]
    return extract.unionByName(
        create_local_dataframe(extract.sparkSession, rows, TABLE_SCHEMAS[EXTRACT])
    )


def find_changed_rows(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the `added` and `replaced` rows of `current`, with their previous date and record ID."""
    previous_values = previous.selectExpr(
        *EXTRACT_KEY,
        "data_identificacao AS old_date",
        "id_registro_identificacao AS old_record_id",
        "gera_alerta AS old_flag",
    )
    return (
        current.join(previous_values, list(EXTRACT_KEY), "left")
        .filter(
            "data_identificacao IS DISTINCT FROM old_date"
            " OR id_registro_identificacao IS DISTINCT FROM old_record_id"
            " OR gera_alerta IS DISTINCT FROM old_flag"
        )
        .drop("old_flag")
        .withColumn("change", expr("if(old_date IS NULL, 'added', 'replaced')"))
    )


def compute_extract_funnel(
    linkage: Linkage, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count the records and people remaining after each step in FUNNEL_RULES."""
    is_recent = f"dt_registro >= TIMESTAMP_NTZ '{rules.since}'"
    record_counts = linkage.records.groupBy("id_pessoa").agg(
        expr("count(*) AS total"),
        expr(f"count_if({is_recent}) AS recent"),
        expr(
            f"count_if({is_recent} AND idade_pessoa_registro >= {rules.min_age:d}) AS adult"
        ),
    )
    known_people = linkage.people.select(
        "id_pessoa", col("sexo").eqNullSafe(rules.sex).alias("studied")
    )
    findings = aggregate_person_findings(linkage, rules).select(
        "id_pessoa", "detected", "visitor"
    )
    identified_people = get_people_with_identifiers(linkage, rules).withColumn(
        "identified", lit(True)
    )
    counts_per_rule = """array(
        total,
        if(studied IS NOT NULL, total, 0),
        if(studied IS NOT NULL, recent, 0),
        if(studied IS NOT NULL, adult, 0),
        if(studied, adult, 0),
        if(detected, adult, 0),
        if(detected AND identified, adult, 0),
        if(detected AND identified AND visitor, adult, 0))"""
    step_exprs = [
        f"""struct({index + 1} AS step, '{rule}' AS rule,
                   coalesce(sum(kept[{index}]), 0) AS records,
                   count_if(id_pessoa IS NOT NULL AND kept[{index}] > 0) AS people)"""
        for index, rule in enumerate(FUNNEL_RULES)
    ]
    return (
        record_counts.join(known_people, "id_pessoa", "left")
        .join(findings, "id_pessoa", "left")
        .join(identified_people, "id_pessoa", "left")
        .withColumn("kept", expr(counts_per_rule))
        .agg(expr(f"array({', '.join(step_exprs)}) AS steps"))
        .selectExpr("inline(steps)")
    )


def compare_with_registry(
    linkage: Linkage, events: DataFrame, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the registry's latest alert date against a fresh extract, per person and method."""
    extract_dates = (
        aggregate_person_findings(linkage, rules)
        .filter("detected AND visitor")
        .join(get_people_with_identifiers(linkage, rules), "id_pessoa", "left_semi")
        .selectExpr("id_pessoa", "inline(latest_events)")
        .selectExpr(
            "id_pessoa", "metodo_identificacao", "data_identificacao AS extract_date"
        )
    )
    registry_dates = (
        filter_alertable_events(events, VIOLENCE)
        .withColumnRenamed("individuo_id", "id_pessoa")
        .groupBy("id_pessoa", "metodo_identificacao")
        .agg(expr("max(data_identificacao) AS registry_date"))
    )
    state = """CASE WHEN registry_date IS NULL THEN 'missing'
                    WHEN extract_date IS NULL THEN 'unsupported'
                    WHEN registry_date < extract_date THEN 'behind'
                    WHEN registry_date > extract_date THEN 'ahead'
                    ELSE 'current' END"""
    joined = extract_dates.join(
        registry_dates, ["id_pessoa", "metodo_identificacao"], "full"
    )
    return joined.withColumn("state", expr(state))


def _materialize_shared_summaries(linkage: Linkage) -> DataFrame | None:
    """Materialize findings and suppressed cards in a single pass.

    Return None if the data is small enough to broadcast, because two scans are then cheaper.
    """
    summaries = summarize_records(linkage, LINKED_SYSTEMS, [hidden_systems()])
    if fits_broadcast(summaries):
        return None
    return materialize(summaries.filter(f"{ANY_FINDING} OR {HAS_SUPPRESSED_CARD}"))
