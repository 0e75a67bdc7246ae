"""Tests for the extract and refresh job, using synthetic records small enough to verify by hand."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from carebeacon import schemas
from carebeacon.jobs import refresh as refresh_job
from carebeacon.operators.cohort import CohortRules
from carebeacon.operators.extract import build_extract, find_changed_rows
from carebeacon.operators.linkage_quality import find_lost_health_cards
from carebeacon.sources.tables import read_linkage, read_table
from carebeacon.vocabulary import (
    CLASSIFIER_METHOD,
    CLASSIFIER_LABEL,
    NOTIFICATION_METHOD,
)
from tests.rows import NOW, lookup, table, values, write_registry, write_tables

RULES = CohortRules(facilities=(100,))
SUMMARY_COLUMNS = (
    "id_pessoa",
    "metodo_identificacao",
    "id_registro_identificacao",
    "valor_identificador",
)


def record(
    record_id: int, person_id: int, recorded_at: str, facility: int, age: int = 18
) -> dict:
    return {
        "id_registro_linkage": record_id,
        "id_pessoa": person_id,
        "dt_registro": datetime.fromisoformat(recorded_at),
        "idade_pessoa_registro": age,
        "codigo_cnes": facility,
    }


def make_notification_row(
    record_id: int, notification_number: str, health_card: str
) -> dict:
    columns = {
        "fonte": "sinan_viol",
        "nu_not": notification_number,
        "nu_cns": health_card,
    }
    return {"id_registro_linkage": record_id} | columns


@pytest.fixture
def linkage(spark, tmp_path) -> str:
    """Write linkage tables in which only person 1 is in the cohort.

    Person 2 visited the cohort facility once before the start date and once while underage.
    """
    tables = {
        schemas.PEOPLE: [{"id_pessoa": person_id, "sexo": "F"} for person_id in (1, 2)],
        schemas.RECORDS: [
            record(1, 1, "2025-01-01", 100),
            record(2, 1, "2025-06-01 08:00", 200),
            record(3, 1, "2025-06-01 09:00", 200),
            record(4, 2, "2024-12-31 23:59", 100),
            record(5, 2, "2025-02-01", 100, age=17),
            record(6, 2, "2025-03-01", 200),
        ],
        schemas.SOURCE_ROWS: [
            make_notification_row(2, "010", " 701 "),
            make_notification_row(3, "9", "702"),
            {"id_registro_linkage": 3, "fonte": "esus_aps", "nu_cns": " "},
            make_notification_row(6, "5", "703"),
        ],
        schemas.LABELS: [
            {
                "id_registro_linkage": 1,
                "tipo_metodo": CLASSIFIER_LABEL,
                "tipo_violencia": "moral",
            }
        ],
    }
    return write_tables(tmp_path / "linkage", tables)


def test_extracts_latest_event_per_method_for_cohort_members(spark, linkage):
    extract_df = build_extract(read_linkage(spark, linkage), RULES)
    assert values(extract_df, *SUMMARY_COLUMNS) == [
        (1, CLASSIFIER_METHOD, None, "701"),
        (1, NOTIFICATION_METHOD, 10, "701"),
    ]


def test_keep_unflagged_includes_people_outside_cohort(spark, linkage):
    extract_df = build_extract(read_linkage(spark, linkage), RULES, keep_unflagged=True)
    assert values(extract_df, "id_pessoa", "gera_alerta") == [
        (1, True),
        (1, True),
        (2, False),
    ]


def test_detects_health_card_shadowed_by_blank_in_higher_priority_source(
    spark, linkage
):
    assert values(find_lost_health_cards(read_linkage(spark, linkage), RULES)) == [
        (1, "702", 1, False)
    ]


def test_edge_case_extract_matches_with_and_without_broadcast(
    spark, awkward_dir, request
):
    def collect_extract():
        extract_df = build_extract(
            read_linkage(spark, awkward_dir), keep_unflagged=True
        )
        return Counter(extract_df.collect())

    broadcast_result = collect_extract()
    request.getfixturevalue("without_broadcast")
    assert broadcast_result and collect_extract() == broadcast_result


def test_detects_new_cohort_member_as_changed_row(spark, linkage):
    rule_sets = (RULES, CohortRules(facilities=(100, 200)))
    extract_dfs = (
        build_extract(read_linkage(spark, linkage), rules, True) for rules in rule_sets
    )
    changes = values(
        find_changed_rows(*extract_dfs), "id_pessoa", "gera_alerta", "change"
    )
    assert changes == [(2, True, "replaced")]


def test_retrying_interrupted_refresh_does_not_duplicate_events(
    spark, linkage, tmp_path, monkeypatch
):
    registry_dir = write_registry(tmp_path / "registry")
    identifiers = [{"tipo": "cns", "valor": "701"}]
    lookups_df = table(
        spark, schemas.LOOKUPS, [lookup(1, identificadores=identifiers), lookup(2, "5")]
    )
    refresh_args = (lookups_df, linkage, registry_dir, str(tmp_path / "run"))
    next_day = NOW + timedelta(days=1)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh_job, "respond", interrupt)
        refresh_job.refresh(*refresh_args, NOW, RULES)

    report_df = refresh_job.refresh(*refresh_args, next_day, RULES)
    assert values(report_df) == [
        ("2026-09", "n_a", 1, 0, 50.0),
        ("2026-09", NOTIFICATION_METHOD, 1, 1, 50.0),
    ]
    assert read_table(spark, registry_dir, schemas.EVENTS).count() == 2


def test_same_day_refresh_picks_up_new_rules_and_data(spark, linkage, tmp_path):
    registry_dir = write_registry(tmp_path / "registry")
    output_dir = str(tmp_path / "run")

    def refresh_and_get_health_cards(*facilities: int) -> list[str]:
        lookups_df = table(spark, schemas.LOOKUPS, [])
        rules = CohortRules(facilities=facilities)
        refresh_job.refresh(lookups_df, linkage, registry_dir, output_dir, NOW, rules)
        return values(
            read_table(spark, registry_dir, schemas.IDENTIFIERS), "valor_identificador"
        )

    assert refresh_and_get_health_cards(100) == ["701"]
    assert refresh_and_get_health_cards(200) == ["701", "703"]
    write_tables(
        Path(linkage), {schemas.SOURCE_ROWS: [make_notification_row(6, "5", "704")]}
    )
    assert refresh_and_get_health_cards(200) == ["701", "703", "704"]
