"""Linkage query tests with hand-computed expected results. All personal data is synthetic."""

from datetime import date, datetime

import pytest

from carebeacon import schemas
from carebeacon.plans.epidemiology import queries as epidemiology
from carebeacon.plans.linkage import queries as linkage
from carebeacon.vocabulary import (
    CLASSIFIER_METHOD,
    CLASSIFIER_LABEL,
    NOTIFICATION_METHOD,
    NOTIFICATION_SOURCE,
    PRIMARY_CARE_SOURCE,
    SEMANTIC_METHOD,
    SEMANTIC_LABEL,
)
from tests.rows import parse_utc, event, identifier, lookup, values, write_tables

PARTICIPATING_FACILITY = 22187
CPF, OTHER_CPF = "12345678900", "22345678900"

day = date.fromisoformat


def notified(number: str | None = "1", **columns) -> dict:
    return {"fonte": "sinan_viol", "nu_not": number} | columns


def visit(number: int | None = 1, **columns) -> dict:
    return {"fonte": "esus_aps", "cd_tba_co_seq_atend": number} | columns


def label(
    violence_type: str | None = "moral", method: str = CLASSIFIER_LABEL, number: int = 1
) -> dict:
    return {"id_rotulo": number, "tipo_metodo": method, "tipo_violencia": violence_type}


def record(
    person_id, timestamp: str | None, *child_rows: dict, age=30, facility=1
) -> tuple:
    columns = {
        "id_pessoa": person_id,
        "idade_pessoa_registro": age,
        "codigo_cnes": facility,
    }
    return (
        columns | {"dt_registro": timestamp and datetime.fromisoformat(timestamp)},
        child_rows,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on records with IDs assigned from 0. People 1 to 8 are women; person 9 is not."""

    def run_query(
        query, records: list[tuple], **extra_tables: list[dict]
    ) -> list[tuple]:
        tables = {name: [] for name in schemas.LINKAGE_TABLES} | extra_tables
        for person_id, sex in enumerate("FFFFFFFFf", start=1):
            race = " Parda" if person_id == 1 else ""
            tables[schemas.PEOPLE].append(
                {"id_pessoa": person_id, "sexo": sex, "raca_cor": race}
            )
        for record_id, (columns, child_rows) in enumerate(records):
            tables[schemas.RECORDS].append(columns | {"id_registro_linkage": record_id})
            for row in child_rows:
                name = schemas.SOURCE_ROWS if "fonte" in row else schemas.LABELS
                tables[name].append(row | {"id_registro_linkage": record_id})
        return values(query(spark, write_tables(tmp_path, tables)))

    return run_query


def test_cohort_people(run):
    records = [
        record(1, "2025-01-01", age=18),
        record(1, "2025-03-03 23:59", age=999, facility=PARTICIPATING_FACILITY),
        record(2, "2024-12-31 23:59", facility=PARTICIPATING_FACILITY),
        record(2, "2025-02-02", facility=None),
        *(record(person_id, "2025-02-02") for person_id in (9, 77, None)),
        *(record(3, "2025-02-02", age=age) for age in (17, None)),
    ]
    assert run(linkage.cohort_people, records) == [
        (1, 2, day("2025-01-01"), day("2025-03-03"), True),
        (2, 1, day("2025-02-02"), day("2025-02-02"), False),
    ]


def test_detected_events(run):
    semantic_label = label(method=SEMANTIC_LABEL)
    record_date = "2025-05-05"
    records = [
        record(1, record_date, notified(" 007 "), notified("7"), notified("x")),
        record(1, record_date, visit(5), visit(None), semantic_label, semantic_label),
        record(2, record_date, label(), label("sexual")),
        record(2, record_date, semantic_label),
        record(2, record_date, visit(), label(None), label(method="classificação")),
        record(9, record_date, notified()),
    ]
    assert run(linkage.detected_events, records) == [
        (0, 1, NOTIFICATION_METHOD, day(record_date), NOTIFICATION_SOURCE, 7),
        (0, 1, NOTIFICATION_METHOD, day(record_date), NOTIFICATION_SOURCE, None),
        (1, 1, SEMANTIC_METHOD, day(record_date), PRIMARY_CARE_SOURCE, 5),
        (1, 1, SEMANTIC_METHOD, day(record_date), PRIMARY_CARE_SOURCE, None),
        (2, 2, CLASSIFIER_METHOD, day(record_date), None, None),
    ]


def test_each_funnel_step_filters_out_one_person(run):
    record_date = "2025-05-05"
    records = [
        record(77, record_date),
        record(1, "2024-01-01"),
        record(2, record_date, age=17),
        record(9, record_date),
        record(3, record_date, visit(nu_doc=CPF)),
        record(4, record_date, label()),
        record(5, record_date, notified(nu_cns="1")),
        record(6, record_date, notified(nu_cns="2")),
        record(6, record_date, facility=PARTICIPATING_FACILITY),
    ]
    assert [row[2:] for row in run(linkage.extract_funnel, records)] == [
        (num_people + 1, num_people) for num_people in range(8, 0, -1)
    ]
    extracted_ids = {row[0] for row in run(linkage.extract_alert_results, records)}
    assert {person_id for person_id in extracted_ids if person_id < 100} == {6}
    assert [row[2:] for row in run(linkage.extract_funnel, [])] == [(0, 0)] * 8


def test_extract_registry_diff(run):
    child_rows = (label(), visit(nu_doc=CPF))
    records = [
        record(n, "2025-05-05", *child_rows, facility=PARTICIPATING_FACILITY)
        for n in (1, 2, 3, 4)
    ]
    registry_events = [
        event(1, gera_alerta=False),
        event(3, day="2020-01-01"),
        event(5),
    ]
    registry_events += [
        event(person_id, day=f"2025-05-0{person_id + 2}") for person_id in (2, 3, 4)
    ]
    rows = run(linkage.extract_registry_diff, records, individuo_evento=registry_events)
    assert [row[-1] for row in rows] == [
        "missing",
        "behind",
        "current",
        "ahead",
        "unsupported",
    ]


def test_source_identifier_quality(run):
    cpfs = [None, "n/a", "000", "123", "123.456.789-00", CPF, CPF, OTHER_CPF]
    records = [
        record(1, None, *(visit(nu_doc=cpf) for cpf in cpfs), notified(nu_doc=CPF))
    ]
    assert [row[1:] for row in run(linkage.source_identifier_quality, records)] == [
        ("cns", "missing", 8, 0, 100.0),
        ("cpf", "clean", 3, 2, 37.5),
        ("cpf", "formatted", 1, 1, 12.5),
        ("cpf", "missing", 1, 0, 12.5),
        ("cpf", "no_digits", 1, 0, 12.5),
        ("cpf", "placeholder", 1, 1, 12.5),
        ("cpf", "wrong_length", 1, 1, 12.5),
        ("cns", "missing", 1, 0, 100.0),
    ]


def test_linkage_integrity_audit(run):
    records = [
        record(None, None, age=None),
        record(
            77,
            "2025-01-01",
            notified("x"),
            notified(None),
            notified(" 1 "),
            visit(),
            age=121,
        ),
        record(1, "2025-01-01", label(), label(), label(number=2), age=120),
    ]
    orphan_rows = {
        schemas.SOURCE_ROWS: [visit(), visit(), visit(id_registro_linkage=99)],
        schemas.LABELS: [label()],
    }
    assert dict(run(linkage.linkage_integrity_audit, records, **orphan_rows)) == {
        "no_person": 1,
        "unknown_person": 1,
        "no_date": 1,
        "bad_age": 2,
        "orphan_source_row": 3,
        "repeated_source_row": 2,
        "bad_notification_number": 2,
        "orphan_label": 1,
        "repeated_label": 1,
    }


def test_overlinked_people(run):
    cns_visits = [visit(nu_cns=f"70000000000000{digit}") for digit in range(4)]
    records = [
        record(1, None, visit(nu_doc=OTHER_CPF), visit(nu_doc=OTHER_CPF)),
        record(1, None, notified(nu_doc="123.456.789-00")),
        record(1, None),
        record(2, None, *cns_visits),
        record(
            3,
            None,
            *cns_visits[:3],
            visit(nu_doc=CPF),
            visit(nu_doc="0" * 11, nu_cns="0" * 15),
        ),
    ]
    assert run(linkage.overlinked_people, records) == [
        (1, 3, 2, 0, CPF),
        (2, 1, 0, 4, None),
    ]


def test_misattributed_identifiers(run):
    records = [
        record(person_id, None, visit(nu_doc=CPF)) for person_id in (1, 3, 3, 2, 2)
    ]
    records += [
        record(person_id, None, visit(nu_doc=OTHER_CPF)) for person_id in (4, 5)
    ]
    registry_identifiers = [identifier(1, CPF), identifier(5, OTHER_CPF)]
    rows = run(
        linkage.misattributed_identifiers,
        records,
        individuo_identificador=registry_identifiers,
    )
    assert rows == [("cpf", CPF, 1, 1, 2, 2)]


def test_method_overlap(run):
    records = [
        record(1, "2025-01-01", notified(), facility=PARTICIPATING_FACILITY),
        record(1, "2025-02-01", label()),
        record(2, "2025-01-01", notified(), label()),
        record(3, "2025-01-01"),
    ]
    assert run(epidemiology.method_overlap, records) == [
        (False, False, False, 1, 0, 33.33),
        (True, False, True, 2, 1, 66.67),
    ]


def test_notification_lookback_window_is_365_days(run):
    detection_dates = ["2025-01-01", "2025-01-02", "2025-01-02", "2026-01-02"]
    records = [record(1, record_date, label()) for record_date in detection_dates]
    records += [record(person_id, "2026-01-02", notified()) for person_id in (1, 2)]
    assert run(epidemiology.notification_lead_time, records) == [
        (1, day("2026-01-02"), 2, 1, day("2025-01-01"), day("2025-01-02"), 366),
        (2, day("2026-01-02"), 0, 0, None, None, None),
    ]


def test_new_episode_starts_only_when_gap_exceeds_30_days(run):
    records = [
        record(1, "2025-01-01", label()),
        record(1, "2025-01-31", label(), notified()),
        record(1, "2025-02-15"),
        record(1, "2025-03-03", label()),
    ]
    assert run(epidemiology.event_episodes, records) == [
        (1, 1, day("2025-01-01"), day("2025-01-31"), 2, NOTIFICATION_METHOD, None),
        (1, 2, day("2025-03-03"), day("2025-03-03"), 1, CLASSIFIER_METHOD, 31),
    ]


def test_tied_facilities_share_rank(run):
    records = [
        *(record(1, "2025-01-05", label(), facility=code) for code in (1, 1, 2)),
        *(record(person_id, "2025-01-05", facility=2) for person_id in (2, 3)),
        record(2, "2025-01-05", label(), facility=3),
        record(2, "2026-06-06", notified(), facility=None),
    ]
    assert run(epidemiology.facility_monthly_detection, records) == [
        (1, "2025-01", 1, 1, 1, 100.0, 1),
        (2, "2025-01", 3, 1, 1, 33.33, 1),
        (3, "2025-01", 1, 1, 0, 100.0, 3),
    ]


def test_subtotals_count_distinct_people_across_age_bands(run):
    records = [
        record(1, "2025-01-01", label(), age=29),
        record(1, "2025-12-01", age=30),
        record(2, "2026-01-01", notified(), age=60),
    ]
    counts = {
        row[:3]: row[3:] for row in run(epidemiology.detection_by_demographics, records)
    }
    assert len(counts) == 19
    assert (
        counts["2025", "18-29", "parda"] == counts["2025", "ALL", "parda"] == (1, 1, 0)
    )
    assert counts["ALL", "30-44", "ALL"] == (1, 0, 0)
    assert counts["2026", "60+", "ignorado"] == (1, 1, 1)
    assert counts["ALL", "ALL", "ALL"] == (2, 2, 1)
    assert run(epidemiology.detection_by_demographics, []) == []


def test_violence_type_pairs(run):
    types_by_person = {1: "aab", 2: "a", 3: "c", 4: "c", 9: "ab"}
    records = [
        record(n, "2025-01-01", label(violence_type))
        for n in types_by_person
        for violence_type in types_by_person[n]
    ]
    records.append(record(2, "2025-01-01", label("b", "Revisão manual")))
    assert run(epidemiology.violence_type_pairs, records) == [("a", "b", 2, 1, 1, 2.0)]


def test_estimate_undetected_cases(run):
    records = [record(person_id, "2025-03-31", notified()) for person_id in (1, 2, 2)]
    records += [record(person_id, "2025-01-01", label()) for person_id in (2, 3, 4, 5)]
    records.append(record(1, "2025-04-01", label()))
    assert run(epidemiology.estimate_undetected_cases, records) == [
        (day("2025-01-01"), 2, 4, 1, 6.5, 1.5),
        (day("2025-04-01"), 0, 1, 0, 1.0, 0.0),
    ]


def test_rollout_plan_counts_only_incremental_coverage(run):
    people_by_facility = {
        20: (1, 2, 3),
        10: (1, 2, 5),
        40: (4,),
        30: (3, 4),
        PARTICIPATING_FACILITY: (5,),
    }
    records = [
        record(person_id, "2025-01-01", notified(nu_cns="1"), facility=code)
        for code, person_ids in people_by_facility.items()
        for person_id in person_ids
    ]
    records.append(record(6, "2025-01-01", label(), facility=50))
    assert run(epidemiology.facility_rollout_plan, records) == [
        (1, 20, 3, 3),
        (2, 30, 1, 4),
    ]


def test_notification_after_alert(run):
    notification_dates = {
        1: "2026-09-01",
        2: "2026-09-30",
        3: "2026-08-31",
        4: "2026-10-01",
    }
    records = [
        record(person_id, date_str, notified())
        for person_id, date_str in notification_dates.items()
    ]
    records += [record(person_id, "2026-01-01") for person_id in (5, 6, 9)]
    first_lookup_dates = dict.fromkeys((1, 2, 3, 5, 9), "2026-09-01") | {
        4: "2026-09-20",
        6: "2026-10-01",
    }
    tables = {
        schemas.LOOKUPS: [
            lookup(n, str(n), when=parse_utc(date_str))
            for n, date_str in first_lookup_dates.items()
        ]
        + [lookup(0, "1", when=parse_utc("2026-09-15"))],
        schemas.IDENTIFIERS: [
            identifier(person_id, str(person_id)) for person_id in first_lookup_dates
        ],
        schemas.EVENTS: [event(5), event(1, created_at=parse_utc("2026-09-10"))],
    }
    assert run(epidemiology.notification_after_alert, records, **tables) == [
        (CLASSIFIER_METHOD, 29, 1, 0, 1, 0.0),
        ("no_event", 0, 4, 1, 0, 0.25),
        ("no_event", 10, 3, 0, 1, 0.25),
        ("no_event", 29, 2, 1, 1, 0.625),
    ]
