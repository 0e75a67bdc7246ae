"""Test registry and traffic queries against hand-computed results. All data is synthetic."""

from datetime import date, timedelta

import pytest

from carebeacon import schemas
from carebeacon.plans.catalog import discover_queries
from carebeacon.plans.demo import POLICY
from carebeacon.vocabulary import (
    CLASSIFIER_METHOD,
    NO_METHOD,
    NOTIFICATION_METHOD,
    VIOLENCE,
)
from tests.rows import (
    NOW,
    parse_utc,
    event,
    identifier,
    lookup,
    request,
    result,
    values,
    write_tables,
)

QUERIES = discover_queries()
KEY, OTHER_KEY = POLICY.api_keys[:2]
REGISTERED_IDENTIFIERS = [identifier(1, "11"), identifier(2, "22"), identifier(3, "")]

day = date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given tables. Identifiers default to REGISTERED_IDENTIFIERS."""

    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, {schemas.IDENTIFIERS: REGISTERED_IDENTIFIERS} | tables
        )
        return values(QUERIES[name](spark, data_dir))

    return run_query


def test_blocked_event_corrections(run):
    results = [
        result(1, "11", "1", file_seq=0, gera_alerta=False),
        result(1, "11", "1", file_seq=1),
        result(2, "22", "2", file_seq=0, data_identificacao="2026-03-03"),
        result(2, "22", "2", file_seq=1, gera_alerta=False),
        result(3, "33", file_seq=1, gera_alerta=False),
    ]
    existing_events = [
        event(1, record="1"),
        event(1, day="2020-01-01", record="1"),
        event(3),
    ]
    [row] = run(
        "blocked_event_corrections", resultado=results, individuo_evento=existing_events
    )
    assert (row[0], *row[5:]) == (
        2,
        day("2026-03-03"),
        True,
        1,
        day("2026-01-01"),
        False,
    )


def test_flag_flip_impact(run):
    flagged = [event(2), event(3), event(4, NOTIFICATION_METHOD)]
    unflagged = [
        event(1),
        event(2, NOTIFICATION_METHOD, "2020-01-01"),
        event(3, record="1"),
        event(4),
    ]
    events = flagged + [
        row | {"gera_alerta": False} for row in [*unflagged, event(5, NO_METHOD)]
    ]
    event_date = day("2026-01-01")
    assert run("flag_flip_impact", individuo_evento=events) == [
        (1, VIOLENCE, "new_alert", None, None, CLASSIFIER_METHOD, event_date),
        (
            2,
            VIOLENCE,
            "other_method",
            CLASSIFIER_METHOD,
            event_date,
            NOTIFICATION_METHOD,
            day("2020-01-01"),
        ),
        (
            3,
            VIOLENCE,
            "other_event",
            CLASSIFIER_METHOD,
            event_date,
            CLASSIFIER_METHOD,
            event_date,
        ),
    ]


def test_first_alert_delay(run):
    events = [
        event(1, day="2026-01-02", created_at=parse_utc("2026-02-01 23:59")),
        event(2, day="2026-01-02", created_at=parse_utc("2026-02-02")),
        event(2, NOTIFICATION_METHOD, created_at=parse_utc("2026-03-01")),
        event(3, gera_alerta=False),
    ]
    rows = run("first_alert_delay", individuo_evento=events)
    assert rows == [("2026-02", CLASSIFIER_METHOD, 2, 30.5, 31, 50.0)]


def test_as_of_lookup_includes_rows_loaded_at_or_before_request_time(run):
    timestamps = [NOW + timedelta(microseconds=offset) for offset in range(4)]
    rows = run(
        "lookup_as_of_request",
        consulta=[
            lookup(request_id, "11", when=ts)
            for request_id, ts in enumerate(timestamps)
        ],
        individuo_identificador=[identifier(1, "11", created_at=timestamps[1])],
        individuo_evento=[
            event(1, day="2030-01-01", created_at=timestamps[2]),
            event(1, NOTIFICATION_METHOD, created_at=timestamps[3]),
        ],
    )
    assert [(row[3] or row[1], row[-1]) for row in rows] == [
        ("unknown", True),
        ("no_event", True),
        (CLASSIFIER_METHOD, True),
        (NOTIFICATION_METHOD, False),
    ]


def test_load_impact_on_lookups(run):
    lookups = [
        lookup(1, "11"),
        lookup(2, "22"),
        lookup(3, "44"),
        lookup(4, "11", "44"),
        lookup(5),
    ]
    newer_result = result(1, "11", file_seq=0, data_identificacao="2026-02-02")
    results = [newer_result, result(4, "44", file_seq=0)]
    tables = {"consulta": lookups, "resultado": results, "individuo_evento": [event(1)]}
    assert run("load_impact_on_lookups", **tables) == [
        ("invalid", "invalid", 1, 0),
        (CLASSIFIER_METHOD, "conflict", 1, 0),
        (CLASSIFIER_METHOD, CLASSIFIER_METHOD, 1, 1),
        ("no_event", "no_event", 1, 0),
        ("unknown", CLASSIFIER_METHOD, 1, 0),
    ]


def test_identifier_hit_rates(run):
    cpf_and_cns = [{"tipo": "cpf", "valor": "12"}, {"tipo": "cns", "valor": "000"}]
    lookups = [
        lookup(1, "12", "1.2", "x", "99"),
        lookup(2, identificadores=cpf_and_cns),
        lookup(3),
    ]
    identifiers = [identifier(1, "12"), identifier(1, "000", "cns"), identifier(3, "")]
    assert run(
        "identifier_hit_rates", consulta=lookups, individuo_identificador=identifiers
    ) == [
        ("2026-09", "cns", 1, 0, 1, 1, 0),
        ("2026-09", "cpf", 4, 1, 2, 0, 1),
    ]


def test_alert_reach(run):
    lookups = [lookup(1, "11"), lookup(2, "11"), lookup(3, "11", "22"), lookup(4, "x")]
    rows = run(
        "alert_reach", consulta=lookups, individuo_evento=[event(1), event(2), event(3)]
    )
    assert rows == [(CLASSIFIER_METHOD, 2026, 3, 2, 1, 2, 33.33)]


def test_invalid_lookup_reasons(run):
    invalid_lookups = [
        lookup(1, tipo_evento="outro"),
        lookup(2),
        lookup(3, *"1" * 11),
        lookup(4, "1", None),
    ]
    rows = run(
        "invalid_lookup_reasons", consulta=[*invalid_lookups, lookup(5, *"1" * 10)]
    )
    assert [row[-1] for row in rows] == [
        "unknown_event_type",
        "empty",
        "too_many",
        "incomplete",
    ]


def test_rolling_positivity_fills_date_gaps_and_uses_seven_day_window(run):
    daily_metrics = [
        {"endpoint": "e", "tipo_evento": VIOLENCE, "dia": date(2026, 3, day_of_month)}
        | {"total_chamadas": calls, "respostas_positivas": positives}
        for day_of_month, calls, positives in [
            (8, 9, 9),
            (9, 1, 1),
            (9, 2, 0),
            (17, 8, 1),
        ]
    ]
    assert [
        row[2:]
        for row in run("rolling_positivity", metricas_diarias_endpoint=daily_metrics)
    ] == [
        (3, 1, 3, 1, 33.33),
        *[(0, 0, 3, 1, 33.33)] * 6,
        (0, 0, 0, 0, None),
        (8, 1, 8, 1, 12.5),
    ]


def test_roster_lookup_disagreement(run):
    events = [
        event(1),
        event(2, NO_METHOD),
        event(3),
        event(4, tipo_evento="outro"),
        event(5),
    ]
    rows = run(
        "roster_lookup_disagreement",
        pessoas_planilha=[
            {"id_pessoa": raw_id} for raw_id in ("1", "2", "2", " 02", "3", "4", "5")
        ],
        individuo=[{"id": person_id} for person_id in (1, 2, 3, 4)],
        individuo_evento=events,
    )
    assert rows == [
        (2, "only_n_a", 2),
        (3, "no_identifier", 1),
        (4, "other_event_type", 1),
    ]


def test_replayed_requests(run):
    def make_replay(request_id: int, delay_us: int, **overrides) -> dict:
        received_at = NOW + timedelta(microseconds=delay_us)
        return (
            request(5, "11")
            | {"request_id": request_id, "received_at": received_at}
            | overrides
        )

    requests = [
        make_replay(5, 0),
        make_replay(5, 0),
        make_replay(6, 0),
        make_replay(1, 1999, api_key=OTHER_KEY),
    ]
    requests += [make_replay(7, 301_000_000), request(8, "22")]
    assert run("replayed_requests", requisicao=requests) == [
        (1, 5, 1, True),
        (6, 5, 0, False),
    ]


def test_client_clock_drift(run):
    requests = [request(skew, skew=skew) for skew in (150, 150, 151, 300, -301)]
    requests.append(request(9, skew=9999, x_signature="forged"))
    rows = run("client_clock_drift", requisicao=requests)
    assert rows == [(KEY, NOW.date(), 4, 75.0, 301.0, 3, 1)]


@pytest.mark.parametrize(
    ("summary", "counted", "details", "condition"),
    [
        ("method_overlap", "people", "cohort_people", "true"),
    ],
)
def test_summary_totals_match_detail_row_counts(
    spark, sample_dir, summary, counted, details, condition
):
    total = sum(values(QUERIES[summary](spark, sample_dir), counted))
    assert total == QUERIES[details](spark, sample_dir).filter(condition).count() > 0
