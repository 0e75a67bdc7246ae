"""Tests for request authorization, body parsing and serving. All keys, secrets and bodies are synthetic."""

import json
import random
import re
from dataclasses import replace
from pathlib import Path

import pytest
from carebeacon.jobs.requests import serve_requests
from carebeacon.operators import access
from carebeacon.operators.request_bodies import parse_bodies
from carebeacon.plans.demo import POLICY
from carebeacon.schemas import REQUESTS
from tests.awkward import MALFORMED_BODIES
from tests.rows import body, event, identifier, request, signature, table, values

ACCESS_CASES = [
    ({}, 200, access.ACCEPTED),
    ({"url_query": "foo=bar"}, 200, access.ACCEPTED),
    ({"skew": -300, "origin": ""}, 200, access.ACCEPTED),
    ({"http_method": "OPTIONS", "api_key": None}, 200, access.EXEMPT),
    ({"url_path": "/health/db", "api_key": None}, 200, access.EXEMPT),
    ({"url_path": "/healthz", "api_key": None}, 401, access.BAD_KEY),
    ({"origin": "https://outro.example", "api_key": None}, 403, access.BAD_ORIGIN),
    ({"x_timestamp": None}, 401, access.BAD_TIMESTAMP),
    ({"skew": 301}, 401, access.STALE_REQUEST),
    ({"x_signature": ""}, 401, access.MISSING_SIGNATURE),
    ({"x_signature": request(0)["x_signature"].upper()}, 401, access.BAD_SIGNATURE),
]


def details(spark, policy, *rows: dict) -> list[str]:
    auth_df = access.authorize_requests(table(spark, REQUESTS, rows), policy)
    return [detail for _, detail in values(auth_df, "request_id", "detail")]


def test_first_matching_access_rule_takes_precedence(spark):
    rows = [
        request(request_id, **case[0]) for request_id, case in enumerate(ACCESS_CASES)
    ]
    auth_df = access.authorize_requests(table(spark, REQUESTS, rows), POLICY)
    expected = [(request_id, *case[1:]) for request_id, case in enumerate(ACCESS_CASES)]
    assert values(auth_df, "request_id", "status", "detail") == expected


def test_origin_and_signature_checks_can_be_disabled(spark):
    bad_origin = request(1, origin="https://outro.example")
    unsigned = request(2, x_timestamp=None)
    assert details(spark, replace(POLICY, check_origin=False), bad_origin) == [
        access.ACCEPTED
    ]
    assert details(spark, replace(POLICY, origins=()), bad_origin) == [access.ACCEPTED]
    assert details(spark, replace(POLICY, check_signature=False), unsigned) == [
        access.ACCEPTED
    ]


def test_rejects_requests_when_policy_has_no_secret_or_api_keys(spark):
    assert details(spark, replace(POLICY, secret=""), request(1)) == [
        access.MISSING_SIGNATURE
    ]
    assert details(spark, replace(POLICY, api_keys=()), request(1)) == [access.BAD_KEY]


@pytest.mark.parametrize("secret", ["", "segredo-é", "k" * 64, "k" * 65])
def test_signatures_match_python_hmac(spark, secret):
    rows = [
        request(1, "ação", http_method="post", url_query="a=b"),
        request(2, request_body=None),
    ]
    signed_df = access.sign_requests(table(spark, REQUESTS, rows), secret)
    expected = [signature(row, int(row["x_timestamp"]), secret) for row in rows]
    assert values(signed_df, "signature") == sorted(expected)


def test_credentials_do_not_leak_into_query_plans(spark, awkward_dir, capsys):
    requests_df = spark.read.parquet(f"{awkward_dir}/{REQUESTS}.parquet")
    auth_df = access.authorize_requests(requests_df, POLICY)
    auth_df.collect()
    auth_df.explain(extended=True)
    output = f"{capsys.readouterr().out} {POLICY}".lower()
    hmac_key_prefixes = [
        key.hex()[:20] for key in access.derive_hmac_keys(POLICY.secret)
    ]
    assert not [
        text
        for text in (POLICY.secret, *POLICY.api_keys, *hmac_key_prefixes)
        if text in output
    ]


def parse_in_python(text: str | None) -> tuple:
    try:
        document = json.loads(text or "", parse_constant=int)
    except ValueError:
        return "bad_json", None
    entries = document.get("identificadores") if isinstance(document, dict) else None
    if not isinstance(entries, list):
        return "bad_shape", None
    pairs = []
    for entry in entries:
        match entry:
            case {"tipo": "cpf" | "cns" as id_type, "valor": str(value)}:
                pairs.append({"tipo": id_type, "valor": re.sub("[^0-9]", "", value)})
            case {"tipo": str(id_type), "valor": str(value)}:
                pairs.append({"tipo": id_type, "valor": value.strip()})
            case _:
                return "bad_shape", None
    return (
        (None, pairs)
        if 1 <= len(pairs) <= 10
        else ("too_many" if pairs else "empty", None)
    )


def test_parsing_matches_python_json_on_fuzzed_bodies(spark):
    rng = random.Random(3)
    seed_bodies = [
        body("1.2", "3"),
        json.dumps(body("1")),
        json.dumps({"identificadores": json.dumps([{"tipo": "cpf", "valor": "1"}])}),
        json.dumps(
            {"identificadores": [json.dumps({"_tipo": "_cpf", "_valor": "_1"})]}
        ),
        json.dumps(
            {"n": [1e5, {}], "identificadores": [{"valor": ' "é\\\t', "tipo": ""}]}
        ),
        '{"identificadores": [[]], "identificadores": [{"tipo": [], "tipo": "a", "valor": "b"}]}',
        '{"identificadores": [{"tipo": "a", "valor": "b"}, [{"tipo": "a", "valor": 1e999}]]}',
    ]
    fuzz_tokens = [
        *'{}[]",:\\ \t\n\f_1-e/',
        "",
        "",
        "null",
        "true",
        '"end"',
        '"tipo":"x",',
        "1,",
    ]
    bodies = [
        *MALFORMED_BODIES,
        *seed_bodies,
        body("1" * 200_000),
        '"' + '\\"' * 100_000,
    ]
    for _ in range(20_000):
        text = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randrange(2) :]
            )
        bodies.append(text)
    rows = [
        {"request_id": request_id, "request_body": text}
        for request_id, text in enumerate(bodies)
    ]
    parsed_df = parse_bodies(table(spark, REQUESTS, rows).repartition(4))
    for request_id, *actual in values(
        parsed_df, "request_id", "error", "identificadores"
    ):
        assert tuple(actual) == parse_in_python(bodies[request_id]), bodies[request_id]
