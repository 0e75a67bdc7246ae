"""Process captured HTTP requests end to end: authorization, routing, body parsing and lookup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    regexp_extract,
    when,
)

from carebeacon.functions.dates import to_local_date
from carebeacon.operators.access import EXEMPT, AccessPolicy, authorize_requests
from carebeacon.operators.alerts import AlertIndex
from carebeacon.operators.lookups import resolve_people, with_answers
from carebeacon.operators.request_bodies import parse_bodies
from carebeacon.vocabulary import VIOLENCE

# Lookups are posted to this path, followed by the event type.
LOOKUP_PATH = "/api/v1/relacao/"

# HTTP status code for each error outcome other than an access denial.
_ERROR_STATUS = {"no_route": 404, "wrong_method": 405, "conflict": 409, "invalid": 422}


def route_requests(
    requests: DataFrame, policy: AccessPolicy, event_type: str = VIOLENCE
) -> DataFrame:
    """Convert each request to a validated lookup, or record its rejection reason in `turned_away`.

    Rejected requests have null `identificadores`, so they cannot match a person.
    """
    rejection_reason = (
        when(expr("status <> 200"), "refused")
        .when(expr(f"detail = '{EXEMPT}'"), "exempt")
        .when(expr("tipo_evento = ''"), "no_route")
        .when(expr("http_method <> 'POST'"), "wrong_method")
        .when((col("tipo_evento") != event_type) | isnotnull("error"), "invalid")
    )
    return (
        parse_bodies(authorize_requests(requests, policy))
        .withColumn(
            "tipo_evento", regexp_extract("url_path", rf"^{LOOKUP_PATH}([^/]++)\z", 1)
        )
        .withColumn("turned_away", rejection_reason)
        .selectExpr(
            "request_id",
            "received_at AS request_ts",
            "url_path AS endpoint",
            "tipo_evento",
            "api_key",
            "status",
            "turned_away",
            "if(turned_away IS NULL, identificadores, NULL) AS identificadores",
        )
    )


def answer_requests(routed: DataFrame, index: AlertIndex) -> DataFrame:
    """Return one response per `request_id`, with its final `outcome` and HTTP `status`."""
    status_cases = " ".join(
        f"WHEN '{outcome}' THEN {status}" for outcome, status in _ERROR_STATUS.items()
    )
    resolved = resolve_people(routed.filter("turned_away IS NULL"), index.owners)
    rejected = (
        routed.filter("turned_away IS NOT NULL").drop("identificadores").distinct()
    )
    return (
        with_answers(resolved, index.alerts)
        .unionByName(rejected, allowMissingColumns=True)
        .withColumn("outcome", coalesce("turned_away", "outcome"))
        .withColumn("status", expr(f"CASE outcome {status_cases} ELSE status END"))
    )


def summarize_disclosures(responses: DataFrame) -> DataFrame:
    """Summarize how often and when each person's alert was disclosed to each API key."""
    return (
        responses.filter("relacionado")
        .groupBy("individuo_id", "api_key")
        .agg(
            expr("count(*) AS disclosures"),
            expr("min(request_ts) AS first_at"),
            expr("max(request_ts) AS last_at"),
            count_distinct(to_local_date("request_ts")).alias("active_days"),
        )
    )
