"""Evaluate the service's access rules against logged HTTP requests.

This is an audit, not access control: each request is evaluated as of its own `received_at`.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from carebeacon.functions.dates import to_local_date
from carebeacon.functions.signing import epoch_seconds, hmac_sha256, derive_hmac_keys
from carebeacon.operators.joins import join_many_to_one, materialize_unless_small
from carebeacon.sources.scratch import materialize
from carebeacon.sources.tables import create_local_dataframe

# Paths that require no authentication, including their subpaths.
PUBLIC_PATHS = ("/health", "/docs", "/openapi.json", "/redoc")

# Authorization results, matching the messages returned to clients.
EXEMPT = "Exempt"
BAD_ORIGIN = "Origin not allowed"
BAD_KEY = "Unauthorized"
BAD_TIMESTAMP = "Missing/invalid X-Timestamp"
STALE_REQUEST = "Stale request"
MISSING_SIGNATURE = "Missing signature/secret"
BAD_SIGNATURE = "Invalid signature"
ACCEPTED = "OK"


@dataclass(frozen=True)
class AccessPolicy:
    """Access control settings for the service. Empty `origins` allows every origin."""

    api_keys: tuple[str, ...] = field(repr=False)
    secret: str = field(default="", repr=False)
    origins: tuple[str, ...] = ()
    tolerance_seconds: int = 300
    check_origin: bool = True
    check_signature: bool = True


def is_exempt() -> Column:
    """Return whether a request skips authentication: a CORS preflight or a public path."""
    is_public_path = " OR ".join(
        f"startswith(url_path || '/', '{path}/')" for path in PUBLIC_PATHS
    )
    return expr(f"http_method = 'OPTIONS' OR {is_public_path}")


def sign_requests(requests: DataFrame, secret: str) -> DataFrame:
    """Add `epoch_seconds`, `body_sha256` and the HMAC `signature` computed with `secret`."""
    return _with_signature(_with_credentials(requests, secret)).drop("_credentials")


def authorize_requests(requests: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Add the HTTP `status` and `detail` from the first access rule that matches each request."""
    detail = when(is_exempt(), EXEMPT)
    if policy.check_origin and policy.origins:
        detail = detail.when(~col("origin").isin("", *policy.origins), BAD_ORIGIN)
    is_valid_key = "api_key <> '' AND array_contains(_credentials.api_keys, api_key)"
    detail = detail.when(expr(f"({is_valid_key}) IS NOT TRUE"), BAD_KEY)
    if policy.check_signature:
        now = "unix_seconds(received_at)"
        tolerance = policy.tolerance_seconds
        within_tolerance = (
            f"epoch_seconds BETWEEN {now} - {tolerance:d} AND {now} + {tolerance:d}"
        )
        detail = (
            detail.when(isnull("epoch_seconds"), BAD_TIMESTAMP)
            .when(~expr(within_tolerance), STALE_REQUEST)
            .when(
                expr(f"coalesce(x_signature, '') = '' OR {not policy.secret}"),
                MISSING_SIGNATURE,
            )
            .when(expr("x_signature <> signature"), BAD_SIGNATURE)
        )
    status = f"""CASE WHEN detail IN ('{EXEMPT}', '{ACCEPTED}') THEN 200
                      WHEN detail = '{BAD_ORIGIN}' THEN 403 ELSE 401 END AS status"""
    return (
        _with_signature(_with_credentials(requests, policy.secret, policy.api_keys))
        .withColumn("detail", detail.otherwise(ACCEPTED))
        .selectExpr(*requests.columns, status, "detail")
    )


def replayed_requests(audited_requests: DataFrame) -> DataFrame:
    """Return accepted requests that reuse a signature, with the delay since its first use."""
    accepted = materialize(
        audited_requests.filter(f"detail = '{ACCEPTED}' AND x_signature IS NOT NULL")
        .select("x_signature", "received_at", "request_id", "api_key")
        .distinct()
    )
    first_requests = (
        accepted.groupBy("x_signature")
        .agg(
            expr("min(struct(received_at, request_id, api_key)) AS first"),
            expr("count(*) AS uses"),
        )
        .filter("uses > 1")
    )
    return (
        join_many_to_one(
            accepted, materialize_unless_small(first_requests), "x_signature"
        )
        .filter("request_id IS DISTINCT FROM first.request_id")
        .selectExpr(
            "request_id",
            "first.request_id AS first_request_id",
            "(unix_micros(received_at) - unix_micros(first.received_at)) DIV 1000 AS delay_ms",
            "api_key <> first.api_key AS other_key",
        )
    )


def compute_clock_drift(requests: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Compute client clock drift, in seconds ahead of the server, per API key and UTC day.

    Only correctly signed requests are counted, including stale ones, because other timestamps can
    be forged. `near_limit` counts requests over half the tolerance, as an early warning before
    requests are rejected.
    """
    is_valid_key = "array_contains(_credentials.api_keys, api_key)"
    return (
        _with_signature(_with_credentials(requests, policy.secret, policy.api_keys))
        .filter(f"{is_valid_key} AND x_signature = signature")
        .select(
            "request_id",
            "api_key",
            to_local_date("received_at").alias("dia"),
            expr("double(epoch_seconds) - unix_seconds(received_at) AS ahead"),
        )
        .distinct()
        .groupBy("api_key", "dia")
        .agg(
            expr("count(*) AS requests"),
            expr("avg(ahead) AS mean_seconds_ahead"),
            expr("max(abs(ahead)) AS worst_seconds"),
            expr(
                f"count_if(2 * abs(ahead) > {policy.tolerance_seconds:d}) AS near_limit"
            ),
            expr(f"count_if(abs(ahead) > {policy.tolerance_seconds:d}) AS stale"),
        )
    )


def _with_credentials(
    requests: DataFrame, secret: str, api_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Add `_credentials` via a scalar subquery, as literals would leak into plans and event logs."""
    inner_key, outer_key = derive_hmac_keys(secret)
    credentials = create_local_dataframe(
        requests.sparkSession,
        [{"inner_key": inner_key, "outer_key": outer_key, "api_keys": list(api_keys)}],
        "inner_key BINARY, outer_key BINARY, api_keys ARRAY<STRING>",
    )
    return requests.withColumn(
        "_credentials", credentials.selectExpr("struct(*)").scalar()
    )


def _with_signature(requests: DataFrame) -> DataFrame:
    message = expr(
        r"""CAST(epoch_seconds AS STRING) || '\n' || upper(http_method) || '\n' || url_path
            || '\n' || coalesce(url_query, '') || '\n' || body_sha256"""
    )
    hmac_keys = col("_credentials.inner_key"), col("_credentials.outer_key")
    return requests.withColumns(
        {
            "epoch_seconds": epoch_seconds("x_timestamp"),
            "body_sha256": expr(
                "sha2(coalesce(CAST(request_body AS BINARY), X''), 256)"
            ),
        }
    ).withColumn("signature", hmac_sha256(*hmac_keys, message))
