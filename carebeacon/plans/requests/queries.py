"""Named queries on captured HTTP requests."""

from pyspark.sql import DataFrame, SparkSession
from carebeacon.jobs.requests import VERDICTS, audit_requests, serve_requests
from carebeacon.operators import access, service
from carebeacon.operators.access import AccessPolicy
from carebeacon.operators.request_bodies import parse_bodies
from carebeacon.operators.sketches import estimate_latency_percentiles
from carebeacon.plans.demo import NEXT_SECRET, POLICY
from carebeacon.schemas import REQUESTS
from carebeacon.sources.scratch import materialize, create_scratch_folder
from carebeacon.sources.tables import read_table
from carebeacon.sources.versions import open_version


def audit_signed_requests(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = POLICY
) -> DataFrame:
    """Return each request's verdict from the path, origin, key, timestamp and signature checks."""
    requests = read_table(spark, data_dir, REQUESTS)
    return audit_requests(
        requests, policy, create_scratch_folder(spark, "verdicts")
    ).read(VERDICTS)


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each POST body into normalized identifiers or a validation error."""
    post_requests = read_table(spark, data_dir, REQUESTS).filter("http_method = 'POST'")
    return (
        parse_bodies(post_requests)
        .select("request_id", "error", "identificadores")
        .distinct()
    )


def resign_requests(
    spark: SparkSession, data_dir: str, secret: str = NEXT_SECRET
) -> DataFrame:
    """Re-sign each request with a new secret, for key rotation or replay in another environment."""
    signed_requests = access.sign_requests(
        read_table(spark, data_dir, REQUESTS), secret
    )
    return signed_requests.select(
        "request_id", "epoch_seconds", "body_sha256", "signature"
    ).distinct()


def replayed_requests(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = POLICY
) -> DataFrame:
    """Find accepted replays of signed requests, which the timestamp check alone cannot prevent."""
    requests = read_table(spark, data_dir, REQUESTS)
    return access.replayed_requests(access.authorize_requests(requests, policy))


def client_clock_drift(
    spark: SparkSession, data_dir: str, policy: AccessPolicy = POLICY
) -> DataFrame:
    """Compute each client's daily clock drift, to warn it before requests are rejected as stale."""
    return access.compute_clock_drift(read_table(spark, data_dir, REQUESTS), policy)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and path."""
    return estimate_latency_percentiles(read_table(spark, data_dir, REQUESTS))
