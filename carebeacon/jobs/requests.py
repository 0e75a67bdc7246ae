"""Jobs that audit and serve captured HTTP requests."""

from pyspark.sql import DataFrame

from carebeacon.jobs.lookups import CONFLICTS, RESPONSES, index_of
from carebeacon.operators.access import AccessPolicy, authorize_requests
from carebeacon.operators.counters import count_responses
from carebeacon.operators.joins import materialize_unless_small
from carebeacon.operators.lookups import ANSWER_COLUMNS, find_conflicting_lookups
from carebeacon.operators.service import answer_requests, route_requests
from carebeacon.schemas import IDENTIFIERS
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.versions import Replace, Version, open_version, publish

VERDICTS = "verdicts"
DAILY_COUNTS = "daily_counts"


def audit_requests(requests: DataFrame, policy: AccessPolicy, output: str) -> Version:
    """Write the authorization result for each request, deduplicating repeated captures."""
    verdicts_df = (
        authorize_requests(requests, policy)
        .select("request_id", "status", "detail")
        .distinct()
    )
    return publish(requests.sparkSession, output, {VERDICTS: verdicts_df})


@scratch_scope()
def serve_requests(
    requests: DataFrame, registry: str, policy: AccessPolicy, output: str
) -> Version:
    """Write the JSON responses, daily lookup counts and lookup conflicts for the requests."""
    spark = requests.sparkSession
    registry_version = open_version(spark, registry)
    routed_df = materialize(route_requests(requests, policy))
    responses_df = materialize(answer_requests(routed_df, index_of(registry_version)))
    conflicting_requests_df = routed_df.join(
        responses_df.filter("outcome = 'conflict'"), "request_id", "left_semi"
    )
    conflicts_df = find_conflicting_lookups(
        materialize_unless_small(conflicting_requests_df.distinct()),
        registry_version.read(IDENTIFIERS),
    )
    changes = {
        RESPONSES: Replace(
            responses_df.select("request_id", "outcome", "status", *ANSWER_COLUMNS),
            "json",
        ),
        DAILY_COUNTS: Replace(
            count_responses(responses_df.filter("turned_away IS NULL"))
        ),
        CONFLICTS: Replace(conflicts_df),
    }
    draft = open_version(spark, output).draft().write(changes)
    return draft.publish(registry_version=registry_version.number)
