"""Monitor captured requests for API key guessing, faulty clients and identifier enumeration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from carebeacon.jobs.lookup_index import current_index
from carebeacon.operators.access import (
    BAD_KEY,
    BAD_SIGNATURE,
    STALE_REQUEST,
    AccessPolicy,
    is_exempt,
    authorize_requests,
)
from carebeacon.operators.service import route_requests
from carebeacon.operators.surveillance import client_activity, identifier_scans
from carebeacon.schemas import REQUESTS
from carebeacon.sources.partitions import day_label, labels_of, stored_rows
from carebeacon.sources.scratch import materialize
from carebeacon.sources.versions import DraftVersion, ReplacePartitions, Upsert
from carebeacon.streaming.runtime import index_folder, maintain, watch

AUTH_FAILURES = "auth_failures"
IDENTIFIER_SCANS = "identifier_scans"

_CLIENT_ACTIVITY = "client_activity"
_WINDOW_KEY = ("window_start", "api_key")


def track_auth_failures(
    spark: SparkSession,
    inbox: str,
    policy: AccessPolicy,
    output: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert request counts per API key for each five-minute window with a rejected request.

    `lateness` sets the watermark delay: older requests are dropped and the state stays bounded.
    """
    auth_df = authorize_requests(
        watch(spark, inbox, REQUESTS).filter(~is_exempt()), policy
    )
    statuses_df = auth_df.select(
        "request_id", "received_at", "api_key", "status", "detail"
    )
    window_counts_df = (
        _deduplicate_requests(statuses_df, "received_at", lateness)
        .groupBy(
            window("received_at", "5 minutes"), expr("coalesce(api_key, '') AS api_key")
        )
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(status <> 200) AS refused"),
            expr(f"count_if(detail = '{BAD_KEY}') AS unauthorized"),
            expr(f"count_if(detail = '{STALE_REQUEST}') AS stale"),
            expr(f"count_if(detail = '{BAD_SIGNATURE}') AS bad_signature"),
        )
        .filter("refused > 0")
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def upsert_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.write({AUTH_FAILURES: Upsert(batch_df, _WINDOW_KEY)})

    return maintain(
        window_counts_df, output, AUTH_FAILURES, upsert_batch, every, mode="update"
    )


def track_identifier_scans(
    spark: SparkSession,
    inbox: str,
    registry: str,
    policy: AccessPolicy,
    output: str,
    lateness: str | None = None,
    every: str | None = None,
    index: str | None = None,
) -> StreamingQuery:
    """Maintain a table of windows in which a client looked up many unmatched identifiers.

    Late-arriving lookups that do match can clear a flagged window, so each day partition affected
    by a batch is recomputed from its stored activity. See `track_auth_failures` for `lateness`.
    """
    day_partition = day_label("window_start")

    def process_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        lookups_df = materialize(batch_df).withColumn("asked", col("identificadores"))
        resolved_df = current_index(
            spark, registry, index_folder(output, index)
        ).resolve(lookups_df)
        new_activity_df = materialize(client_activity(resolved_df))
        affected_days = labels_of(new_activity_df, day_partition)
        activity_df = stored_rows(
            draft.base, _CLIENT_ACTIVITY, affected_days, like=new_activity_df
        ).unionByName(new_activity_df)
        changes = {
            _CLIENT_ACTIVITY: ReplacePartitions(activity_df, day_partition),
            IDENTIFIER_SCANS: ReplacePartitions(
                identifier_scans(activity_df), day_partition, affected_days
            ),
        }
        draft.write(changes)

    routed_df = route_requests(
        watch(spark, inbox, REQUESTS).filter(~is_exempt()), policy
    )
    requests_df = routed_df.select(
        "request_id", "request_ts", "api_key", "identificadores"
    )
    return maintain(
        _deduplicate_requests(requests_df, "request_ts", lateness),
        output,
        IDENTIFIER_SCANS,
        process_batch,
        every,
    )


def _deduplicate_requests(
    requests_df: DataFrame, event_time_col: str, lateness: str | None
) -> DataFrame:
    """Drop duplicate requests across micro-batches, since capture is at-least-once."""
    if lateness:
        requests_df = requests_df.withWatermark(event_time_col, lateness)
    return requests_df.dropDuplicates(["request_id", event_time_col])
