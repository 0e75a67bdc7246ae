"""Aggregates of lookup traffic that can be updated incrementally, one batch at a time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, window

from carebeacon.functions.dates import to_local_date
from carebeacon.operators.joins import join_many_to_one

SESSION_GAP = timedelta(minutes=30)
FOLLOW_UP_PERIOD = timedelta(days=30)

# Sliding window used to detect identifier scans.
SCAN_WINDOW_DURATION = "10 minutes"
SCAN_SLIDE_DURATION = "5 minutes"


def build_session_fragments(
    responses: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate matched lookups per person and tumbling window of length `gap`.

    Lookups within one window always share a session, so this does not affect sessionization, and
    it bounds the number of rows per person by elapsed time rather than traffic volume.
    """
    time_bucket = expr(
        f"floor(unix_seconds(request_ts) / {gap // timedelta(seconds=1)}) AS slot"
    )
    return (
        responses.filter("individuo_id IS NOT NULL")
        .groupBy("individuo_id", time_bucket)
        .agg(
            expr("min(request_ts) AS first_ts"),
            expr("max(request_ts) AS last_ts"),
            expr("count(*) AS lookups"),
            expr("bool_or(relacionado) AS alerted"),
        )
        .drop("slot")
    )


def merge_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each person's session fragments or existing sessions that are at most `gap` apart."""
    person_window = Window.partitionBy("individuo_id").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = isnull("busy_until") | ~is_within_interval(
        "busy_until", "first_ts", gap
    )
    return (
        fragments.withColumn("busy_until", max_previous_end)
        .withColumn("session", count_if(is_new_session).over(person_window))
        .groupBy("individuo_id", "session")
        .agg(
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("sum(lookups) AS lookups"),
            expr("bool_or(alerted) AS alerted"),
        )
        .drop("session")
    )


def get_first_load_times(alertable_events: DataFrame) -> DataFrame:
    """Return the earliest load time of the alertable events for each person and event `day`."""
    return alertable_events.groupBy(
        "individuo_id", expr("data_identificacao AS day")
    ).agg(expr("min(created_at) AS loaded_at"))


def find_missed_alerts(
    lookups: DataFrame, load_times: DataFrame, period: timedelta = FOLLOW_UP_PERIOD
) -> DataFrame:
    """Return lookups that missed an alert because an earlier event arrived late, within `period`.

    `lookups` has `request_id`, `individuo_id` and `request_ts`; `load_times` is the output of
    `get_first_load_times`. Joining through one row per person and day avoids a many-to-many join.
    """
    dated_lookups = lookups.withColumn("day", to_local_date("request_ts"))
    person_window = Window.partitionBy("individuo_id")
    person_days = (
        load_times.unionByName(
            dated_lookups.select("individuo_id", "day"), allowMissingColumns=True
        )
        .groupBy("individuo_id", "day")
        .agg(expr("min(loaded_at) AS loaded_at"))
        .select(
            "individuo_id",
            "day",
            F.min("loaded_at").over(person_window).alias("alerting_since"),
            F.min("loaded_at").over(person_window.orderBy("day")).alias("loaded_at"),
        )
    )
    return (
        join_many_to_one(dated_lookups, person_days, ["individuo_id", "day"])
        .filter(
            expr("request_ts < alerting_since")
            & is_within_interval("request_ts", "loaded_at", period)
        )
        .select("request_id", "individuo_id", "request_ts", "loaded_at")
    )


def client_activity(resolved: DataFrame) -> DataFrame:
    """Aggregate each client's lookups per scan window into counts that are additive across batches.

    `resolved` has `request_ts`, `api_key`, `owners` and the requested identifiers in `asked`.
    Unmatched lookups are exploded to one row per identifier, but each is counted on only one row.
    """
    unmatched_pairs_expr = (
        "if(owners = 0, filter(asked, pair -> pair.valor <> ''), NULL)"
    )
    return (
        resolved.filter("owners IS NOT NULL")
        .selectExpr(
            "*", f"posexplode_outer({unmatched_pairs_expr}) AS (position, unknown_pair)"
        )
        .withColumn("counted", expr("coalesce(position, 0) = 0"))
        .groupBy(
            window("request_ts", SCAN_WINDOW_DURATION, SCAN_SLIDE_DURATION),
            "api_key",
            "unknown_pair",
        )
        .agg(
            expr("count_if(counted) AS lookups"),
            expr("count_if(counted AND owners = 0) AS unknown_lookups"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def identifier_scans(
    activity: DataFrame, min_identifiers: int = 5, min_unknown_percent: int = 80
) -> DataFrame:
    """Return windows where a client tried many distinct identifiers and most lookups had no match."""
    return (
        activity.groupBy("window_start", "api_key")
        .agg(
            expr("sum(lookups) AS lookups"),
            expr("sum(unknown_lookups) AS unknown_lookups"),
            expr("count(DISTINCT unknown_pair) AS unknown_pairs"),
        )
        .filter(
            f"unknown_pairs >= {min_identifiers:d}"
            f" AND unknown_lookups * 100 >= lookups * {min_unknown_percent:d}"
        )
    )


def is_within_interval(start: str, end: str, interval: timedelta) -> Column:
    """Check whether `end` is at most `interval` after `start`. Unaffected by daylight saving time."""
    return expr(
        f"unix_micros({end}) - unix_micros({start}) <= {interval // timedelta.resolution}"
    )
