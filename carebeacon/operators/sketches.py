"""Approximate aggregations using bounded-size sketches that support map-side merging."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    expr,
    from_json,
    posexplode,
    spark_partition_id,
)

from carebeacon.functions.dates import to_local_date
from carebeacon.functions.identifiers import normalize_pairs
from carebeacon.operators.detection import RECORD_ID
from carebeacon.operators.joins import join_many_to_one
from carebeacon.operators.lookups import MAX_IDENTIFIERS, validate_lookups
from carebeacon.sources.scratch import materialize

# Sketches have 2**precision slots. The standard errors are 0.8% (HyperLogLog) and 0.4% (theta).
_HLL_PRECISION = 14
_THETA_PRECISION = 16

# A frequent-items sketch of n entries overcounts by at most this factor times items seen / n.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of partial sketches that one task merges at each level of a tree aggregation.
_FAN_IN = 32


def build_daily_people_sketches(
    responses: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Per day, count lookups that matched one person and sketch the matched and alerted people."""
    return (
        responses.filter("individuo_id IS NOT NULL")
        .groupBy(to_local_date("request_ts", time_zone).alias("dia"))
        .agg(
            expr("count(*) AS lookups"),
            expr(f"hll_sketch_agg(individuo_id, {_HLL_PRECISION}) AS asked"),
            expr(
                f"hll_sketch_agg(if(relacionado, individuo_id, NULL), {_HLL_PRECISION}) AS alerted"
            ),
        )
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge outputs of `build_daily_people_sketches` into one row per day covering all lookups."""
    return sketches.groupBy("dia").agg(
        expr("sum(lookups) AS lookups"),
        expr("hll_union_agg(asked) AS asked"),
        expr("hll_union_agg(alerted) AS alerted"),
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct people looked up and alerted across all the given daily sketches."""
    return sketches.agg(
        expr("hll_sketch_estimate(hll_union_agg(asked)) AS people"),
        expr("hll_sketch_estimate(hll_union_agg(alerted)) AS alerted_people"),
    )


def estimate_rolling_distinct_people(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct people for each day with lookups and for its trailing `days`-day window."""

    def estimate_expr(sketch_column: str, condition: str = "true") -> str:
        return f"hll_sketch_estimate(hll_union_agg({sketch_column}) FILTER (WHERE {condition}))"

    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS age")
        .groupBy(expr("date_add(dia, age) AS dia"))
        .agg(
            expr("sum(lookups) FILTER (WHERE age = 0) AS lookups"),
            expr(f"{estimate_expr('asked', 'age = 0')} AS people"),
            expr(f"{estimate_expr('alerted', 'age = 0')} AS alerted_people"),
            expr(f"{estimate_expr('asked')} AS people_{days}d"),
            expr(f"{estimate_expr('alerted')} AS alerted_people_{days}d"),
        )
        .filter("lookups IS NOT NULL")
    )


def estimate_latency_percentiles(
    requests: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and path, with a rank error within 1/`accuracy`."""
    quantiles = f"percentile_approx(duration_ms, array(0.5, 0.95, 0.99), {accuracy:d})"
    return (
        requests.filter("abs(duration_ms) < CAST('Infinity' AS DOUBLE)")
        .select(
            "request_id",
            to_local_date("received_at").alias("dia"),
            "url_path",
            "duration_ms",
        )
        .distinct()
        .groupBy("dia", "url_path")
        .agg(
            expr("count(*) AS requests"),
            expr(f"{quantiles}[0] AS p50_ms"),
            expr(f"{quantiles}[1] AS p95_ms"),
            expr(f"{quantiles}[2] AS p99_ms"),
            expr("max(duration_ms) AS max_ms"),
        )
    )


def find_hot_identifiers(
    lookups: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return identifiers that appear in at least `min_share` of valid lookups, such as test numbers.

    One pass builds a frequent-items sketch, so the long tail of identifiers is never shuffled. The
    sketch never undercounts, and overcounts by at most `max_error` times the number of lookups.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * MAX_IDENTIFIERS / max_error)
    max_hot_items = math.ceil(MAX_IDENTIFIERS / (min_share - max_error))
    pairs = array_distinct(normalize_pairs("identificadores"))
    item_expr = "if(pair.valor <> '', to_json(pair), NULL)"
    summary = _tree_aggregate(
        validate_lookups(lookups).select(posexplode(pairs).alias("position", "pair")),
        build=[
            f"approx_top_k_accumulate({item_expr}, {max_items_tracked}) AS sketch",
            "count_if(position = 0) AS total_lookups",
        ],
        merge=[
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(total_lookups) AS total_lookups",
        ],
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {max_hot_items + 1})"
    return (
        summary.selectExpr(f"inline({top_k_expr}) AS (item, lookups)", "total_lookups")
        .filter(f"item IS NOT NULL AND lookups >= {min_share:.10f} * total_lookups")
        .withColumn("pair", from_json("item", "tipo STRING, valor STRING"))
        .select("pair.*", "lookups", "total_lookups")
    )


def estimate_source_overlap(records: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Estimate distinct people per pair of source systems: in each, their union and intersection.

    Each system is aggregated into one theta sketch, and only those sketches are joined pairwise.
    """
    linked_records = records.filter("id_pessoa IS NOT NULL")
    sketches = materialize(
        _tree_aggregate(
            join_many_to_one(
                source_rows.select(RECORD_ID, "fonte"), linked_records, RECORD_ID
            ),
            build=[f"theta_sketch_agg(id_pessoa, {_THETA_PRECISION}) AS sketch"],
            merge=[f"theta_union_agg(sketch, {_THETA_PRECISION}) AS sketch"],
            by=["fonte"],
        )
    )
    source_pairs = (
        sketches.agg(expr("sort_array(collect_list(fonte)) AS systems"))
        .selectExpr("systems", "posexplode(systems) AS (position, fonte_b)")
        .selectExpr("explode(slice(systems, 1, position)) AS fonte_a", "fonte_b")
    )
    return (
        source_pairs.join(sketches.toDF("fonte_a", "a"), "fonte_a")
        .join(sketches.toDF("fonte_b", "b"), "fonte_b")
        .selectExpr(
            "fonte_a",
            "fonte_b",
            "theta_sketch_estimate(a) AS people_a",
            "theta_sketch_estimate(b) AS people_b",
            f"theta_sketch_estimate(theta_union(a, b, {_THETA_PRECISION})) AS people_either",
            "theta_sketch_estimate(theta_intersection(a, b)) AS people_both",
        )
    )


def _tree_aggregate(
    df: DataFrame, build: Sequence[str], merge: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in multiple levels so that no task receives a large sketch from every partition."""
    num_groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_group", spark_partition_id() % num_groups)
    partials = bucketed.groupBy(*by, "_group").agg(*map(expr, build))
    while num_groups > 1:
        num_groups = math.ceil(num_groups / _FAN_IN)
        partials = partials.groupBy(*by, expr(f"_group % {num_groups} AS _group")).agg(
            *map(expr, merge)
        )
    return partials.drop("_group")
