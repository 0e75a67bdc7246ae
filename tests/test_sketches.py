"""Test that approximate queries stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from carebeacon.operators import screen, sketches
from carebeacon.plans.catalog import build_duckdb_sql
from carebeacon.plans.epidemiology.queries import approx_source_overlap
from carebeacon.plans.lookups import queries as lookups
from carebeacon.plans.requests.queries import approx_latency_percentiles
from tests.comparison import connect
from tests.rows import values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir: str, sql: str, columns: str = "*") -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(f"SELECT {columns} FROM ({sql})").fetchall()


def count_requested_identifiers(data_dir: str) -> Counter:
    pairs = fetch_sql_rows(
        data_dir,
        build_duckdb_sql("asked_pairs"),
        "tipo_identificador, valor_identificador",
    )
    return Counter(pair for pair in pairs if pair[1])


def test_latency_percentiles(spark, data_dir):
    columns = "CAST(received_at AT TIME ZONE 'UTC' AS DATE), url_path, duration_ms"
    groups = defaultdict(list)
    for day, path, duration in fetch_sql_rows(
        data_dir, "SELECT DISTINCT * FROM requisicao", columns
    ):
        if duration is not None and math.isfinite(duration):
            groups[day, path].append(duration)
    rows = values(approx_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(groups)
    for day, path, count, *estimates, max_duration in rows:
        sorted_durations = sorted(groups[day, path])
        assert (count, max_duration) == (len(sorted_durations), sorted_durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, duration in enumerate(sorted_durations, 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_hot_identifiers(spark, data_dir):
    exact_counts = count_requested_identifiers(data_dir)
    total = len(
        fetch_sql_rows(data_dir, build_duckdb_sql("valid_lookups"), "request_id")
    )
    rows = values(lookups.approx_hot_identifiers(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        pair for pair, n in exact_counts.items() if n >= 0.005 * total
    }
    for id_type, value, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[id_type, value] >= 0.004 * total
        assert abs(estimate - exact_counts[id_type, value]) <= 0.001 * total


def test_hot_identifiers_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_FAN_IN", 2)
    value_expr = (
        "CASE WHEN id % 200 = 0 THEN 1 WHEN id % 260 = 1 THEN 2 ELSE id + 10 END"
    )
    lookups_df = spark.range(400_000, numPartitions=3).selectExpr(
        "'violencia' AS tipo_evento",
        f"array(struct('cpf' AS tipo, string({value_expr}) AS valor)) AS identificadores",
    )
    [(_, hot_value, estimate, total)] = values(
        sketches.find_hot_identifiers(lookups_df)
    )
    assert (hot_value, total) == ("1", 400_000) and 2000 <= estimate <= 2400


def test_source_overlap(spark, data_dir):
    linkage_sql = (
        "FROM registro_tratado JOIN registro_linkage USING (id_registro_linkage)"
    )
    people_by_source = defaultdict(set)
    for source, person_id in fetch_sql_rows(data_dir, linkage_sql, "fonte, id_pessoa"):
        if person_id is not None:
            people_by_source[source].add(person_id)
    rows = values(approx_source_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(people_by_source), 2))
    for source_a, source_b, *sizes, intersection_size in rows:
        a = people_by_source[source_a]
        b = people_by_source[source_b]
        assert sizes == pytest.approx([len(a), len(b), len(a | b)], rel=0.03, abs=2)
        assert abs(intersection_size - len(a & b)) <= max(2, 0.05 * len(a | b))


def test_merged_daily_sketches_estimate_distinct_people(spark):
    responses_df = spark.range(600_000).selectExpr(
        "id % 200000 AS individuo_id",
        "id % 4 = 0 AS relacionado",
        "timestamp_seconds(id) AS request_ts",
    )
    [estimates] = values(
        sketches.estimate_distinct_people(
            sketches.build_daily_people_sketches(responses_df)
        )
    )
    assert estimates == pytest.approx((200_000, 50_000), rel=0.05)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_members = 200_000
    identifiers_df = spark.range(2 * num_members).selectExpr(
        "'cpf' AS tipo_identificador",
        "string(id) AS valor_identificador",
        f"id < {num_members} AS member",
    )
    num_blocks = screen.compute_block_count(num_members)
    path = str(tmp_path / "screen")
    screen.build_bloom_filter(
        identifiers_df.filter("member"), num_blocks
    ).write.parquet(path)
    assert sum(file.stat().st_size for file in Path(path).iterdir()) < 4 * num_members
    hits_df = screen.probe_bloom_filter(
        identifiers_df, spark.read.parquet(path), num_blocks
    ).filter("maybe_alert")
    counts = dict(hits_df.groupBy("member").count().collect())
    assert counts[True] == num_members and counts[False] < 0.005 * num_members
