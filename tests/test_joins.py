"""Test skew-safe joins and connected components against plain joins and brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from carebeacon.operators.components import connected_components
from carebeacon.operators.joins import join_many_to_one, with_min_as_of, with_neighbours
from carebeacon.sources.tables import create_local_dataframe
from tests.rows import NOW, values

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have hot key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr(
        "CAST(id AS INT) AS key", "-id AS detail"
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, dimension, how):
    salted_df = join_many_to_one(skewed, dimension, "key", how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert values(salted_df) == values(skewed.join(dimension, "key", how))


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("in_one_split", [False, True])
def test_hot_key_is_distributed_across_partitions(
    spark, skewed, dimension, in_one_split
):
    if in_one_split:
        skewed = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
            "id", "id * int(id % 3 > 0) AS key"
        )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_many_to_one(skewed, dimension, "key", "left")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            expr("count_if(key = 0) AS hot")
        )
        assert max(values(partition_counts_df, "hot")) < NUM_ROWS / 3 / 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_small_dimension_is_broadcast(skewed, dimension):
    assert "BroadcastHashJoin" in get_executed_plan(
        join_many_to_one(skewed, dimension, "key", "left")
    )


def test_joins_small_left_side_to_large_dimension(spark):
    small_df = create_local_dataframe(
        spark, [{"id": key} for key in (3, 3, -1, None)], "id BIGINT"
    )
    large_df = spark.range(2_000_000).selectExpr("id", "-id AS detail")
    joined_df = join_many_to_one(small_df, large_df, "id", "left")
    assert values(joined_df) == [(-1, None), (3, -3), (3, -3), (None, None)]


def test_rejects_full_outer_join(skewed, dimension):
    with pytest.raises(ValueError):
        join_many_to_one(skewed, dimension, "key", "full")


def test_min_as_of_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_row() -> dict:
        return {
            "key": rng.randrange(4),
            "time": NOW + timedelta(minutes=20 * rng.randrange(30)),
        }

    changes = [generate_row() | {"value": rng.randrange(1000)} for _ in range(60)]
    probes = [generate_row() | {"probe": probe_id} for probe_id in range(200)]
    result_df = with_min_as_of(
        create_local_dataframe(spark, probes, "probe INT, key INT, time TIMESTAMP"),
        create_local_dataframe(spark, changes, "key INT, time TIMESTAMP, value INT"),
        "key",
        "time",
        "value",
    )

    def compute_expected_min(probe: dict) -> int | None:
        changes_as_of = (
            c
            for c in changes
            if c["key"] == probe["key"] and c["time"] <= probe["time"]
        )
        return min((change["value"] for change in changes_as_of), default=None)

    assert values(result_df, "probe", "value") == [
        (p["probe"], compute_expected_min(p)) for p in probes
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(2)
    path_nodes = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
        (5000, 5000),
    ]
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges * 2], "a BIGINT, b BIGINT"
    )
    expected = sorted((node, min(component)) for node, component in components.items())
    assert values(connected_components(edges_df, "a", "b")) == expected


def test_finds_neighbours_across_range_partitions_of_large_block(spark):
    non_null_ids = {3, 700, 701, 2990, 3500}
    value_col = when(col("id").isin(non_null_ids), col("id"))
    df = spark.range(4000).select(
        expr("id DIV 3000 AS block"), "id", value_col.alias("v")
    )

    def compute_expected_row(row_id: int) -> tuple:
        same_block_ids = [i for i in non_null_ids if i // 3000 == row_id // 3000]
        before = [i for i in same_block_ids if i <= row_id]
        after = [i for i in same_block_ids if i >= row_id]
        return row_id, max(before, default=None), min(after, default=None)

    actual = values(with_neighbours(df, "block", ["id"], "v"), "id", "before", "after")
    assert actual == [compute_expected_row(row_id) for row_id in range(4000)]
