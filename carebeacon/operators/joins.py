"""Skew-resistant joins for data where one key holds a large share of the rows.

Hot keys are common here: a catch-all person for unidentified patients, an all-zero health card,
or a test CPF that monitoring queries continuously.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from carebeacon.sources.scratch import materialize
from carebeacon.sources.sizes import fits_broadcast, get_input_sizes

# The sample only determines which keys are salted; every row takes part in the join.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 3

# A key is salted when it would fill more than 1/4 of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4


def join_many_to_one(
    many: DataFrame, one: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `many`, which may have hot keys, to `one`, which has few rows per key.

    `how` is inner, left, left_semi or left_anti. A side is broadcast only if all of its inputs
    fit within `spark.sql.autoBroadcastJoinThreshold`. When both sides are large, this function
    eagerly scans the keys of `many` to detect hot keys and salts them. Adaptive query execution
    cannot handle this skew, because it does not split a join that reads directly from an
    aggregate. The salt hashes all columns of `many`, so drop unneeded columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(one):
        return many.join(broadcast(one), join_keys, how)
    if len(get_input_sizes(many)) > 1:
        many = materialize_unless_small(
            many
        )  # Avoid recomputing upstream joins when scanning its keys.
    if fits_broadcast(many):
        return many.join(
            prefilter_by_keys(one, many.select(*join_keys)), join_keys, how
        )
    return _salted_join(many, one, join_keys, how)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is already known to be small enough to broadcast.

    Use this for a join side that is usually much smaller than its inputs, so that its actual size
    determines whether the other side needs a shuffle.
    """
    return df if fits_broadcast(df) else materialize(df)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `table` for a later join, keeping at least the rows that match `keys`.

    If the table is large and the keys are small enough to broadcast, unmatched rows are dropped
    during the scan. This avoids shuffling the whole table for a small batch.
    """
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(broadcast(keys.distinct()), keys.columns, "left_semi")


def with_min_as_of(
    probes: DataFrame, changes: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """As-of join: add the minimum `value_col` of each probe's key at or before its `time_col`.

    To avoid a range join, probes and changes are unioned into one timeline per key and bucketed by
    hour. One window runs within each hour and another over the hourly minima, so no window
    partition has to hold all rows of a hot key.
    """
    probe_keys = materialize_unless_small(probes.select(key_col).distinct())
    timeline = (
        join_many_to_one(
            changes.select(key_col, time_col, value_col),
            probe_keys,
            key_col,
            "left_semi",
        )
        .unionByName(probes.select(key_col, time_col), allowMissingColumns=True)
        .groupBy(key_col, time_col)
        .agg(F.min(value_col).alias(value_col))
        .withColumn("_hour", expr(f"floor(unix_seconds({time_col}) / 3600)"))
    )
    prior_hours_window = (
        Window.partitionBy(key_col)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_hours_min = (
        timeline.groupBy(key_col, "_hour")
        .agg(F.min(value_col).alias(value_col))
        .select(
            key_col,
            "_hour",
            F.min(value_col).over(prior_hours_window).alias("_carried"),
        )
    )
    hour_window = Window.partitionBy(key_col, "_hour").orderBy(time_col)
    running_min = timeline.join(prior_hours_min, [key_col, "_hour"]).select(
        key_col,
        time_col,
        least("_carried", F.min(value_col).over(hour_window)).alias(value_col),
    )
    return join_many_to_one(probes, running_min, [key_col, time_col], "left")


def with_neighbours(
    df: DataFrame, block_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Forward- and backward-fill `value_col` within each block, as columns `before` and `after`.

    Rows are range-partitioned by `block_col` and `order_cols`. One window runs within each range
    and another over the ranges' first and last non-null values, so no window partition has to hold
    all rows of a large block.
    """
    partitioned = materialize_unless_small(df).repartitionByRange(
        block_col, *order_cols
    )
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    sortable_value = when(
        isnotnull(value_col), struct(*order_cols, col(value_col).alias("_value"))
    )
    boundaries = with_range_id.groupBy(block_col, "_range").agg(
        F.max(sortable_value)["_value"].alias("_before"),
        F.min(sortable_value)["_value"].alias("_after"),
    )
    fill_exprs = {}
    for side, direction in (("before", asc), ("after", desc)):
        block_window = Window.partitionBy(block_col).orderBy(direction("_range"))
        prior_ranges_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        boundaries = boundaries.withColumn(
            f"_{side}", last(f"_{side}", ignorenulls=True).over(prior_ranges_window)
        )
        range_window = Window.partitionBy(block_col, "_range").orderBy(
            *map(direction, order_cols)
        )
        fill_exprs[side] = coalesce(
            last(value_col, ignorenulls=True).over(range_window), f"_{side}"
        )
    return (
        with_range_id.join(boundaries, [block_col, "_range"])
        .withColumns(fill_exprs)
        .select(*df.columns, *fill_exprs)
    )


def _salted_join(
    many: DataFrame, one: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    column_types = dict(many.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(column_types[key]) for key in join_keys))
    buckets_by_key = _estimate_salt_buckets(many.select(key_hash.alias("key")))
    if not buckets_by_key:
        return many.join(one, join_keys, how)
    num_buckets = when(
        key_hash.isin(*buckets_by_key), max(buckets_by_key.values())
    ).otherwise(1)
    # Hashing the partition id spreads identical rows across buckets. Unlike a random salt, this is
    # deterministic across task retries, so no row can be dropped or duplicated.
    salted = many.withColumn(
        "_salt", pmod(expr("hash(spark_partition_id(), *)"), num_buckets)
    )
    replicated = one.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_salt_buckets(key_hashes: DataFrame) -> dict[int, int]:
    """Estimate the salt buckets needed per hot key. The total bucket count bounds the result size."""
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = key_hashes.sample(_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    rows_per_bucket = key_counts.agg(
        F.sum("count") / (num_partitions * _SALT_BUCKETS_PER_PARTITION)
    ).scalar()
    hot_keys = key_counts.withColumn("slices", col("count") / rows_per_bucket).filter(
        f"slices > 1 AND count >= {_MIN_SAMPLED_ROWS}"
    )
    return {row.key: math.ceil(row.slices) for row in hot_keys.collect()}
