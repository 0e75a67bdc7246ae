"""Sorted-neighbourhood search over multiple keys and sort orders with a single shuffle.

Exploding to one row per key and sort order would multiply the shuffle volume. Instead, rows that
can share a key are co-located in a block, and one task evaluates all keys and sort orders for it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from carebeacon.operators.joins import (
    join_many_to_one,
    materialize_unless_small,
    with_neighbours,
)

# Larger blocks are split across tasks. Sampling only selects them and does not affect the result.
_MAX_BLOCK_ROWS = 100_000
_SAMPLED_ROWS = 100


def find_sorted_neighbours(
    df: DataFrame,
    probe: str,
    member: str,
    keys: Column,
    sort_keys: Sequence[Column],
    block_rows: int = _MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return each `probe` row with its distinct member `neighbours`, omitting probes with none.

    Each row has a bigint `block` and an id, unique within the block, in either `probe` or `member`.
    `keys` is an array of bigints; nulls are ignored, and a non-null key must not occur in two
    blocks. Rows that share a key are sorted by each of `sort_keys`, which must not be null. A
    probe's neighbours are the nearest member that sorts strictly before it and the nearest that
    sorts at or after it. Ties between members are broken by lowest id.
    """
    fraction = min(_SAMPLED_ROWS / block_rows, 1.0)
    sample_counts = df.select("block").sample(fraction, seed=0).groupBy("block").count()
    large_blocks = [
        row.block
        for row in sample_counts.filter(col("count") > block_rows * fraction).collect()
    ]
    if not large_blocks:
        return _search_small_blocks(df, member, keys, sort_keys)
    is_large = col("block").isin(large_blocks)
    return _search_small_blocks(df.filter(~is_large), member, keys, sort_keys).union(
        _search_large_blocks(
            materialize_unless_small(df.filter(is_large)),
            probe,
            member,
            keys,
            sort_keys,
        )
    )


def _search_small_blocks(
    df: DataFrame, member: str, keys: Column, sort_keys: Sequence[Column]
) -> DataFrame:
    """Search blocks that fit in one task, holding one batch and one block in memory at a time."""
    sort_columns = [f"place_{i}" for i in range(len(sort_keys))]

    # Nested functions are serialized by value, so executors need PyArrow but not this package.
    def iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered, current_block = [], None
        for batch in filter(len, batches):
            block_ids = batch["block"].to_numpy()
            split_index = int(np.searchsorted(block_ids, block_ids[-1]))
            if split_index or (buffered and block_ids[-1] != current_block):
                yield pa.Table.from_batches([*buffered, batch.slice(0, split_index)])
                buffered = []
            buffered.append(batch.slice(split_index))
            current_block = block_ids[-1]
        if buffered:
            yield pa.Table.from_batches(buffered)

    def find_neighbour_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of probe row indices (ascending) and neighbour row indices."""
        num_rows = len(table)
        flat_keys = pc.list_flatten(table["keys"])
        row_indices = (
            pc.list_parent_indices(table["keys"])
            .filter(flat_keys.is_valid())
            .to_numpy()
        )
        key_ids = np.unique(flat_keys.drop_null().to_numpy(), return_inverse=True)[1]
        is_member = table["is_member"].to_numpy()[row_indices]
        has_both_sides = (np.bincount(key_ids, is_member) > 0) & (
            np.bincount(key_ids, ~is_member) > 0
        )
        members, probes = (
            np.flatnonzero(has_both_sides[key_ids] & mask)
            for mask in (is_member, ~is_member)
        )
        encoded_pairs = []
        for sort_column in sort_columns:
            ranks = (
                pc.rank(table[sort_column], tiebreaker="dense")
                .to_numpy()
                .astype(np.int64)
            )
            composite_keys = key_ids * num_rows + ranks[row_indices]
            member_keys, first_indices = np.unique(
                composite_keys[members], return_index=True
            )
            insertion_points = np.searchsorted(member_keys, composite_keys[probes])
            for positions in (insertion_points - 1, insertion_points):
                nearest = members[
                    first_indices[positions.clip(0, len(member_keys) - 1)]
                ]
                has_same_key = key_ids[nearest] == key_ids[probes]
                encoded_pairs.append(
                    (row_indices[probes] * num_rows + row_indices[nearest])[
                        has_same_key
                    ]
                )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), num_rows)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_blocks(batches):
            probe_indices, neighbour_indices = find_neighbour_pairs(table)
            unique_probes, starts = np.unique(probe_indices, return_index=True)
            row_structs = table["row"].combine_chunks()
            offsets = pa.array(np.append(starts, len(probe_indices)), pa.int32())
            neighbour_lists = pa.ListArray.from_arrays(
                offsets, row_structs.take(neighbour_indices)
            )
            yield pa.record_batch(
                [row_structs.take(unique_probes), neighbour_lists],
                ["probe", "neighbours"],
            )

    schema = (
        StructType().add("probe", df.schema).add("neighbours", ArrayType(df.schema))
    )
    return (
        df.repartition("block")
        .sortWithinPartitions("block", member)
        .select(
            "block",
            struct(*df.columns).alias("row"),
            isnotnull(member).alias("is_member"),
            keys.alias("keys"),
            *(sort_key.alias(name) for sort_key, name in zip(sort_keys, sort_columns)),
        )
        .mapInArrow(search_partition, schema.toNullable())
    )


def _search_large_blocks(
    df: DataFrame, probe: str, member: str, keys: Column, sort_keys: Sequence[Column]
) -> DataFrame:
    """Search blocks of any size, at the cost of exploding to one row per key and sort order."""
    exploded = (
        df.withColumn("_key", explode(keys))
        .filter("_key IS NOT NULL")
        .select("*", posexplode(array(*sort_keys)).alias("_order", "_place"))
        .groupBy("block", xxhash64("_key", "_order").alias("_line"), "_place", probe)
        .agg(F.min(member).alias(member))
    )
    pairs = (
        with_neighbours(exploded, "_line", ["_place", member], member)
        .select("block", probe, explode(array("before", "after")).alias(member))
        .dropna()
        .distinct()
    )

    def select_row_structs(id_column: str, alias: str) -> DataFrame:
        return df.dropna(subset=id_column).select(
            "block", id_column, struct(*df.columns).alias(alias)
        )

    return (
        join_many_to_one(
            pairs, select_row_structs(member, "_neighbour"), ["block", member]
        )
        .groupBy("block", probe)
        .agg(collect_list("_neighbour").alias("neighbours"))
        .join(select_row_structs(probe, "_probe"), ["block", probe])
        .selectExpr("_probe AS probe", "neighbours")
    )
