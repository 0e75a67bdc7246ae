"""Partition shingle sets into bounded-size tiles so that every similar pair is co-located.

With shingles ordered by rarity, two similar sets must share one of their first few (prefix
filtering; Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). Partitioning on each prefix shingle would replicate a set dozens of times. Shingles are
therefore grouped into blocks keyed by the minimum id of the sets that contain them, which is the
same for nearly all shingles in a cluster of near duplicates.

Block members have the columns `block`, `set_id`, `n_shingles`, `stored` and `probes`. Within each
block, the stored (build-side) sets are compared with the probe sets in tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from carebeacon.llm.support.batches import list_views, map_batches
from carebeacon.llm.support.keys import get_shuffle_partitions
from carebeacon.operators.joins import join_many_to_one

# Approximate caps on the number of sets per tile side and per block slice, even for small sets.
_SETS_PER_SIDE = 512
_SETS_PER_SLICE = 64
_NUM_HUBS = 12
_OUTPUT_BATCH_ROWS = 10_000


class Tile(NamedTuple):
    """The sets compared in one unit of work. `stored` and `probes` are indices into `sets`."""

    number: int
    set_ids: np.ndarray
    sets: tuple[np.ndarray, ...]
    stored: np.ndarray
    probes: np.ndarray


def assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the blocks of its rarest shingles.

    Every similar pair shares at least one block in which the smaller set is marked `stored`.
    """
    postings = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    shingle_frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("set_id").alias("block"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"), "block")
    # `room` is an upper bound on the overlap of two sets that share no rarer shingle.
    overlap_bounds = (
        join_many_to_one(postings, shingle_frequencies, "shingle")
        .groupBy("set_id", "n_shingles", "holders", "block")
        .count()
        .withColumn("room", F.sum("count").over(frequency_window))
        .groupBy("set_id", "n_shingles", "block")
        .agg(F.max("room").alias("room"))
    )
    max_overlap = col("room")
    size = col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_stored = max_overlap * (numerator + denominator) >= size * 2 * numerator
    return overlap_bounds.filter(max_overlap * denominator >= size * numerator).select(
        "block", "set_id", size, is_stored.alias("stored"), lit(True).alias("probes")
    )


def assign_hub_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each member a `tile`: the entire block if it is small, otherwise one slice of it.

    The work is linear, so not all pairs in a sliced block are compared. The few sets with the
    lowest ids are replicated to every slice as hubs, which connect mutually similar sets across
    slices. `sliced` is true for each member of a sliced block, in its home slice only.
    """
    blocks = (
        members.groupBy("block")
        .agg(
            _compute_num_slices(lit(True), tile_shingles, _SETS_PER_SLICE).alias(
                "slices"
            ),
            count("*").alias("size"),
            bool_or("stored").alias("any_stored"),
        )
        .filter("any_stored AND size > 1")
    )
    home_slice = _assign_slice("slices")
    n_slices = col("slices")
    # Set ids are hashes, so an id's position in the 64-bit range approximates its rank.
    approx_rank = (col("set_id") / 2.0**64 + 0.5) * col("size")
    is_hub = approx_rank < least(lit(_NUM_HUBS), col("size") / n_slices)
    slice_ids = when(is_hub, sequence(lit(0).cast("long"), n_slices - 1)).otherwise(
        array(home_slice)
    )
    return (
        join_many_to_one(members, blocks, "block")
        .withColumn("slice", explode(slice_ids))
        .select(
            *members.columns,
            ((n_slices > 1) & (col("slice") == home_slice)).alias("sliced"),
            xxhash64("block", "slice").alias("tile"),
        )
    )


def assign_covering_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate members across a row or column of a `tile` grid to cover all stored-probe pairs."""
    blocks = (
        members.groupBy("block")
        .agg(
            _compute_num_slices(col("stored"), tile_shingles).alias("rows"),
            _compute_num_slices(col("probes"), tile_shingles).alias("columns"),
        )
        .filter("rows > 0 AND columns > 0")
    )

    def build_coords(
        role_col: str, count_col: str, to_coord: Callable[[Column], Column]
    ) -> Column:
        indices = sequence(lit(0).cast("long"), col(count_col) - 1)
        return when(col(role_col), transform(indices, to_coord)).otherwise(array())

    row = _assign_slice("rows")
    column = _assign_slice("columns")
    tile_coords = array_union(
        build_coords("stored", "columns", lambda index: array(row, index)),
        build_coords("probes", "rows", lambda index: array(index, column)),
    )
    return (
        join_many_to_one(members, blocks, "block")
        .withColumn("place", explode(tile_coords))
        .select(
            "set_id",
            (col("stored") & (col("place")[0] == row)).alias("stored"),
            (col("probes") & (col("place")[1] == column)).alias("probes"),
            xxhash64("block", "place").alias("tile"),
        )
    )


def map_tiles(
    placed: DataFrame,
    sets: DataFrame,
    compare: Callable[[Tile], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Repartition sets by tile, apply `compare` to each tile, and return its NumPy columns."""
    partitioned = (
        placed.select("tile", "set_id", "stored", "probes")
        .join(sets.select("set_id", "shingles"), "set_id")
        .select("tile", "set_id", "stored", "probes", "shingles")
        .repartition(get_shuffle_partitions(sets.sparkSession), "tile")
        .sortWithinPartitions("tile", "set_id")
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, n_rows = [], 0
        for tile in _read_tiles(batches):
            for columns in compare(tile):
                buffer.append(columns)
                n_rows += len(columns[0])
                if n_rows >= _OUTPUT_BATCH_ROWS:
                    yield [np.concatenate(chunks) for chunks in zip(*buffer)]
                    buffer, n_rows = [], 0
        if buffer:
            yield [np.concatenate(chunks) for chunks in zip(*buffer)]

    return map_batches(partitioned, process_partition, schema)


def _read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *scalar_columns, shingles = batch.columns
            yield from zip(
                *(column.to_pylist() for column in scalar_columns), list_views(shingles)
            )

    for tile_id, members in groupby(iter_rows(), itemgetter(0)):
        _, set_ids, stored, probes, sets = zip(*members)
        if len(sets) > 1:
            yield Tile(
                tile_id,
                np.array(set_ids),
                sets,
                np.flatnonzero(stored),
                np.flatnonzero(probes),
            )


def _compute_num_slices(
    condition: Column, tile_shingles: int, max_sets: int = _SETS_PER_SIDE
) -> Column:
    """Return the number of slices needed for the block members that satisfy `condition`."""
    slots_used = ceil(least(col("n_shingles") / tile_shingles, lit(1.0)) * max_sets)
    return ceil(F.sum(when(condition, slots_used)) / max_sets)


def _assign_slice(n_slices_col: str) -> Column:
    return pmod(xxhash64("block", "set_id"), n_slices_col)
