"""Build shingle sets from texts and count the shingles that are unique to each set.

Shingles and sets are represented by their 64-bit hashes. Equal sets have the same `set_id`.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carebeacon.llm.support.batches import (
    to_binary_array,
    to_list_array,
    map_batches,
    split_batches,
    text_or_empty,
    to_utf8_buffers,
    with_arrow_udf_columns,
)
from carebeacon.llm.support.keys import get_shuffle_partitions
from carebeacon.llm.support.words import run_start_mask, shingles, split_words

# Each task counts one range of shingle hashes in memory, using about 30 bytes per shingle.
_SHINGLES_PER_RANGE = 3_000_000

# Replaces the batch-local set index when a shingle is already known to occur in multiple sets.
_SHARED_SENTINEL = 0xFFFF


class _ShingleSets(NamedTuple):
    ids: np.ndarray
    members: np.ndarray
    offsets: np.ndarray


def with_shingle_set(docs: DataFrame, width: int, with_members: bool) -> DataFrame:
    """Add `set_id` and `n_shingles` for `text`, plus its sorted `shingles` if `with_members`."""

    def compute_set_columns(texts: pa.Array) -> list:
        sets = _build_shingle_sets(texts, width)
        columns = [sets.ids, np.diff(sets.offsets)]
        if with_members:
            columns.append(to_list_array(sets.members.view(np.int64), sets.offsets))
        return columns

    schema = "set_id long, n_shingles long" + (
        ", shingles array<long>" if with_members else ""
    )
    return with_arrow_udf_columns(docs, compute_set_columns, schema, "text")


def count_unique_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `n_private`, a lower bound on the number of shingles unique to each `set_id`.

    This is the only step that shuffles every shingle in the corpus, so shingles are packed into one
    row per batch and hash range. Each is encoded as 32 bits of its hash plus the 16-bit batch-local
    index of its set; only the index is shuffled back. Shingles are deduplicated within each batch.
    A hash collision, or a duplicate set in another batch, can only lower a count.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_ranges = max(n_partitions, total_shingles // _SHINGLES_PER_RANGE + 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            yield _pack_by_hash_range(
                _build_shingle_sets(batch["text"], width), n_ranges
            )

    owners_schema = "batch long, set_ids binary, owners binary"
    texts = docs.select(text_or_empty("text").alias("text"))
    packed = map_batches(
        texts, pack_batches, f"{owners_schema}, hashes binary, range int"
    )
    unique_shingles = map_batches(
        packed.repartitionById(n_ranges, "range"),
        _filter_unique_shingles,
        owners_schema,
    )
    by_batch = unique_shingles.repartition(n_partitions, "batch").sortWithinPartitions(
        "batch"
    )
    counts = map_batches(by_batch, _count_shingles_per_set, "set_id long, n long")
    return counts.filter("n > 0").groupBy("set_id").agg(F.max("n").alias("n_private"))


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    hashes, text_indices = shingles(split_words(texts), width)
    boundary_indices = np.arange(len(texts) + 1)
    for start, end in pairwise(
        np.searchsorted(text_indices, boundary_indices).tolist()
    ):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes) | run_start_mask(text_indices)
    members = hashes[is_distinct]
    offsets = np.searchsorted(text_indices[is_distinct], boundary_indices)
    set_ids = [
        xxh3_64_intdigest(members[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return _ShingleSets(np.array(set_ids, np.uint64).view(np.int64), members, offsets)


def _pack_by_hash_range(sets: _ShingleSets, n_ranges: int) -> list:
    """Pack one row per hash range. The first also holds the set ids, whose hash is the batch id."""
    set_ids, set_indices = np.unique(sets.ids, return_inverse=True)
    order = np.argsort(sets.members)
    hashes = sets.members[order]
    all_owners = np.repeat(set_indices.astype(np.uint16), np.diff(sets.offsets))[order]
    is_first = run_start_mask(hashes)
    hashes = hashes[is_first]
    owners = all_owners[is_first]
    owners[is_first.cumsum()[run_start_mask(all_owners) & ~is_first] - 1] = (
        _SHARED_SENTINEL
    )
    range_ids = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    row_offsets = np.append(np.flatnonzero(run_start_mask(range_ids)), len(hashes))
    owner_order = np.argsort(
        range_ids << np.uint64(16) | owners
    )  # Sorted owners compress well.
    return [
        np.full(len(row_offsets) - 1, xxh3_64_intdigest(set_ids) >> 1),
        [b"" if row else set_ids.tobytes() for row in range(len(row_offsets) - 1)],
        to_binary_array(owners[owner_order], 2 * row_offsets),
        to_binary_array(hashes[owner_order].astype(np.uint32), 4 * row_offsets),
        range_ids[row_offsets[:-1]],
    ]


def _filter_unique_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the rows of one hash range, keeping only the owners of shingles that occur once."""
    all_batches = list(batches)
    if not all_batches:
        return
    hashes = np.concatenate(
        [to_utf8_buffers(batch["hashes"])[0] for batch in all_batches]
    ).view(np.uint32)
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    is_unique = np.empty(len(hashes), bool)
    is_unique[order] = is_first & np.append(is_first[1:], True)
    for batch in all_batches:
        packed, offsets = to_utf8_buffers(batch["owners"])
        owners = packed.view(np.uint16)
        keep_mask = is_unique[: len(owners)] & (owners != _SHARED_SENTINEL)
        is_unique = is_unique[len(owners) :]
        new_offsets = np.append(0, keep_mask.cumsum())[offsets // 2]
        yield [
            batch["batch"],
            batch["set_ids"],
            to_binary_array(owners[keep_mask], 2 * new_offsets),
        ]


def _count_shingles_per_set(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, batch_rows in groupby(rows, itemgetter(0)):
        _, packed_set_ids, owners = zip(*batch_rows)
        set_ids = np.frombuffer(max(packed_set_ids), np.int64)
        counts = np.bincount(
            np.frombuffer(b"".join(owners), np.uint16), minlength=len(set_ids)
        )
        yield [set_ids, counts[: len(set_ids)]]
