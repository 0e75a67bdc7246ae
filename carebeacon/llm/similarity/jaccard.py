"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A text's shingle set contains its distinct n-grams of `width` words, after lowercasing A-Z and
splitting on ASCII whitespace. A shorter text forms a single shingle. A text that is null or has no
words has an empty set and matches nothing.

1. Texts with identical sets are deduplicated, so exact duplicates add no further cost.
2. Sets with too many shingles that occur nowhere else are pruned. This removes most of a corpus.
3. The remaining sets are partitioned by their rarest shingles (`tiles`) and joined using tries
   (`set_trie`).

No step introduces false negatives. Each row is evaluated on its own text, whether its `doc_id` is
null, duplicated or unique, and other columns are ignored. Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct, xxhash64

from carebeacon.llm.similarity import tiles
from carebeacon.llm.similarity.set_trie import find_similar_sets
from carebeacon.llm.similarity.shingle_sets import (
    count_unique_shingles,
    with_shingle_set,
)
from carebeacon.llm.support.keys import filter_by_key, row_key, unique_column_name
from carebeacon.operators.components import connected_components
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity join settings. `tile_shingles` controls tile size and does not affect results."""

    width: int = 5
    similarity: float = 0.8
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and similarity lies above 0 and at most at 1"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """All similar pairs at the set level, without expanding exact duplicates.

    `membership` has each row's `doc_id`, `set_id` and `n_shingles`; rows with the same non-empty
    set match. `pairs` has the set ids `left` < `right`, with their `overlap` and `jaccard`.
    """

    membership: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Return all similar pairs of distinct sets. Output can be quadratic in cluster size."""
    doc_sets, _, candidate_sets = _prepare(docs, config)
    members = materialize(tiles.assign_blocks(candidate_sets, config.threshold))
    assignments = tiles.assign_covering_tiles(members, config.tile_shingles)
    schema = "left long, right long, overlap long, jaccard double"
    pairs = tiles.map_tiles(
        assignments, candidate_sets, partial(_find_all_edges, config.threshold), schema
    )
    return SimilarPairs(
        doc_sets.select("key.doc_id", "set_id", "n_shingles"), pairs.distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the minimum `doc_id` in the row's connected component. It is null only if
    every row in the component has a null id.
    """
    return _assign_component_ids(docs, config).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with its columns unchanged.

    Ties are broken by text hash, and rows with the same id and text are deduplicated. Rows without
    words belong to no group and are always kept.
    """
    key_counts = materialize(
        _assign_component_ids(docs, config)
        .filter("n_shingles > 0")
        .groupBy("group", "key", expr("key.doc_id <=> component_id AS lowest_id"))
        .count()
    )
    canonical = (
        key_counts.filter("lowest_id")
        .groupBy("group")
        .agg(F.min("key.text_hash").alias("chosen"))
    )
    is_canonical = expr("lowest_id AND key.text_hash = chosen AS stays")
    flagged = join_many_to_one(key_counts, canonical, "group").select(
        "key", "count", is_canonical
    )
    duplicate_keys = materialize(flagged.filter("NOT stays OR count > 1"))
    deduplicated = filter_by_key(
        docs, row_key(), duplicate_keys.select("key"), "left_anti"
    )
    repeated_keys = duplicate_keys.filter("stays").select("key")
    if repeated_keys.isEmpty():
        return deduplicated
    key_col = unique_column_name(docs, "key")
    repeated_rows = filter_by_key(
        docs, row_key(), repeated_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return deduplicated.union(repeated_rows.dropDuplicates([key_col]).drop(key_col))


def _prepare(
    docs: DataFrame, config: JaccardConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-set mapping, the distinct sets, and candidate sets with their shingles."""
    texts = docs.select(row_key().alias("key"), "text")
    doc_sets = materialize(
        with_shingle_set(texts, config.width, with_members=False).drop("text")
    )
    total_shingles = doc_sets.agg(F.sum("n_shingles")).first()[0] or 0
    numerator = config.threshold.numerator
    denominator = config.threshold.denominator
    is_candidate = expr(
        f"(n_shingles - coalesce(n_private, 0)) * {denominator} >= n_shingles * {numerator}"
    )
    distinct_sets = materialize(
        doc_sets.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("key.doc_id").alias("lowest_id"),
            F.min(xxhash64("key")).alias("example"),
        )
        .join(
            count_unique_shingles(texts, config.width, total_shingles), "set_id", "left"
        )
        .select("set_id", "lowest_id", "example", is_candidate.alias("might_link"))
    )
    candidate_keys = distinct_sets.filter("might_link").select("example")
    candidate_texts = filter_by_key(
        texts, xxhash64("key"), candidate_keys, "left_semi"
    ).select("text")
    candidate_sets = with_shingle_set(
        candidate_texts.distinct(), config.width, with_members=True
    ).drop("text")
    return doc_sets, distinct_sets, materialize(candidate_sets)


def _assign_component_ids(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    doc_sets, distinct_sets, candidate_sets = _prepare(docs, config)
    components = _find_connected_components(candidate_sets, config)
    matched_sets = materialize(
        distinct_sets.select("set_id", "lowest_id").join(components, "set_id")
    )
    component_ids = matched_sets.groupBy("group").agg(
        F.min("lowest_id").alias("component_id")
    )
    singletons = distinct_sets.join(matched_sets, "set_id", "left_anti")
    groups = join_many_to_one(
        matched_sets.drop("lowest_id"), component_ids, "group"
    ).unionByName(
        singletons.selectExpr("set_id", "set_id AS group", "lowest_id AS component_id")
    )
    return join_many_to_one(doc_sets, groups, "set_id", "left").withColumn(
        "component_id", coalesce("component_id", "key.doc_id")
    )


def _find_connected_components(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return the `group` of every `set_id` that matches at least one other set.

    Pairs that are already connected need no comparison. A linear first pass connects most of a
    large cluster; a second pass compares only the block's remaining sets against all its members.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        compare = partial(_find_spanning_edges, config.threshold)
        return tiles.map_tiles(
            assignments, sets, compare, "tile long, set_id long, group long"
        )

    members = materialize(tiles.assign_blocks(sets, config.threshold))
    assignments = materialize(tiles.assign_hub_tiles(members, config.tile_shingles))
    edges = materialize(find_edges(assignments))
    if not (sliced := assignments.filter("sliced")).isEmpty():
        unresolved = tiles.assign_covering_tiles(
            _build_unresolved_blocks(sliced, edges), config.tile_shingles
        )
        edges = edges.union(find_edges(unresolved))
    return connected_components(edges, "set_id", "group").toDF("set_id", "group")


def _build_unresolved_blocks(sliced: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each block with two that cover all pairs except those within its largest group."""
    joined = sliced.join(edges, ["tile", "set_id"], "left")
    labelled = materialize(joined.withColumn("group", coalesce("group", "set_id")))
    largest_groups = (
        labelled.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(F.max(struct("count", "group"))["group"].alias("largest"))
    )
    stack_expr = """stack(2, 0, stored AND group <> largest, true,
                        1, stored AND group = largest, group <> largest)"""
    return materialize(
        join_many_to_one(labelled, largest_groups, "block")
        .selectExpr(
            "block",
            "set_id",
            "n_shingles",
            f"{stack_expr} AS (side, is_stored, is_probe)",
        )
        .filter("is_stored OR is_probe")
        .select(
            xxhash64("block", "side"), "set_id", "n_shingles", "is_stored", "is_probe"
        )
        .toDF("block", "set_id", "n_shingles", "stored", "probes")
    )


def _find_all_edges(threshold: Fraction, tile: tiles.Tile) -> Iterator[list]:
    sizes = np.array([len(members) for members in tile.sets])
    for index, neighbors, overlap in find_similar_sets(
        tile.sets, tile.stored, tile.probes, threshold
    ):
        endpoints = tile.set_ids[index], tile.set_ids[neighbors]
        union_size = sizes[index] + sizes[neighbors] - overlap
        yield [
            np.minimum(*endpoints),
            np.maximum(*endpoints),
            overlap,
            overlap / union_size,
        ]


def _find_spanning_edges(threshold: Fraction, tile: tiles.Tile) -> Iterator[list]:
    """Yield an edge from each non-root set to the minimum set id of its component in the tile."""
    root_ids = tile.set_ids.copy()
    for index, neighbors, _ in find_similar_sets(
        tile.sets, tile.stored, tile.probes, threshold
    ):
        roots_to_merge = root_ids[np.append(neighbors, index)]
        if roots_to_merge.min() != roots_to_merge.max():
            root_ids[np.isin(root_ids, roots_to_merge)] = roots_to_merge.min()
    is_non_root = root_ids != tile.set_ids
    if is_non_root.any():
        yield [
            np.full(is_non_root.sum(), tile.number),
            tile.set_ids[is_non_root],
            root_ids[is_non_root],
        ]
