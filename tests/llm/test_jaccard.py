"""Tests that the Jaccard similarity join finds the same pairs as a brute-force comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from carebeacon.llm.similarity import tiles
from carebeacon.llm.similarity.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from carebeacon.llm.similarity.set_trie import find_similar_sets
from carebeacon.llm.similarity.shingle_sets import (
    count_unique_shingles,
    with_shingle_set,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(sets: list, threshold: Fraction) -> dict[tuple[int, int], int]:
    return {
        (i, j): len(a & b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def find_connected_components(
    sets: list, threshold: Fraction
) -> list[tuple[int, int, int]]:
    component_ids = list(range(len(sets)))
    for i, j in all_links(sets, threshold):
        min_id, max_id = sorted((component_ids[i], component_ids[j]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 1), 60
        ).split()
    return " ".join(words)


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate clusters of repeatedly edited texts with similarities on both sides of the threshold.

    The vocabulary is small enough that unrelated texts also share shingles.
    """
    rng, texts = random.Random(seed), []
    for cluster_size, num_words in [
        (70, 90),
        (25, 60),
        (10, 12),
        (6, 4),
        *[(2, 80)] * 12,
        *[(1, 40)] * 20,
    ]:
        cluster = [generate_random_text(rng, num_words, 12)]
        while len(cluster) < cluster_size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 3))
            )
        texts += cluster
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS + ["ONE", "two\twords", "", None]


@pytest.mark.parametrize("seed", range(40))
def test_set_trie_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr("carebeacon.llm.similarity.set_trie._MAX_BITS", 1000)
    rng = random.Random(seed)
    universe_size = rng.choice([4, 12, 200])
    density = rng.choice([0.5, 0.95])
    sets = [
        {0, *(n for n in range(universe_size) if rng.random() < density)}
        for _ in range(30)
    ]
    threshold = rng.choice(
        [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    )
    indexed_ids, probe_ids = (rng.sample(range(30), 20) for _ in range(2))
    arrays = [np.array(sorted(members)) for members in sets]
    actual = {
        (indexed_id, probe_id): overlap
        for indexed_id, *matches in find_similar_sets(
            arrays, np.array(indexed_ids), np.array(probe_ids), threshold
        )
        for probe_id, overlap in zip(*matches)
    }
    assert actual == {
        (a, b): overlap
        for pair, overlap in all_links(sets, threshold).items()
        for a, b in (pair, pair[::-1])
        if a in indexed_ids and b in probe_ids
    }


def test_counts_shingles_unique_to_each_set(spark):
    sets, texts = zip(
        *{
            build_shingle_set(text, 3): text
            for text in generate_near_duplicate_texts(0)
        }.items()
    )
    docs_df = documents(spark, texts)
    counts_df = with_shingle_set(docs_df, 3, False).join(
        count_unique_shingles(docs_df, 3, 0), "set_id"
    )
    unique_counts = [
        len(shingles.difference(*(other for other in sets if other != shingles)))
        for shingles in sets
    ]
    assert collect_sorted_tuples(counts_df, "doc_id", "n_private") == [
        row for row in enumerate(unique_counts) if row[1]
    ]


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "rule", [JaccardConfig(), JaccardConfig(3, 0.9, tile_shingles=300)]
)
def test_near_duplicate_groups_match_brute_force(spark, rule):
    texts = generate_near_duplicate_texts(rule.width)
    expected = find_connected_components(
        [build_shingle_set(text, rule.width) for text in texts], rule.threshold
    )
    assert (
        collect_sorted_tuples(find_near_duplicate_groups(documents(spark, texts), rule))
        == expected
    )


def test_similar_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicate_texts(7)
    config = JaccardConfig(2, 0.7, tile_shingles=500)
    sets = [build_shingle_set(text, 2) for text in texts]
    membership_df, pairs_df = find_similar_pairs(documents(spark, texts), config)
    set_id_by_doc = dict(collect_sorted_tuples(membership_df, "doc_id", "set_id"))
    assert len(set(set_id_by_doc.values())) == len(set(sets))
    expected = {
        (
            *sorted((set_id_by_doc[i], set_id_by_doc[j])),
            overlap,
            overlap / len(sets[i] | sets[j]),
        )
        for (i, j), overlap in all_links(sets, config.threshold).items()
        if sets[i] != sets[j]
    }
    assert collect_sorted_tuples(pairs_df) == sorted(expected)


def test_large_cluster_is_grouped_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    base_text = generate_random_text(rng, 200)
    texts = [f"{base_text} variant{index}" for index in range(600)]
    tile_sizes = []

    def spy_map_tiles(tiled_df, *args, original=tiles.map_tiles):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy("tile").count().collect()
        )
        return original(tiled_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), JaccardConfig(tile_shingles=4000)
    )
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 600)
    ]
    assert sum(tile_sizes) <= 2 * 600 and max(tile_sizes) < 80


def test_inclusive_threshold_with_null_and_duplicate_ids(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    rows = [
        (5, nine_words),
        (5, nine_words),
        (None, ten_words),
        (4, "b c d e f g h i"),
        (5, "x"),
        (None, "y"),
    ]
    doc_ids, texts = zip(*rows, (8, None), (8, None))
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "key", "set_id", "group", "count"
    )
    config = JaccardConfig(width=1, similarity=0.9)
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df, config)) == [
        (None, 1, None),
        (None, 10, 5),
        (4, 8, 4),
        (5, 1, 5),
        (5, 9, 5),
        (5, 9, 5),
        (8, 0, 8),
        (8, 0, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs_df, config)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[5],
        rows[3],
        rows[0],
        rows[4],
        *[(8, None)] * 2,
    ]


def test_very_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(4)
    prefix, suffix, other_suffix = (
        generate_random_text(rng, 150_000) for _ in range(3)
    )
    texts = [f"{prefix} {suffix}", f"{prefix} {other_suffix}", f"new {prefix} {suffix}"]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
