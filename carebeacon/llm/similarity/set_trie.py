"""Trie-based Jaccard similarity join over the sets in a single tile.

Shingles are sorted in a global order, most frequent first, so that similar sets share a long
prefix. The trie is traversed once per batch of probe sets. The overlap with a path is computed once
and reused for every set below it, and a probe is pruned from a subtree when the shingles remaining
on either side are too few to reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Probes are stored as bitsets and processed in batches that fit in this many bits.
_MAX_BITS = 1 << 28


@dataclass
class _Node:
    """A path-compressed trie node, with pruning bounds for the sets in its subtree."""

    edge: np.ndarray
    most_remaining: int
    smallest_size: int
    ending_here: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    stored: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (stored set, probes that meet the threshold, overlaps), excluding self-matches.

    `stored` and `probes` are indices into `sets`. A stored set may be yielded more than once.
    """
    sizes = np.array([len(members) for members in sets])
    paths, n_ranks = _to_global_ranks(sets)
    if not (len(stored) and n_ranks):
        return
    root = _build_trie(paths, sizes, stored)
    batch_size = max(_MAX_BITS // n_ranks, 1)
    for start in range(0, len(probes), batch_size):
        yield from _search_trie(
            root, paths, sizes, probes[start : start + batch_size], n_ranks, threshold
        )


def _to_global_ranks(sets: Sequence[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Encode sets as sorted frequency ranks. Shingles in only one set cannot overlap; drop them."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    rank_by_code = np.empty(len(counts), np.int64)
    rank_by_code[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    n_ranks = int(np.count_nonzero(counts > 1))
    ranked_sets = np.split(
        rank_by_code[codes],
        np.cumsum([len(members) for members in sets[:-1]], dtype=int),
    )
    return [np.sort(ranks[ranks < n_ranks]) for ranks in ranked_sets], n_ranks


def _build_trie(
    paths: list[np.ndarray], sizes: np.ndarray, stored: np.ndarray
) -> _Node:
    """Build the trie from sorted paths: a subtree is a range, split where adjacent paths differ."""
    order = sorted(
        stored.tolist(), key=lambda index: paths[index].astype(">u4").tobytes()
    )
    lengths = np.array([len(paths[index]) for index in order])
    lcp_lengths = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)], int
    )
    ordered_sizes = sizes[order]
    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        branch_depth = int(lcp_lengths[low : high - 1].min(initial=lengths[low]))
        max_remaining = int(lengths[low:high].max()) - branch_depth
        node = _Node(
            paths[order[low]][depth:branch_depth],
            max_remaining,
            int(ordered_sizes[low:high].min()),
        )
        siblings.append(node)
        split_points = (
            low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == branch_depth)
        )
        for start, end in pairwise([low, *split_points.tolist(), high]):
            if lengths[start] == branch_depth:
                node.ending_here.append(order[start])
            else:
                stack.append((node.children, start, end, branch_depth))
    return roots[0]


def _search_trie(
    root: _Node,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    probes: np.ndarray,
    n_ranks: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    bitsets = np.stack(
        [_to_bitset(paths[index], 0, n_ranks // 64 + 1) for index in probes]
    )
    flat_ranks = np.concatenate(
        [row * n_ranks + paths[index] for row, index in enumerate(probes)]
    )
    row_ends = np.cumsum([len(paths[index]) for index in probes])
    probe_sizes = sizes[probes]
    overlap_weight = threshold.numerator + threshold.denominator

    def meets_threshold(overlap: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        return (
            overlap * overlap_weight >= (probe_sizes[rows] + size) * threshold.numerator
        )

    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, rows, overlap = stack.pop()
        if len(node.edge):
            start_word = node.edge[0] // 64
            stop_word = node.edge[-1] // 64 + 1
            shared_bits = bitsets[rows, start_word:stop_word] & _to_bitset(
                node.edge, start_word, stop_word
            )
            overlap = overlap + np.bitwise_count(shared_bits).sum(
                axis=1, dtype=np.int64
            )
            suffix_starts = np.searchsorted(
                flat_ranks, rows * n_ranks + node.edge[-1], side="right"
            )
            max_overlap = overlap + np.minimum(
                row_ends[rows] - suffix_starts, node.most_remaining
            )
            is_candidate = meets_threshold(max_overlap, rows, node.smallest_size)
            rows, overlap = rows[is_candidate], overlap[is_candidate]
            if not len(rows):
                continue
        for index in node.ending_here:
            is_match = meets_threshold(overlap, rows, sizes[index]) & (
                probes[rows] != index
            )
            if is_match.any():
                yield index, probes[rows[is_match]], overlap[is_match]
        stack += [(child, rows, overlap) for child in node.children]


def _to_bitset(ranks: np.ndarray, start_word: int, stop_word: int) -> np.ndarray:
    flags = np.zeros(64 * (stop_word - start_word), bool)
    flags[ranks - 64 * start_word] = True
    return np.packbits(flags).view(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
