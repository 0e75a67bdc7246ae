"""DOM node features for the extractor: subtree statistics, markup flags, depth, siblings and position."""

import re

import numpy as np

from carebeacon.llm.web.dom import DomForest
from carebeacon.llm.web.markup import BOILERPLATE_FLAGS, ElementFlag

_NODE_TYPE_FLAGS = (
    ElementFlag.PARAGRAPH,
    ElementFlag.HEADLINE,
    ElementFlag.HEADING,
    ElementFlag.LIST,
    ElementFlag.TABLE,
    ElementFlag.INSET,
)
_INHERITED_FLAGS = tuple(
    flag
    for flag in ElementFlag
    if flag not in (ElementFlag.PARAGRAPH, ElementFlag.HIDDEN)
)
_CONTENT_FLAGS = (
    ElementFlag.ARTICLE_TAG | ElementFlag.MAIN_TAG | ElementFlag.CONTENT_NAME
)

# Keywords in the headings of comment or recommendation sections, and near the start of boilerplate notices.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"comm?ent|kommentar|repl(y|ies)|responses|discussion|related"
)
_BOILERPLATE_NOTICE_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookies|advertis|sponsored|subscribe|newsletter"
)
_HEADING_CHARS, _NOTICE_CHARS = 40, 100


def compute_subtree_sums(forest: DomForest, values: np.ndarray) -> np.ndarray:
    """Return the sum of `values` over each node and its descendants."""
    prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return prefix_sums[forest.end] - prefix_sums[:-1]


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a matrix of shape (features, nodes). A node's features depend only on its own page."""
    parent = forest.parent
    root = forest.root
    node_ids = np.arange(len(forest.parent))
    is_text = forest.chars > 0
    char_counts = compute_subtree_sums(forest, forest.chars)
    block_counts = compute_subtree_sums(forest, is_text)
    element = np.where(is_text, parent, node_ids)
    # Single-child wrappers carry no signal, so use the siblings of the outermost wrapper.
    outer_wrapper = _find_nearest_ancestor(forest, block_counts != block_counts[parent])
    container = parent[outer_wrapper]
    ancestors = [outer_wrapper, container, parent[outer_wrapper[container]]]
    control_counts = compute_subtree_sums(forest, forest.controls)
    link_density = _safe_ratio(
        compute_subtree_sums(forest, forest.link_chars), char_counts
    )
    page_fraction = _safe_ratio(char_counts, char_counts[root])

    # Boilerplate class names also appear on page-level wrappers, so check what the flagged ancestor contains.
    boilerplate_ancestor = _find_nearest_ancestor(
        forest, _has_flag(forest.marks, BOILERPLATE_FLAGS)
    )
    content_ancestor = _find_nearest_ancestor(
        forest, _has_flag(forest.marks, _CONTENT_FLAGS)
    )
    article_ancestor = _find_nearest_ancestor(
        forest, _has_flag(forest.marks, ElementFlag.ARTICLE_TAG)
    )
    in_headline = _has_flag(forest.inherited, ElementFlag.HEADLINE) & (
        forest.link_chars < forest.chars
    )
    wraps_page = (
        compute_subtree_sums(
            forest, in_headline | _has_flag(forest.marks, ElementFlag.MAIN_TAG)
        )
        > 0
    )
    in_boilerplate = (boilerplate_ancestor != root) & ~wraps_page[boilerplate_ancestor]
    content_weights = np.where(in_boilerplate, 0.02, 1.0) * np.where(
        content_ancestor != root, 4.0, 1.0
    )
    content_root = _find_content_root(forest, content_weights, ancestors)
    headline = _find_headline(
        forest, content_root, boilerplate_ancestor, content_ancestor
    )
    headline_common_ancestor = _find_nearest_ancestor(
        forest, _subtree_contains(forest, node_ids, headline)
    )
    content_region = np.where(
        np.minimum(content_root, headline) >= 0,
        headline_common_ancestor[content_root],
        content_root,
    )

    features = [
        is_text,
        forest.depth,
        char_counts,
        block_counts,
        _safe_ratio(char_counts, block_counts),
        _safe_ratio(char_counts, forest.end - node_ids),
        link_density,
        _safe_ratio(compute_subtree_sums(forest, forest.chrome_chars), char_counts),
        _safe_ratio(compute_subtree_sums(forest, forest.punctuation), char_counts),
        _safe_ratio(
            compute_subtree_sums(forest, forest.chars * in_boilerplate), char_counts
        ),
        page_fraction,
        *(
            _has_flag(forest.marks[element], flag)
            for flag in (*_NODE_TYPE_FLAGS, _CONTENT_FLAGS, BOILERPLATE_FLAGS)
        ),
        *(_has_flag(forest.inherited, flag) for flag in _INHERITED_FLAGS),
        *(
            values[nodes]
            for values in (link_density, control_counts, block_counts)
            for nodes in ancestors
        ),
        *(_safe_ratio(char_counts, block_counts)[nodes] for nodes in ancestors[1:]),
        *(
            values[outer_wrapper]
            for values in _compute_sibling_statistics(forest, char_counts, link_density)
        ),
        in_boilerplate,
        np.sign(content_ancestor - boilerplate_ancestor),
        np.where(boilerplate_ancestor != root, page_fraction[boilerplate_ancestor], 2),
        np.where(
            boilerplate_ancestor != root,
            _subtree_contains(forest, boilerplate_ancestor, content_root),
            2,
        ),
        np.where(
            article_ancestor != root,
            _subtree_contains(forest, article_ancestor, content_root) + 1,
            0,
        ),
        np.where(
            article_ancestor != root,
            _subtree_contains(forest, article_ancestor, headline) + 1,
            0,
        ),
        *(
            compute_subtree_sums(forest, _has_flag(forest.marks, flag))[root]
            for flag in _CONTENT_FLAGS
        ),
        *_wording(forest, block_counts, container),
        *_compute_relative_position(forest, content_root),
        *_compute_relative_position(forest, headline),
        *_compute_relative_position(forest, content_region),
        _safe_ratio(char_counts[content_region], char_counts[root])
        * (content_region >= 0),
    ]
    return np.array(features, np.float32)


def _find_content_root(
    forest: DomForest, content_weights: np.ndarray, ancestors: list[np.ndarray]
) -> np.ndarray:
    """Find each page's element with the most weighted non-link text, favouring direct containers."""
    text_scores = (forest.chars - forest.link_chars) * content_weights
    direct_scores, indirect_scores = (
        np.bincount(nodes, text_scores, len(text_scores)) for nodes in ancestors[1:]
    )
    return _argmax_per_page(forest, direct_scores + 0.4 * indirect_scores)


def _find_headline(
    forest: DomForest,
    content_root: np.ndarray,
    boilerplate_ancestor: np.ndarray,
    content_ancestor: np.ndarray,
) -> np.ndarray:
    """Find each page's most likely article title among the headings before the end of the content root."""
    heading_weights = _has_flag(
        forest.inherited, ElementFlag.HEADLINE
    ) + 0.3 * _has_flag(forest.inherited, ElementFlag.HEADING)
    in_boilerplate = (boilerplate_ancestor != forest.root) & ~_subtree_contains(
        forest, boilerplate_ancestor, content_root
    )
    context_weights = np.select(
        [content_ancestor != forest.root, in_boilerplate], [10.0, 0.01], 1.0
    )
    before_content_end = (content_root >= 0) & (
        np.arange(len(content_root)) < forest.end[content_root]
    )
    non_link_chars = forest.chars - forest.link_chars
    return _argmax_per_page(
        forest, non_link_chars * heading_weights * context_weights * before_content_end
    )


def _wording(
    forest: DomForest, block_counts: np.ndarray, container: np.ndarray
) -> list:
    """Compute keyword features for each node.

    These are whether the node is in an appendix section (comments or recommendations), whether it
    follows an appendix heading, and the fraction of notice blocks in the node and in its container.
    """
    prefixes = [text[:_NOTICE_CHARS].lower() for text in forest.texts]
    is_notice = np.array(
        [
            bool(prefix and _BOILERPLATE_NOTICE_PATTERN.search(prefix))
            for prefix in prefixes
        ],
        bool,
    )
    is_appendix_heading = np.zeros(len(prefixes), bool)
    heading_candidates = np.flatnonzero(
        (forest.chars <= _HEADING_CHARS) & (forest.link_chars < forest.chars)
    )
    is_appendix_heading[heading_candidates] = [
        bool(_APPENDIX_HEADING_PATTERN.search(prefixes[node]))
        for node in heading_candidates.tolist()
    ]
    node_ids = np.arange(len(prefixes))
    next_text_node = np.minimum.accumulate(
        np.where(forest.chars > 0, node_ids, len(node_ids) - 1)[::-1]
    )[::-1]
    starts_appendix = is_appendix_heading[next_text_node] & (block_counts > 0)
    cumulative_headings = np.cumsum(is_appendix_heading)
    notice_fraction = _safe_ratio(compute_subtree_sums(forest, is_notice), block_counts)
    return [
        _find_nearest_ancestor(forest, starts_appendix) != forest.root,
        cumulative_headings > cumulative_headings[forest.root],
        notice_fraction,
        notice_fraction[container],
    ]


def _compute_sibling_statistics(
    forest: DomForest, char_counts: np.ndarray, link_density: np.ndarray
) -> list:
    node_ids = np.arange(len(char_counts))
    parent = forest.parent
    next_sibling = np.where(forest.end < forest.end[parent], forest.end, node_ids)
    prev_sibling = node_ids.copy()
    prev_sibling[next_sibling[next_sibling != node_ids]] = node_ids[
        next_sibling != node_ids
    ]
    is_child = parent != node_ids
    sibling_counts = np.bincount(parent, is_child, len(node_ids))[parent]
    paragraph_counts = np.bincount(
        parent, _has_flag(forest.marks, ElementFlag.PARAGRAPH), len(node_ids)
    )[parent]
    neighbour_features = [
        np.where(sibling != node_ids, values[sibling], -1)
        for sibling in (prev_sibling, next_sibling)
        for values in (char_counts, link_density)
    ]
    return [
        sibling_counts,
        _safe_ratio(paragraph_counts, sibling_counts),
        _safe_ratio(char_counts, char_counts[parent]),
        *neighbour_features,
    ]


def _compute_relative_position(forest: DomForest, reference_node: np.ndarray) -> list:
    """Return the distances from `reference_node` and each node to their lowest common ancestor, and their order.

    All three features are -1 on pages without a reference node.
    """
    node_ids = np.arange(len(reference_node))
    common_ancestor = _find_nearest_ancestor(
        forest, _subtree_contains(forest, node_ids, reference_node)
    )
    steps_up = forest.depth[reference_node] - forest.depth[common_ancestor]
    steps_down = forest.depth - forest.depth[common_ancestor]
    return [
        np.where(reference_node >= 0, values, -1)
        for values in (steps_up, steps_down, node_ids >= reference_node)
    ]


def _find_nearest_ancestor(forest: DomForest, mask: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor (including itself) where `mask` is true, or its root if none."""
    ancestor = np.where(mask, np.arange(len(mask)), forest.parent)
    while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
        ancestor = next_ancestor
    return ancestor


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the first node on its page with the highest positive score, or -1 if none."""
    max_scores = np.zeros(len(scores))
    np.maximum.at(max_scores, forest.root, scores)
    max_nodes = np.flatnonzero((scores == max_scores[forest.root]) & (scores > 0))
    roots, first_indices = np.unique(forest.root[max_nodes], return_index=True)
    argmax_by_root = np.full(len(scores), -1)
    argmax_by_root[roots] = max_nodes[first_indices]
    return argmax_by_root[forest.root]


def _subtree_contains(
    forest: DomForest, subtree_root: np.ndarray, node: np.ndarray
) -> np.ndarray:
    return (subtree_root <= node) & (node < forest.end[subtree_root])


def _has_flag(flags: np.ndarray, flag: ElementFlag) -> np.ndarray:
    return (flags & flag.value) > 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
