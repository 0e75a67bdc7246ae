"""Main text extraction: boosted trees score each DOM node, and dynamic programming selects the content."""

from collections.abc import Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from carebeacon.llm.support.batches import text_or_empty, with_arrow_udf_columns
from carebeacon.llm.web.boosted_trees import BoostedTrees, fit_boosted_trees
from carebeacon.llm.web.dom import DomForest, parse_pages
from carebeacon.llm.web.layouts import generate_labelled_pages
from carebeacon.llm.web.node_features import extract_node_features, compute_subtree_sums

BLOCK_SEPARATOR = "\n\n"

_NUM_SYNTHETIC_PAGES = 3000
_PAGES_PER_BATCH = 200


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None
) -> DataFrame:
    """Extract the article from `html` into a `text` column, with its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. `model` defaults to `layout_model()`.

    Each input row yields one output row, regardless of its other columns. Existing `text` and
    `n_chars` columns are overwritten. A null or empty page, or one without an article, yields an
    empty string. Malformed markup is parsed on a best-effort basis, and pages are never truncated
    by length or depth.
    """
    resolved_model = model or layout_model()

    def extract_batch(html: pa.Array) -> list:
        texts = extract_main_text_batch(html.to_pylist(), resolved_model)
        return [texts, [len(text) for text in texts]]

    return with_arrow_udf_columns(
        pages_df, extract_batch, "text string, n_chars long", "html"
    )


@cache
def layout_model() -> BoostedTrees:
    """Return the default model, trained only on the built-in layouts. The first call takes a few seconds."""
    return _fit_model(generate_labelled_pages(_NUM_SYNTHETIC_PAGES))


def fit_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> BoostedTrees:
    """Train a model on the built-in layouts plus at most `max_pages` rows of `html` and main `text`."""
    examples_df = labelled_df.select(text_or_empty("html"), text_or_empty("text")).toDF(
        "html", "text"
    )
    sampled_rows = (
        examples_df.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )
    return _fit_model([*generate_labelled_pages(_NUM_SYNTHETIC_PAGES), *sampled_rows])


def extract_main_text_batch(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = parse_pages(pages)
    is_selected = select_content_nodes(
        forest, model.logits(extract_node_features(forest))
    )
    blocks_by_root: dict[int, list[str]] = {
        root: [] for root in np.unique(forest.root).tolist()
    }
    selected_text_nodes = np.flatnonzero(is_selected & (forest.chars > 0))
    for node, root in zip(
        selected_text_nodes.tolist(), forest.root[selected_text_nodes].tolist()
    ):
        blocks_by_root[root].append(forest.texts[node])
    return [BLOCK_SEPARATOR.join(texts) for texts in blocks_by_root.values()]


def select_content_nodes(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely content nodes, given each node's log-odds of containing main text.

    A node is selected only if its parent is, and a selected element needs at least one selected child.
    A bottom-up pass computes the best score of each subtree, and a top-down pass selects the nodes.
    """
    parents = forest.parent.tolist()
    subtree_scores = logits.tolist()
    is_text = (forest.chars > 0).tolist()
    best_child = [-1] * len(parents)
    best_child_score = [-np.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node] and best_child_score[node] < 0:
            subtree_scores[node] += best_child_score[node]
        parent = parents[node]
        score = subtree_scores[node]
        if parent != node:
            if score > 0:
                subtree_scores[parent] += score
            if score > best_child_score[parent]:
                best_child[parent], best_child_score[parent] = node, score
    is_selected = [True] * len(parents)
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[parent] and (
            subtree_scores[node] > 0 or best_child[parent] == node
        )
    return np.array(is_selected, bool)


def _fit_model(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    features, labels = zip(
        *map(_build_training_data, batched(examples, _PAGES_PER_BATCH))
    )
    return fit_boosted_trees(np.hstack(features), np.hstack(labels))


def _build_training_data(
    examples: Sequence[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and labels. A node is positive if its subtree contains a main text block."""
    forest = parse_pages(html for html, _ in examples)
    roots = np.unique(forest.root).tolist()
    main_blocks_by_root = {
        root: set(text.split(BLOCK_SEPARATOR))
        for root, (_, text) in zip(roots, examples)
    }
    is_main = [
        text in main_blocks_by_root[root]
        for text, root in zip(forest.texts, forest.root.tolist())
    ]
    return (
        extract_node_features(forest),
        compute_subtree_sums(forest, np.array(is_main) & (forest.chars > 0)) > 0,
    )
