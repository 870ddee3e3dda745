"""Main-text extraction: score DOM nodes with boosted trees, then jointly decode each page's labels."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from loglake.llm.arrays import byte_slices
from loglake.llm.boosting import BoostedTrees, fit_boosted_trees
from loglake.llm.html.dom import Nodes, parse_pages
from loglake.llm.html.features import Forest, node_features
from loglake.llm.html.layouts import generate_example_pages
from loglake.llm.workers import prepare_workers

# Bytes of HTML per batch, sized so that the features fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 19


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None
) -> DataFrame:
    """Add a ``text`` column with the main content of the full page in ``html``, without boilerplate.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles, markup and
    reader comments are removed. Character references are decoded and whitespace within a block is
    collapsed to one space. Blocks, which also end at ``<br>``, are joined in order with newlines.

    Null pages, empty pages and pages without main text produce an empty string. Malformed markup is
    repaired, and page length and depth are not limited. The result depends only on ``html``, so
    duplicate rows are allowed. All rows and columns are preserved, except that an existing ``text``
    column is overwritten. No shuffle is required.
    """
    extractor = model or default_extractor()
    prepare_workers(pages_df.sparkSession)

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        chunks = byte_slices(html, _BYTES_PER_BATCH)
        texts = [
            text
            for chunk in chunks
            for text in extract_page_texts(html[chunk].to_pylist(), extractor)
        ]
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", main_text(col("html").cast("string")))


def fit_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> BoostedTrees:
    """Fit a model on a deterministic sample of at most ``max_pages`` rows of ``html`` and ``text``."""
    training_df = labelled_df.select("html", "text").dropna()
    return fit_on_examples(
        training_df.orderBy(xxhash64("html")).limit(max_pages).toLocalIterator()
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return a model fitted on synthetic layouts. Fitting takes a few seconds, once per process."""
    return fit_on_examples(generate_example_pages(2000))


def fit_on_examples(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    """Fit a model on (HTML, main text) pairs to predict whether a node's subtree contains main text."""
    features, labels = [], []
    for batch in batched(examples, 100):
        nodes = parse_pages(html for html, _ in batch)
        main_blocks, forest = [
            set(text.split("\n")) - {""} for _, text in batch
        ], Forest(nodes)
        page_ids = forest.is_root.cumsum() - 1
        is_main = np.array(
            [
                text in main_blocks[page_id]
                for text, page_id in zip(nodes.text, page_ids)
            ]
        )
        features.append(np.ascontiguousarray(node_features(nodes)))
        labels.append(forest.below(is_main) > 0)
    if not features:
        raise ValueError("there are no labelled pages")
    feature_matrix = np.concatenate(features)
    return fit_boosted_trees(
        feature_matrix, np.concatenate(labels), trees=70, depth=6, row_share=0.25
    )


def extract_page_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Return the main text of each page. Requires at least one page."""
    nodes = parse_pages(pages)
    selected = choose_nodes(nodes, model.log_odds(node_features(nodes)))
    blocks_by_page: list[list[str]] = []
    for parent, text, is_selected in zip(nodes.parent, nodes.text, selected):
        if parent < 0:
            blocks_by_page.append([])
        elif text and is_selected:
            blocks_by_page[-1].append(text)
    return ["\n".join(blocks) for blocks in blocks_by_page]


def choose_nodes(nodes: Nodes, log_odds: np.ndarray) -> list[bool]:
    """Return the most likely node selection that satisfies the tree constraints.

    A node can only be selected if its parent is, and a selected element must have a selected child.
    A bottom-up pass computes each subtree's best score, and a top-down pass recovers the selection.
    """
    scores = log_odds.tolist()
    child_gain = [0.0] * len(scores)
    best_score = [-np.inf] * len(scores)
    best_child = [-1] * len(scores)
    for node in reversed(range(len(scores))):
        if not nodes.text[node]:
            scores[node] += child_gain[node] or best_score[node]
        if (parent := nodes.parent[node]) >= 0:
            child_gain[parent] += max(scores[node], 0.0)
            if scores[node] >= best_score[parent]:
                best_score[parent], best_child[parent] = scores[node], node
    selected: list[bool] = []
    for node, parent in enumerate(nodes.parent):
        has_positive_score = scores[node] > 0
        is_best_child = parent >= 0 and best_child[parent] == node
        selected.append(
            (has_positive_score or is_best_child) and (parent < 0 or selected[parent])
        )
    return selected
