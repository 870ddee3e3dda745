"""Vectorized DOM node features for batches of pages."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglake.llm.arrays import lengths_to_offsets
from loglake.llm.html.dom import HINT_WORDS, FLAGS, Nodes, flag_mask

_BOILERPLATE_HINTS = (*(hint for hint in HINT_WORDS if hint != "content"), "hidden")
_LANDMARKS = ("<article>", "<main>", "<h1>", "content")
_MIN_BODY_LENGTH = 250


class Forest:
    """Vectorized aggregations and ancestor lookups over the DOM trees of a batch of pages."""

    def __init__(self, nodes: Nodes):
        self.number = np.arange(len(nodes.parent))
        self.is_root = np.array(nodes.parent) < 0
        self.parent = np.where(self.is_root, self.number, nodes.parent)
        self.root = np.maximum.accumulate(self.number * self.is_root)
        self.end = np.array(nodes.end)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return (
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        ).cumsum()

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), falling back to its root."""
        ancestors = np.where(flags, self.number, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def greatest(self, values: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value among nodes with the same ``group`` node."""
        group_max = np.zeros(len(values), values.dtype)
        np.maximum.at(group_max, group, values)
        return group_max[group]


def node_features(nodes: Nodes) -> np.ndarray:
    """Return one row per node with text density, position, sibling and attribute token features."""
    builder = _FeatureBuilder(nodes)
    columns = chain(
        builder.density(), builder.position(), builder.siblings(), builder.tokens()
    )
    return np.array([column.astype(np.float32) for column in columns]).T


class _FeatureBuilder:
    """Generates feature columns for a batch of pages, with one method per feature group."""

    def __init__(self, nodes: Nodes):
        self._nodes = nodes
        self._marks = np.array(nodes.marks)
        self._forest = forest = Forest(nodes)
        self._texts = pa.array(nodes.text, pa.large_string())
        self._own_chars = pc.utf8_length(self._texts).to_numpy()
        self._is_text = self._own_chars > 0
        self._chars, self._blocks = forest.below(self._own_chars), forest.below(
            self._is_text
        )
        self._page_share = _safe_ratio(self._chars, self._chars[forest.root])
        self._depth = forest.above(~forest.is_root)
        # A node's section is its nearest ancestor with more than one text block.
        self._section = forest.nearest(self._blocks > 1)[forest.parent]

    def density(self) -> Iterator[np.ndarray]:
        """Yield text length and density features for each node's subtree and section."""
        forest = self._forest
        chars = self._chars
        section = self._section
        link_chars = np.array(self._nodes.link_chars)
        punctuation_counts = sum(
            pc.count_substring(self._texts, char).to_numpy() for char in ".,"
        )
        yield self._is_text
        yield from (
            _safe_ratio(forest.below(punctuation_counts), chars),
            _safe_ratio(chars, chars[section]),
        )
        for column in (
            chars,
            self._blocks,
            self._page_share,
            _safe_ratio(forest.below(link_chars), chars),
            _safe_ratio(chars, forest.end - forest.number),
            forest.below(np.array(self._nodes.controls)),
            forest.below(self._has("<h1>")) > 0,
        ):
            yield from (column, column[section])
        # The element with the most non-link text in its own paragraphs is usually the article body.
        prose_chars = np.bincount(section, self._own_chars - link_chars, len(chars))
        page_max = forest.greatest(prose_chars, forest.root)
        is_body = (prose_chars == page_max) & (prose_chars > 0)
        yield from (
            _safe_ratio(prose_chars, page_max)[section],
            forest.above(is_body),
            forest.below(is_body),
        )

    def position(self) -> Iterator[np.ndarray]:
        """Yield features for each node's position in its page and relative to the headline."""
        forest = self._forest
        blocks_before = self._forest.before(self._is_text)
        is_headline_container = np.zeros(len(blocks_before), bool)
        is_headline_container[
            forest.nearest(self._chars > _MIN_BODY_LENGTH)[self._has("<h1>")]
        ] = True
        yield self._depth
        yield _safe_ratio(forest.before(self._own_chars), self._chars[forest.root])
        yield from (
            blocks_before,
            self._blocks[forest.root] - blocks_before - self._blocks,
        )
        yield from (
            forest.before(self._has("<h1>")),
            forest.above(is_headline_container),
        )

    def siblings(self) -> Iterator[np.ndarray]:
        """Yield sibling features. Repeated siblings of the same shape suggest comments or teasers."""
        forest = self._forest
        chars = self._chars
        parent = self._forest.parent
        shape_ids = pa.array(self._nodes.shape).dictionary_encode().indices.to_numpy()
        _, group_ids, counts = np.unique(
            parent << 32 | shape_ids, return_inverse=True, return_counts=True
        )
        group_sizes = counts[group_ids]
        yield np.bincount(parent, ~forest.is_root)[parent]
        yield from (group_sizes, np.bincount(group_ids, chars)[group_ids] / group_sizes)
        yield _safe_ratio(chars, forest.greatest(chars * ~forest.is_root, parent))
        yield _safe_ratio(forest.number - parent, forest.end[parent] - parent)
        yield forest.above((group_sizes > 1) & (self._blocks > 1))

    def tokens(self) -> Iterator[np.ndarray]:
        """Yield tag and attribute hints for each node and its ancestors, with reliability features.

        Hints can be misleading: a wrapper around the whole page may have the class ``has-sidebar``.
        """
        forest, depth = self._forest, self._depth
        boilerplate = forest.nearest(self._has(*_BOILERPLATE_HINTS))
        content, article = (
            forest.nearest(self._has(name)) for name in ("content", "<article>")
        )
        yield from (depth - depth[boilerplate], depth[boilerplate] - depth[content])
        yield from (self._page_share[boilerplate], self._page_share[article])
        for name in _LANDMARKS:
            has_landmark = forest.below(self._has(name)) > 0
            yield from (
                has_landmark,
                has_landmark[boilerplate],
                has_landmark[forest.root],
            )
        yield (forest.below(self._has("<h1>")) > 0)[article]
        element = np.where(self._is_text, forest.parent, forest.number)
        for flags in chain(map(self._has, FLAGS), [self._has(*_BOILERPLATE_HINTS)]):
            yield from (flags[element], forest.above(flags))

    def _has(self, *flag_names: str) -> np.ndarray:
        return self._marks & flag_mask(*flag_names) > 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
