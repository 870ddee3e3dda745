"""Random-projection spill trees over unit vectors.

Each node splits its vectors along a random direction (Dasgupta and Freund, 2008), and those close
to the split go to both children (Liu et al., 2004). All nodes at a level share one direction, so
a tree of any depth is compact and routes a batch with a single matrix multiplication.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from loglake.llm.arrays import lengths_to_offsets

# Approximate number of sample vectors a node needs to get its own split points.
_SAMPLE_PER_NODE = 32
_TRIAL_PAIRS = 8192


@dataclass(frozen=True)
class SpillTree:
    """A tree with one projection direction per level and lower and upper spill bounds per node.

    At levels with too few samples per node, all nodes share one pair of split points.
    """

    directions: np.ndarray
    splits: list[np.ndarray]

    def route(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each row to one or more leaves and return the row and leaf indices."""
        rows = np.arange(len(unit_vectors))
        nodes = np.zeros(len(unit_vectors), np.int64)
        for projections, splits in zip(
            _project(unit_vectors, self.directions), self.splits
        ):
            rows, nodes = _route_to_children(rows, nodes, projections[rows], splits)
        return rows, nodes


def normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def build_forest(
    sample: np.ndarray,
    target_leaves: float,
    min_cosine: float,
    spill: float,
    miss_rate: float,
    seed: int,
) -> list[SpillTree]:
    """Build trees from ``sample`` whose leaves each hold about ``1 / target_leaves`` of the data.

    Trial pairs are generated from the sample at exactly ``min_cosine``, the worst case for recall.
    Trees are added until the fraction of pairs that share no leaf is at most ``miss_rate``.
    """
    rng = np.random.default_rng(seed)
    # Typical distance between the projections of two vectors at the similarity threshold.
    gap = math.sqrt(2 - 2 * min_cosine)
    child_fraction = NormalDist().cdf(spill * gap)
    depth = max(0, math.ceil(math.log(target_leaves) / -math.log(child_fraction)))
    left = sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]
    noise = rng.standard_normal(left.shape)
    orthogonal = normalize_vectors(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    right = normalize_vectors(
        min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
    )
    forest = []
    while len(left) > miss_rate * _TRIAL_PAIRS:
        directions = rng.standard_normal((depth, sample.shape[1]))
        forest.append(tree := _build_tree(sample, directions, gap, spill))
        assignments = (
            leaf * _TRIAL_PAIRS + pair for pair, leaf in map(tree.route, (left, right))
        )
        matched = np.intersect1d(*assignments) % _TRIAL_PAIRS
        left, right = np.delete(left, matched, axis=0), np.delete(
            right, matched, axis=0
        )
    return forest


def _build_tree(
    sample: np.ndarray, directions: np.ndarray, gap: float, spill: float
) -> SpillTree:
    rows = np.arange(len(sample))
    nodes = np.zeros(len(sample), np.int64)
    splits = []
    for level, projections in enumerate(_project(sample, directions)):
        points = _find_split_points(np.sort(projections), gap, spill)[None]
        if len(sample) >> level >= _SAMPLE_PER_NODE:
            values = projections[rows]
            sizes = np.bincount(nodes, minlength=1 << level)
            per_node = np.split(
                values[np.lexsort((values, nodes))], lengths_to_offsets(sizes)[1:-1]
            )
            points = np.array(
                [
                    (
                        _find_split_points(node_values, gap, spill)
                        if len(node_values)
                        else points[0]
                    )
                    for node_values in per_node
                ]
            )
            rows, nodes = _route_to_children(rows, nodes, values, points)
        splits.append(points)
    return SpillTree(directions, splits)


def _find_split_points(
    sorted_values: np.ndarray, gap: float, spill: float
) -> np.ndarray:
    """Find spill bounds that minimise candidate pairs while separating few near neighbours.

    The split is near the median unless a dense cluster lies there. Splitting a cluster would lose
    its matches, so the split is placed beside it, and a node with a single cluster is not split.
    """

    def cdf(shift: float) -> np.ndarray:
        return np.searchsorted(sorted_values, sorted_values + shift, "right") / len(
            sorted_values
        )

    margin = spill * gap
    costs = cdf(margin) ** 2 + (1 - cdf(-margin)) ** 2 + (cdf(gap) - cdf(-gap)) ** 2 / 2
    midpoint = sorted_values[costs.argmin()] if costs.min() < 1 else np.inf
    return midpoint + np.array([-margin, margin])


def _project(unit_vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project vectors onto each direction. Unlike BLAS, results are bit-identical in any batch."""
    return np.einsum("lj,ij->li", directions, unit_vectors)


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    low, high = splits[nodes % len(splits)].T
    left, right = values <= high, values > low
    children = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
    return np.concatenate([rows[left], rows[right]]), children
