"""Query planning for Hamming distance search using the generalised pigeonhole principle.

Split the 64 bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Two fingerprints within ``distance`` are then within the
threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
This holds for any such allocation, so each fingerprint uses its cheapest: low thresholds (or -1 to
skip the partition) where its bit pattern is common, and high ones where it is rare. Estimation
errors affect only performance, not correctness.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np

BITS = 64
# Maximum width of a partition slice. Counting values per slice keeps histograms small.
SLICE_BITS = 11
# Looking up one bucket costs about as much as verifying this many candidates.
PROBE_COST = 10


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    as_bytes = fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def project_bits(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Pack the bits at ``positions`` into one integer per fingerprint."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def flip_masks(width: int, distance: int) -> list[int]:
    """Return every ``width``-bit mask with exactly ``distance`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for set_bits in combinations(range(width), distance)
    ]


def partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count. Larger corpora need wider partitions and more probes."""

    def estimate_cost(num_partitions: int) -> float:
        allocations = np.array_split(np.arange(distance + 1), num_partitions)
        probes = sum(
            _hamming_ball_size(BITS // num_partitions, len(units) - 1)
            for units in allocations
        )
        return probes * (PROBE_COST + num_fingerprints / 2 ** (BITS // num_partitions))

    return min(range(2, max(2, distance) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[list[int]]:
    """Build evenly sized partitions by greedily adding the bit most correlated with each.

    ``cooccurrence[i, j]`` counts the fingerprints with bits ``i`` and ``j`` set. Concentrating the
    skew in some partitions keeps the others selective, so threshold allocation can favour those.
    """
    mean = np.diag(cooccurrence) / num_fingerprints
    std_product = np.sqrt(np.outer(mean * (1 - mean), mean * (1 - mean)))
    covariance = np.abs(cooccurrence / num_fingerprints - np.outer(mean, mean))
    # A constant bit adds no information, so treat it as perfectly correlated.
    correlation = np.divide(
        covariance, std_product, out=np.ones_like(std_product), where=std_product > 0
    )
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(np.arange(BITS), num_partitions)):
        selected: list[int] = []
        for _ in range(width):
            affinity = correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(selected)
    return partitions


def slice_partition(partition: Sequence[int]) -> list[np.ndarray]:
    """Split a partition into slices of at most ``SLICE_BITS`` bits."""
    return np.array_split(partition, math.ceil(len(partition) / SLICE_BITS))


class CandidateEstimator:
    """Estimates the cost of each threshold in one partition from exact histograms of its slices."""

    def __init__(
        self, partition: Sequence[int], histograms: Sequence[np.ndarray], distance: int
    ):
        self.partition = partition
        self._total = histograms[0].sum()
        self._probes = np.array(
            [
                _hamming_ball_size(len(partition), radius)
                for radius in range(distance + 1)
            ]
        )
        self._shares_at_distance = []
        for positions, histogram in zip(slice_partition(partition), histograms):
            values = np.arange(1 << len(positions))[:, None]
            masks_by_radius = [
                np.array(flip_masks(len(positions), r), int)
                for r in range(distance + 1)
            ]
            counts = np.column_stack(
                [histogram[values ^ masks].sum(axis=1) for masks in masks_by_radius]
            )
            self._shares_at_distance.append(counts / self._total)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate per-fingerprint costs of thresholds -1, 0, ..., assuming independent slices."""
        num_radii = len(self._probes)
        probs = np.eye(1, num_radii).repeat(len(bits), axis=0)
        for positions, table in zip(
            slice_partition(self.partition), self._shares_at_distance
        ):
            slice_probs = table[project_bits(bits, positions)]
            prev_probs = probs
            probs = np.zeros_like(probs)
            for radius in range(num_radii):
                probs[:, radius:] += (
                    slice_probs[:, [radius]] * prev_probs[:, : num_radii - radius]
                )
        costs = self._total * probs.cumsum(axis=1) + PROBE_COST * self._probes
        return np.pad(costs, ((0, 0), (1, 0)))


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the cheapest valid thresholds for each fingerprint, one column per partition.

    ``costs[p][:, u]`` is the cost of threshold ``u - 1`` in partition ``p``. Dynamic programming
    finds the minimum cost of allocating each budget of ``u`` units to each prefix of partitions.
    """
    num_rows, num_budgets = costs[0].shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        totals = np.full((num_rows, num_budgets, num_budgets), np.inf)
        for units in range(num_budgets):
            totals[:, units:, units] = (
                min_costs[:, : num_budgets - units] + partition_costs[:, [units]]
            )
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    remaining = np.full(num_rows, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
