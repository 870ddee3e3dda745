"""An exact self-join of 64-bit fingerprints by Hamming distance, planned by ``pigeonhole``."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from loglake.llm import pigeonhole
from loglake.llm.arrays import (
    bounded_slices,
    flatten_lists,
    parent_indices,
    local_indices,
)
from loglake.llm.components import linked_groups, spanning_edges
from loglake.llm.pigeonhole import (
    BITS,
    SLICE_BITS,
    CandidateEstimator,
    unpack_bits,
    project_bits,
)
from loglake.llm.workers import map_batches
from loglake.operators.joins import skew_aware_join
from loglake.session import staged

# Buckets are split into blocks of about this many fingerprints, which are compared pairwise.
BLOCK_SIZE = 512
# Block pairs with at most this many candidate pairs are prefiltered in the join itself.
_SMALL_PAIR_COUNT = 256
_PAIRS_PER_BATCH = 1_000_000


def hamming_components(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the connected components of distinct ``fingerprint`` longs.

    Two fingerprints match if they differ in at most ``max_distance`` bits. Returns each matched
    ``node`` and its ``component``, identified by the component's minimum fingerprint.
    """
    count = fingerprints_df.count()
    if not count:
        return fingerprints_df.select("fingerprint", "fingerprint").toDF(
            "node", "component"
        )
    estimators = _plan_partitions(fingerprints_df, count, max_distance)
    with staged(
        _blocks(_build_index_entries(fingerprints_df, estimators), block_size)
    ) as blocks_df:
        widths = [len(estimator.partition) for estimator in estimators]
        return linked_groups(
            _verify_candidates(
                _probe_blocks(blocks_df, widths, max_distance), max_distance
            )
        )


def _plan_partitions(
    fingerprints_df: DataFrame, count: int, max_distance: int
) -> list[CandidateEstimator]:
    """Choose the bit partitions and build their estimators from statistics over all fingerprints."""

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        return bits.T.astype(np.float64) @ bits

    cooccurrence = _sum_batch_counts(fingerprints_df, count_bit_pairs).reshape(
        BITS, BITS
    )
    num_partitions = pigeonhole.partition_count(count, max_distance)
    partitions = pigeonhole.group_correlated_bits(cooccurrence, count, num_partitions)
    partition_slices = [
        pigeonhole.slice_partition(partition) for partition in partitions
    ]

    def count_slice_values(bits: np.ndarray) -> np.ndarray:
        slice_values = [
            project_bits(bits, columns)
            for slices in partition_slices
            for columns in slices
        ]
        return np.stack(
            [np.bincount(values, minlength=1 << SLICE_BITS) for values in slice_values]
        )

    histograms = iter(
        _sum_batch_counts(fingerprints_df, count_slice_values).reshape(
            -1, 1 << SLICE_BITS
        )
    )
    return [
        CandidateEstimator(partition, [next(histograms) for _ in slices], max_distance)
        for partition, slices in zip(partitions, partition_slices)
    ]


def _sum_batch_counts(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bits and return the flattened sum of its fixed-size results."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.ravel(
            sum(
                count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            )
        )
        yield [np.arange(len(total)), total]

    counts_df = map_batches(
        fingerprints_df.select("fingerprint"), count_batches, "cell int, n long"
    )
    totals = counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return totals.sort_by("cell")["n"].to_numpy()


def _build_index_entries(
    fingerprints_df: DataFrame, estimators: list[CandidateEstimator]
) -> DataFrame:
    """Return the ``bucket`` and search ``threshold`` for each fingerprint and bit partition."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            bits = unpack_bits(batch["fingerprint"].to_numpy())
            thresholds = pigeonhole.allocate_thresholds(
                [estimator.costs(bits) for estimator in estimators]
            )
            for part, estimator in enumerate(estimators):
                bucket = project_bits(bits, estimator.partition)
                yield [
                    np.full(len(bits), part),
                    bucket,
                    batch["fingerprint"],
                    thresholds[:, part],
                ]

    schema = "part int, bucket long, fingerprint long, threshold int"
    return map_batches(fingerprints_df.select("fingerprint"), index_batches, schema)


def _blocks(entries_df: DataFrame, block_size: int) -> DataFrame:
    """Salt each bucket into blocks of about ``block_size`` entries and collect their ``members``."""
    bucket_keys = ["part", "bucket"]
    sizes_df = entries_df.groupBy(bucket_keys).agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    salt = pmod(xxhash64("fingerprint"), col("blocks")).alias("block")
    members = collect_list(struct("fingerprint", "threshold")).alias("members")
    return (
        skew_aware_join(entries_df, sizes_df, bucket_keys)
        .groupBy(*bucket_keys, salt)
        .agg(members)
    )


def _probe_blocks(
    blocks_df: DataFrame, widths: list[int], max_distance: int
) -> DataFrame:
    """Join each block's queries (``seekers``) to the ``targets`` of all blocks in their search radius."""
    radius = array_max("members.threshold")
    masks = [
        {"part": part, "apart": distance, "mask": mask}
        for distance in range(blocks_df.agg(F.max(radius)).first()[0] + 1)
        for part, width in enumerate(widths)
        for mask in pigeonhole.flip_masks(width, distance)
    ]
    masks_df = broadcast(
        blocks_df.sparkSession.createDataFrame(pa.Table.from_pylist(masks))
    )
    queries = F.filter("members", lambda member: member["threshold"] >= col("apart"))
    probes_df = (
        blocks_df.filter(radius >= 0)
        .withColumn("apart", explode(sequence(lit(0), radius)))
        .select("part", "bucket", "apart", queries["fingerprint"].alias("seekers"))
        .join(masks_df, ["part", "apart"])
        .select(
            "part", col("bucket").bitwiseXOR(col("mask")).alias("bucket"), "seekers"
        )
    )

    def has_match(query: Column) -> Column:
        def is_match(target: Column) -> Column:
            return (query < target) & (
                bit_count(query.bitwiseXOR(target)) <= max_distance
            )

        return exists("targets", is_match)

    targets_df = blocks_df.select(
        "part", "bucket", col("members.fingerprint").alias("targets")
    )
    is_large = size("seekers") * size("targets") > _SMALL_PAIR_COUNT
    tiles_df = probes_df.join(targets_df, ["part", "bucket"]).filter(
        is_large | exists("seekers", has_match)
    )
    return tiles_df.select("seekers", "targets").repartition(
        array_min("seekers"), array_min("targets")
    )


def _verify_candidates(tiles_df: DataFrame, max_distance: int) -> DataFrame:
    """Check each candidate pair's Hamming distance and return spanning edges for the matches."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            query_counts, target_counts = (
                column.value_lengths().to_numpy() for column in batch.columns
            )
            for chunk in bounded_slices(query_counts * target_counts, _PAIRS_PER_BATCH):
                queries, query_offsets = flatten_lists(batch["seekers"][chunk])
                targets, target_offsets = flatten_lists(batch["targets"][chunk])
                pair_counts = query_counts[chunk] * target_counts[chunk]
                tile_indices = parent_indices(pair_counts)
                row, column = np.divmod(
                    local_indices(pair_counts), target_counts[chunk][tile_indices]
                )
                left = query_offsets[tile_indices] + row
                right = target_offsets[tile_indices] + column
                differing_bits = (queries[left] ^ targets[right]).view(np.uint64)
                is_match = np.bitwise_count(differing_bits) <= max_distance
                nodes = np.concatenate([queries, targets])
                yield spanning_edges(
                    nodes, left[is_match], len(queries) + right[is_match]
                )

    return map_batches(tiles_df, verify_batches, "node long, root long")
