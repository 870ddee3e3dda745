"""Near-duplicate detection for embeddings, using cosine similarity and a random-projection forest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from loglake.llm.arrays import lengths_to_offsets, to_padded_matrix
from loglake.llm.components import linked_groups, spanning_edges
from loglake.llm.projection_forest import SpillTree, build_forest, normalize_vectors
from loglake.llm.vectors import (
    get_count_and_dimension,
    select_ids_and_vectors,
    is_valid_vector,
)
from loglake.llm.workers import map_batches
from loglake.operators.joins import broadcast_if_few, skew_aware_join
from loglake.session import materialize, materialize_and_aggregate

# A distinct vector is keyed by the minimum id of its duplicates plus a hash, since ids may repeat.
_VECTOR_KEY = ["first_id", "digest"]
_MATCHES_SCHEMA = "first_id long, digest long, links long, root long"
# Leaf ids store the tree index in the high bits, so leaves sort by tree.
_TREE_SHIFT = 48


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.9,
    leaf_size: int = 768,
    spill: float = 0.2,
    miss_rate: float = 0.001,
    sample_size: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows match if they share a leaf in any tree and their double-precision cosine similarity is
    at least ``min_cosine``. The false negative rate is about ``miss_rate`` at that threshold and
    lower above it. ``n_links`` counts a row's direct matches, ``component_id`` is the minimum id in
    its connected component, and rows with that id are kept. Split points are fitted on at most
    ``sample_size`` vectors, then all vectors are assigned to leaves. A vector spills into both
    children if its distance to the split is below ``spill`` times the typical projected distance of
    a pair at the threshold. Identical vectors are deduplicated before comparison, and oversized
    leaves are compared exhaustively, in blocks.

    Null, empty and zero vectors, and vectors with a null or non-finite element, never match. Rows
    with a null id never match, have no component and are not kept. Shorter vectors are zero-padded.
    Duplicate rows match each other, and rows with the same id belong to the same component.
    Empty input produces empty output, and extra columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 <= spill < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine, spill and miss_rate must lie between 0 and 1")
    input_df = select_ids_and_vectors(vectors_df)
    is_comparable = is_valid_vector() & exists("embedding", lambda x: x != 0)
    distinct_df = materialize(
        input_df.filter(is_comparable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("digest", xxhash64("embedding"))
    )
    count, dimension = get_count_and_dimension(distinct_df)
    trees: list[SpillTree] = []
    if count:
        sample = distinct_df.orderBy("digest").limit(sample_size).toArrow()["embedding"]
        unit_vectors = normalize_vectors(_to_scaled_matrix(sample, dimension))
        trees = build_forest(
            unit_vectors, count / leaf_size, min_cosine, spill, miss_rate, seed
        )
    forest_bc = input_df.sparkSession.sparkContext.broadcast(trees)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, forest_bc.value, dimension, min_cosine)

    tiles_df = _build_tiles(
        _assign_leaves(distinct_df, forest_bc, dimension), 3 * leaf_size // 2
    )
    matches_df = materialize(
        tiles_df.groupBy("leaf", "low", "high").applyInArrow(compare, _MATCHES_SCHEMA)
    )
    members_df = materialize(
        input_df.filter(is_comparable)
        .join(distinct_df, "embedding")
        .unionByName(input_df.filter(~is_comparable), allowMissingColumns=True)
        .drop("embedding")
    )
    return _assign_components(members_df, matches_df)


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert to float64, scaling each row by a power of two to avoid overflow and preserve cosines."""
    matrix = to_padded_matrix(vectors, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_leaves(
    distinct_df: DataFrame, forest_bc: Broadcast, dimension: int
) -> DataFrame:
    """Return one row for each vector and each ``leaf`` it is routed to."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            unit_vectors = normalize_vectors(
                _to_scaled_matrix(batch["embedding"], dimension)
            )
            rows, leaves = zip(*(tree.route(unit_vectors) for tree in forest_bc.value))
            leaves = np.concatenate(
                [leaf_ids + (i << _TREE_SHIFT) for i, leaf_ids in enumerate(leaves)]
            )
            rows = np.concatenate(rows)
            leaves_by_row = (
                lengths_to_offsets(np.bincount(rows)),
                leaves[np.argsort(rows)],
            )
            yield [*batch.columns, pa.LargeListArray.from_arrays(*leaves_by_row)]

    routed_df = map_batches(
        distinct_df, route_batches, f"{distinct_df.schema.toDDL()}, leaf array<long>"
    )
    return routed_df.withColumn("leaf", explode("leaf"))


def _build_tiles(assignments_df: DataFrame, block_size: int) -> DataFrame:
    """Salt oversized leaves into blocks and build one tile per (``low``, ``high``) block pair."""
    sizes_df = assignments_df.groupBy("leaf").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    oversized_df, count = materialize_and_aggregate(
        sizes_df.filter(col("blocks") > 1), F.count("*")
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        assignments_df.join(broadcast_if_few(oversized_df, count), "leaf", "left")
        .withColumn("block", pmod("digest", num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _compare_tile(
    tile: pa.Table, forest: list[SpillTree], dimension: int, min_cosine: float
) -> pa.Table:
    """Return the match count and component ``root`` of each vector with new matches in this tile."""
    leaf, low, high = (tile[name][0].as_py() for name in ("leaf", "low", "high"))
    ids, digests, copies, block = (
        tile[name].to_numpy() for name in [*_VECTOR_KEY, "copies", "block"]
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    matrix = _to_scaled_matrix(tile["embedding"], dimension)
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix[left] @ matrix[right].T
    cosines /= np.outer(norms[left], norms[right])
    is_match = (
        np.triu(cosines >= min_cosine, 1) if low == high else cosines >= min_cosine
    )
    left, right = _deduplicate_edges_by_leaf(
        leaf, is_match, left, right, normalize_vectors(matrix), forest
    )

    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    root_by_id = dict(zip(*spanning_edges(ids, left, right)))
    matched_rows = np.flatnonzero(degrees)
    roots = np.array(
        [root_by_id.get(vec_id, vec_id) for vec_id in ids[matched_rows]], np.int64
    )
    columns = (
        ids[matched_rows],
        digests[matched_rows],
        degrees[matched_rows].astype(np.int64),
        roots,
    )
    return pa.table(columns, names=[*_VECTOR_KEY, "links", "root"])


def _deduplicate_edges_by_leaf(
    leaf: int,
    is_match: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    unit_vectors: np.ndarray,
    forest: list[SpillTree],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of the edges whose vectors share no leaf before ``leaf``.

    Each edge is then counted in exactly one tile, which avoids a shuffle to deduplicate pairs.
    """
    for tree_index, tree in enumerate(forest[: (leaf >> _TREE_SHIFT) + 1]):
        left_mask = is_match.any(axis=1)
        right_mask = is_match.any(axis=0)
        left, right, is_match = (
            left[left_mask],
            right[right_mask],
            is_match[np.ix_(left_mask, right_mask)],
        )
        if not is_match.size:
            break
        assignments = [tree.route(unit_vectors[side]) for side in (left, right)]
        shared_leaves = np.intersect1d(*(leaves for _, leaves in assignments))
        prior_leaves = shared_leaves[shared_leaves + (tree_index << _TREE_SHIFT) < leaf]
        left_incidence, right_incidence = (
            _incidence_matrix(*side, prior_leaves) for side in assignments
        )
        is_match &= left_incidence @ right_incidence.T == 0
    row, column = np.nonzero(is_match)
    return left[row], right[column]


def _incidence_matrix(
    rows: np.ndarray, leaves: np.ndarray, target_leaves: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((rows.max() + 1, len(target_leaves)), np.float32)
    is_target = np.isin(leaves, target_leaves)
    matrix[rows[is_target], np.searchsorted(target_leaves, leaves[is_target])] = 1
    return matrix


def _assign_components(members_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Compute connected components and join each distinct vector's results back to its duplicates."""
    edges_df = members_df.select("vec_id", "first_id").union(
        matches_df.select("root", "first_id")
    )
    components_df = linked_groups(edges_df.filter(col("vec_id") != col("first_id")))
    match_counts_df = matches_df.groupBy(_VECTOR_KEY).agg(F.sum("links").alias("links"))
    component = coalesce("component", "vec_id")
    return (
        skew_aware_join(members_df, match_counts_df, _VECTOR_KEY, "left")
        .join(components_df.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component.alias("component_id"),
            coalesce(component == col("vec_id"), lit(False)).alias("kept"),
        )
    )
