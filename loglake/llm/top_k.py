"""Exact top-k search with coarse-to-fine pruning on segment means and standard deviations.

For two vectors split into the same segments, the squared distance is at least the sum over segments
of ``length * ((difference of means)**2 + (difference of deviations)**2)``, and the bound tightens as
the segments shrink (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear
Embedding", 2012). The statistics preserve a vector's norm, so this lower bound on the distance also
gives an upper bound on the inner product.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from loglake.llm.arrays import to_padded_matrix, local_indices
from loglake.llm.vectors import (
    get_count_and_dimension,
    select_ids_and_vectors,
    is_valid_vector,
)
from loglake.llm.workers import prepare_workers

METRICS = ("inner_product", "euclidean")

# Above this limit, each task processes several block pairs sequentially.
_MAX_TASKS = 100_000
_CANDIDATES_PER_BATCH = 1024
_COMPONENTS_PER_BATCH = 1 << 17
# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-10


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_own: bool = False,
    query_block: int = 2048,
    corpus_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product or the negative squared Euclidean distance. It is an exact long if both inputs have
    integer embeddings, and otherwise a double. Ties go to the smaller id. With ``exclude_own`` a
    query does not match its own id. Each task compares one query block with one corpus block.

    Null ids, null vectors, vectors with a null or non-finite component and vectors large enough to
    overflow a score are dropped. Shorter vectors are zero-padded, and rows are deduplicated.
    Different vectors with the same id are separate candidates; as queries, their matches are ranked
    together. A query with fewer than ``k`` candidates returns fewer rows, possibly none.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    queries, corpus = select_ids_and_vectors(queries), select_ids_and_vectors(corpus)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, corpus = (
        _filter_scorable_vectors(df, score_type, metric) for df in (queries, corpus)
    )
    (query_count, corpus_count), dimensions = zip(
        get_count_and_dimension(queries), get_count_and_dimension(corpus)
    )
    num_query_blocks = math.ceil(query_count / query_block) or 1
    num_corpus_blocks = math.ceil(corpus_count / corpus_block) or 1
    tiles = _assign_and_replicate_blocks(
        queries, num_query_blocks, num_corpus_blocks, True
    ).unionByName(
        _assign_and_replicate_blocks(corpus, num_corpus_blocks, num_query_blocks, False)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile_queries = _VectorBlock(tile.filter(tile["is_query"]), max(dimensions))
        tile_corpus = _VectorBlock(
            tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id"), max(dimensions)
        )
        query_idx, corpus_idx, scores = _search_top_k(
            tile_queries, tile_corpus, k, metric == "euclidean", exclude_own
        )
        return pa.table(
            {
                "query_id": tile_queries.ids[query_idx],
                "vec_id": tile_corpus.ids[corpus_idx],
                "score": scores,
            }
        )

    prepare_workers(corpus.sparkSession)
    matches = (
        tiles.repartition(
            min(num_query_blocks * num_corpus_blocks, _MAX_TASKS),
            "query_block",
            "corpus_block",
        )
        .groupBy("query_block", "corpus_block")
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def segment_statistics(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row's segment means and standard deviations for decreasing segment lengths.

    Values are scaled by ``sqrt(length)``, so the distance between two rows is the lower bound.
    """
    length = max(2, 2 ** (matrix.shape[1] - 1).bit_length() // 4)
    padded = np.pad(matrix.astype(np.float64), ((0, 0), (0, -matrix.shape[1] % length)))
    while True:
        segments = padded.reshape(len(padded), padded.shape[1] // length, length)
        yield math.sqrt(length) * np.hstack(
            [segments.mean(axis=2), segments.std(axis=2)]
        )
        if length == 2:
            return
        length = max(2, length // 4)


class _VectorBlock:
    """A tile's query or corpus vectors, with their squared norms and segment statistics."""

    def __init__(self, rows: pa.Table, dimension: int):
        dtype = rows.schema.field("embedding").type.value_type.to_pandas_dtype()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = to_padded_matrix(rows["embedding"], dimension, dtype)
        self.squares = (self.vectors**2).sum(axis=1)
        self.levels = list(segment_statistics(self.vectors))


def _filter_scorable_vectors(rows: DataFrame, number: str, metric: str) -> DataFrame:
    limit = (2.0**63 if number == "long" else 2.0**1020) / (
        4 if metric == "euclidean" else 1
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = rows.where(
        is_valid_vector() & (squared_norm < limit * (1 - _BOUND_TOLERANCE))
    ).distinct()
    return valid_df.withColumn("embedding", col("embedding").cast(f"array<{number}>"))


def _assign_and_replicate_blocks(
    rows: DataFrame, blocks: int, other_blocks: int, is_query: bool
) -> DataFrame:
    """Hash each row to a block and replicate it for every block on the other side."""
    block_col, other_block_col = (
        ("query_block", "corpus_block") if is_query else ("corpus_block", "query_block")
    )
    return rows.select(
        "*",
        lit(is_query).alias("is_query"),
        pmod(F.hash("vec_id", "embedding"), lit(blocks)).alias(block_col),
        explode(sequence(lit(0), lit(other_blocks - 1))).alias(other_block_col),
    )


def _search_top_k(
    asking: _VectorBlock,
    offered: _VectorBlock,
    k: int,
    euclidean: bool,
    exclude_own: bool,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, corpus indices and scores of each query's top ``k`` matches.

    Candidate batches start small and grow, so each query quickly gets a k-th best score to use as
    its pruning threshold.
    """
    best = np.empty(0, int), np.empty(0, int), np.empty(0, asking.vectors.dtype)
    thresholds = np.full(len(asking.ids), -np.inf)
    start = 0
    while start < len(offered.ids):
        stop = min(
            start + min(max(start, k + 1), _CANDIDATES_PER_BATCH), len(offered.ids)
        )
        query_idx, corpus_idx = _prune_candidates(
            asking, offered, np.arange(start, stop), thresholds, euclidean
        )
        scores = _exact_scores(asking, offered, query_idx, corpus_idx, euclidean)
        is_eligible = scores >= thresholds[query_idx]
        if exclude_own:
            is_eligible &= asking.ids[query_idx] != offered.ids[corpus_idx]
        query_idx, corpus_idx, scores = (
            np.concatenate([old, new[is_eligible]])
            for old, new in zip(best, (query_idx, corpus_idx, scores))
        )
        order = np.lexsort((corpus_idx, -scores, query_idx))
        rank = local_indices(np.bincount(query_idx))
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        best = query_idx[top_idx], corpus_idx[top_idx], scores[top_idx]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        start = stop
    return best


def _prune_candidates(
    asking: _VectorBlock,
    offered: _VectorBlock,
    rows: np.ndarray,
    thresholds: np.ndarray,
    euclidean: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound meets the query's threshold at every resolution."""
    # Squared distance is |a|^2 + |b|^2 - 2 * dot(a, b), so both metrics bound the inner product.
    norm_weight = (0.5 if euclidean else 0.0) - _BOUND_TOLERANCE
    adjusted_thresholds = (
        thresholds / 2 if euclidean else thresholds
    ) + norm_weight * asking.squares
    queries = np.arange(len(thresholds))
    candidate_mask = np.ones((len(queries), len(rows)), bool)
    for query_level, row_level in zip(asking.levels, offered.levels):
        bound = query_level[queries] @ row_level[rows].T
        bound -= norm_weight * offered.squares[rows]
        candidate_mask &= bound >= adjusted_thresholds[queries, None]
        query_mask = candidate_mask.any(axis=1)
        row_mask = candidate_mask.any(axis=0)
        queries = queries[query_mask]
        rows = rows[row_mask]
        candidate_mask = candidate_mask[query_mask].compress(row_mask, axis=1)
    query_idx, row_idx = np.nonzero(candidate_mask)
    return queries[query_idx], rows[row_idx]


def _exact_scores(
    asking: _VectorBlock,
    offered: _VectorBlock,
    query: np.ndarray,
    row: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    products = np.empty(len(query), asking.vectors.dtype)
    batch_size = max(1, _COMPONENTS_PER_BATCH // asking.vectors.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(query), batch_size)
    ):
        pairs = asking.vectors[query[batch]], offered.vectors[row[batch]]
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return (
        2 * products - asking.squares[query] - offered.squares[row]
        if euclidean
        else products
    )
