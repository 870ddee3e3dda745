"""Tests that the pruned top-k search returns the same results as a brute-force search."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from loglake.llm import queries
from loglake.llm import top_k as search
from loglake.llm.top_k import segment_statistics, top_k
from tests.llm.samples import vectors, with_conflicting_columns


def make_random_walk_vectors(count: int, width: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((count, width)).cumsum(axis=1)


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_lower_bounds_tighten_without_exceeding_exact_distance(width):
    matrix = make_random_walk_vectors(40, width)
    bounds = [
        ((level[:, None] - level) ** 2).sum(axis=2)
        for level in [*segment_statistics(matrix), matrix]
    ]
    assert (np.diff(bounds, axis=0) >= -1e-9).all()


def test_prunes_most_pairs_of_structured_vectors(monkeypatch):
    pair_counts = []
    exact_scores = search._exact_scores

    def exact_scores_spy(
        query_block, corpus_block, query_indices, row_indices, euclidean
    ):
        pair_counts.append(len(query_indices))
        return exact_scores(
            query_block, corpus_block, query_indices, row_indices, euclidean
        )

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    rows = pa.table(
        {
            "vec_id": np.arange(5000),
            "embedding": list(make_random_walk_vectors(5000, 64)),
        }
    )
    search._search_top_k(
        search._VectorBlock(rows[:50], 64), search._VectorBlock(rows, 64), 5, True, True
    )
    assert sum(pair_counts) < 0.03 * 50 * 5000


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("component", [pa.int32(), pa.float64()])
def test_matches_brute_force_across_blocks_and_ties(spark, metric, component):
    is_integer = component == pa.int32()
    tied_matrix = np.random.default_rng(1).integers(-1, 2, (400, 5))
    matrix = tied_matrix if is_integer else make_random_walk_vectors(400, 20)
    corpus_df = vectors(spark, enumerate(matrix.tolist()), component)
    query_df = corpus_df.filter("vec_id < 30")
    result_df = top_k(
        query_df,
        corpus_df,
        4,
        metric,
        exclude_own=True,
        query_block=16,
        corpus_block=150,
    )
    scores = matrix @ matrix.T
    if metric == "euclidean":
        scores = -((matrix[:, None] - matrix) ** 2).sum(axis=2)
    expected = []
    for query in range(30):
        neighbours = [
            row for row in np.argsort(-scores[query], kind="stable") if row != query
        ][:4]
        for rank, row in enumerate(neighbours, 1):
            expected.append((query, rank, row, pytest.approx(scores[query, row])))
    assert sorted(map(tuple, result_df.collect())) == expected


def test_scores_beyond_double_precision_stay_exact(spark):
    large_vectors = [[2**30, 1], [2**30, 1], [2**30, 2], [2**40, 0]]
    corpus_df = vectors(spark, enumerate(large_vectors), pa.int64())
    actual = top_k(
        corpus_df.filter("vec_id = 0"), corpus_df, 1, exclude_own=True
    ).collect()
    assert list(map(tuple, actual)) == [(0, 1, 2, 2**60 + 2)]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    invalid_vectors = [None, [9.0, None], [float("nan"), 1.0], [float("inf")]]
    invalid_rows = [*enumerate(invalid_vectors, 1), (None, [9.0])]
    valid_rows = [
        (0, [1.0, 1.0]),
        (5, [2.0]),
        (6, []),
        (7, [1.0, 0.0, 5.0]),
        (7, [1.0, 0.0, 5.0]),
    ]
    corpus_df = with_conflicting_columns(vectors(spark, invalid_rows + valid_rows))
    actual = top_k(
        corpus_df.filter("vec_id < 5"), corpus_df, 9, exclude_own=True
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 5, 2.0),
        (0, 2, 7, 1.0),
        (0, 3, 6, 0.0),
    ]
    empty_df = vectors(spark, [])
    assert (
        top_k(empty_df, corpus_df, 1).count()
        == top_k(corpus_df, empty_df, 1).count()
        == 0
    )


def test_query_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/embeddings.parquet").create_view("embeddings")
    result_df = queries.exact_top_k(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = connection.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
