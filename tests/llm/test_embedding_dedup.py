"""Test embedding deduplication for high recall without double counting or false positives."""

from collections import Counter

import numpy as np
import pyarrow as pa

from loglake.llm import queries
from loglake.llm.embedding_dedup import find_near_duplicate_vectors
from loglake.llm.projection_forest import build_forest, normalize_vectors
from tests.llm.samples import (
    label_connected_components,
    vectors,
    with_conflicting_columns,
)


def build_adjacency_matrix(embeddings: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_vectors(embeddings)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(embeddings), dtype=bool)


def deduplicate(spark, embeddings: np.ndarray, **kwargs) -> list:
    vectors_df = vectors(spark, enumerate(embeddings.tolist()), pa.float64())
    return find_near_duplicate_vectors(vectors_df, **kwargs).orderBy("vec_id").collect()


def test_routes_every_vector_with_bounded_spill():
    unit_vectors = normalize_vectors(
        np.random.default_rng(0).standard_normal((20_000, 16))
    )
    forest = build_forest(
        unit_vectors[:2000], 100, min_cosine=0.9, spill=0.1, miss_rate=0.01, seed=0
    )
    assert len(forest) > 3
    for tree in forest:
        row_indices, leaf_ids = tree.route(unit_vectors)
        assert (
            len(set(row_indices))
            == len(unit_vectors)
            < len(row_indices)
            < 3 * len(unit_vectors)
        )
        assert 100 < np.median(np.bincount(leaf_ids)) < 300


def test_recall_on_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((1500, 48)))
    noise = rng.standard_normal((1500, 48))
    orthogonal = normalize_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosine = np.where(np.arange(1500) < 1000, 0.9001, 0.8999)[:, None]
    embeddings = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    actual = np.array(
        [row.n_links for row in deduplicate(spark, embeddings, leaf_size=100)]
    )
    expected = build_adjacency_matrix(embeddings).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() == 1980


def test_skewed_input_with_large_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((700, 32))
    cluster = random_vectors[0] + 0.05 * rng.standard_normal((300, 32))
    collinear = random_vectors[1] * 2.0 ** np.arange(-60, 60)[:, None]
    angles = np.arange(0, 2, 0.25)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    embeddings = rng.permutation(
        np.vstack([random_vectors, cluster, cluster[:100], collinear, chain])
    )
    actual = deduplicate(spark, embeddings, leaf_size=30)
    adjacency = build_adjacency_matrix(embeddings)
    component_ids = label_connected_components(list(range(len(embeddings))), adjacency)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == component_ids
    assert {row.vec_id for row in actual if row.kept} == set(component_ids)


def test_handles_edge_case_rows(spark):
    cases = [
        ((1, None), (0, 1, True)),
        ((2, []), (0, 2, True)),
        ((3, [0.0, 0.0]), (0, 3, True)),
        ((4, [0.0, 0.0]), (0, 4, True)),
        ((5, [1.0, None]), (0, 5, True)),
        ((6, [1.0, float("nan")]), (0, 6, True)),
        ((7, [float("inf"), 0.0]), (0, 7, True)),
        ((None, [1.0, 0.0]), (0, None, False)),
        ((8, [1.0, 0.0]), (3, 8, True)),
        ((9, [3e38]), (3, 8, False)),
        ((10, [1.0, 0.1]), (3, 8, False)),
        ((10, [1.0, 0.1]), (3, 8, False)),
        ((10, [0.0, -1.0]), (0, 8, False)),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, [row for row, _ in cases]))
    assert Counter(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect())
    ) == Counter((row[0], *expected) for row, expected in cases)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_query_keeps_unrelated_vectors(spark, corpus):
    result_df = queries.embedding_dedup(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert result_df.filter("kept AND n_links = 0").count() == 500
