"""Test that SimHash groups match a brute-force comparison regardless of threshold allocation."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from loglake.llm import pigeonhole, queries
from loglake.llm.components import linked_groups
from loglake.llm.hamming_join import hamming_components
from loglake.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    label_connected_components,
    with_conflicting_columns,
)


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def build_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance


def test_fingerprints_match_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "One two THREE",
        "a b c d",
        "a b c d e",
        "x y " * 40_000,
    ]
    for text in texts:
        assert compute_simhash(text.encode()) % 2**64 == plain_fingerprint(text)


def test_threshold_allocation_minimizes_cost():
    costs = list(np.random.default_rng(0).exponential(size=(3, 40, 6)).cumsum(axis=2))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row, actual in enumerate(pigeonhole.allocate_thresholds(costs)):
        total_costs = {
            allocation: sum(cost[row, t + 1] for cost, t in zip(costs, allocation))
            for allocation in valid_allocations
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_correlated_bits_are_grouped_and_skipped():
    bits = np.random.default_rng(0).integers(0, 2, (5000, 64))
    bits[:, ::4] = bits[:, [0]]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(sum(partitions, [])) == list(range(64))
    costs = []
    for partition in partitions:
        projections = [
            pigeonhole.project_bits(bits, bit_slice)
            for bit_slice in pigeonhole.slice_partition(partition)
        ]
        histograms = [
            np.bincount(projection, minlength=256) for projection in projections
        ]
        costs.append(
            pigeonhole.CandidateEstimator(partition, histograms, 4).costs(bits)
        )
    assert (pigeonhole.allocate_thresholds(costs)[:, 0] == -1).all()


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(10**power, 4) for power in (4, 7, 11)] == [
        4,
        3,
        2,
    ]


@pytest.mark.parametrize("distance, parts", [(1, 2), (4, 2), (4, 4), (7, 3)])
def test_hamming_components_match_brute_force(spark, monkeypatch, distance, parts):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: parts)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(14) for _ in range(300)
    ]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.choice([1, distance, distance + 1]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = np.unique(np.array(values, np.uint64).view(np.int64))
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = dict(
        hamming_components(fingerprints_df, distance, block_size=40).collect()
    )
    expected = label_connected_components(
        fingerprints.tolist(), build_adjacency_matrix(fingerprints, distance)
    )
    assert [actual.get(value, value) for value in fingerprints.tolist()] == expected


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        pa.table({"a": nodes[1:], "b": nodes[:-1]})
    ).repartition(4)
    assert dict(linked_groups(edges_df, links_per_task=15).collect()) == dict.fromkeys(
        nodes, 0
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_random_text(random.Random(0), 30_000)
    cases = [
        (1, None, 1),
        (2, " \n", 1),
        (4, long_text + " more", 3),
        (3, long_text, 3),
        (None, long_text, 3),
        (5, "twice", 5),
        (5, "twice", 5),
        (6, "TWICE", 5),
        (6, "something else", 6),
        (None, "nameless", None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in cases])
    )
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, groups)) == Counter(row[::2] for row in cases)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(
        [
            (1, None),
            (3, long_text),
            (5, "twice"),
            (6, "something else"),
            (None, "nameless"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    fingerprints = np.array(list(map(plain_fingerprint, docs["text"])), np.uint64)
    component_ids = label_connected_components(
        docs["doc_id"], build_adjacency_matrix(fingerprints, 4)
    )
    expected = set(
        zip(docs["doc_id"], map("{:016x}".format, fingerprints.tolist()), component_ids)
    )
    assert set(map(tuple, queries.simhash_dedup(spark, corpus).collect())) == expected
