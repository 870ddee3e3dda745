"""Test that line deduplication matches a brute-force all-pairs comparison."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loglake.llm import line_dedup, queries
from loglake.llm.line_dedup import drop_duplicate_lines
from tests.llm.samples import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    edit_offsets = [(0, 1), (1, 0), (1, 1)]
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force_deduplicate(rows: list[tuple], max_edits: int) -> set[tuple]:
    seen_lines, results = set(), set()
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_within_edit_distance(line, other, max_edits) for other in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        results.add(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return results


def make_documents_with_typos(seed: int) -> list[tuple]:
    """Generate documents with random typos, using a small alphabet so similar lines are common."""
    rng, alphabet = random.Random(seed), "abé🙂 "
    base_lines = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 15), 30, 41]
    ]

    def add_typos(line: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    doc_ids = rng.sample(range(-50, 1000), 80)
    return [
        (doc_id, "\n".join(map(add_typos, rng.choices(base_lines, k=6))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force(spark, edits):
    rows = make_documents_with_typos(edits)
    actual = drop_duplicate_lines(make_documents_df(spark, rows), edits).collect()
    assert set(map(tuple, actual)) == brute_force_deduplicate(rows, edits)


def test_sort_merge_join_fallback_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "broadcast_if_few", lambda df, count: df.hint("merge")
    )
    rows = make_documents_with_typos(7) + [
        (2000 + n, f"page {n % 50} of the hot line") for n in range(99)
    ]
    actual = drop_duplicate_lines(make_documents_df(spark, rows)).collect()
    assert set(map(tuple, actual)) == brute_force_deduplicate(rows, 1)


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_line = make_random_text(random.Random(0), 20_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "first\n\n \nfirst\n\nfirst!", "first\n\n \n"),
        (4, "twice", "twice"),
        (4, "twice", "twice"),
        (5, "twice", ""),
        (6, long_line, long_line),
        (7, long_line[:70_000] + long_line[70_001:], ""),
        (None, "first\nnameless", "nameless"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in cases])
    )
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text, row.line) for row in deduplicated_df.collect()
    ) == Counter((doc_id, expected_text, "extra") for doc_id, _, expected_text in cases)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    expected = brute_force_deduplicate(list(zip(docs["doc_id"], docs["text"])), 1)
    assert set(map(tuple, queries.line_dedup(spark, corpus).collect())) == expected
