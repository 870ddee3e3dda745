"""Test that packing follows the sum-of-squares heuristic, keeps all tokens and limits padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loglake.llm.__main__ import main
from loglake.llm.packing import Piece, best_fill_level, pack, pack_documents
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)


def make_pieces(lengths) -> list[Piece]:
    return [
        Piece(index, 0, length, bytes(4 * length))
        for index, length in enumerate(lengths)
    ]


def get_window_lengths(windows) -> list[int]:
    return [sum(piece.length for piece in window) for window in windows]


def get_sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimizes_sum_of_squares(open_counts, length):
    level_counts = np.array([0, *open_counts, 0])

    def compute_cost(level: int) -> int:
        updated_counts = level_counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + length] += 1
        return (updated_counts[1:-1] ** 2).sum()

    candidates = [
        level for level in range(11 - length) if level == 0 or level_counts[level]
    ]
    assert best_fill_level(level_counts, length) == min(
        candidates, key=lambda n: (compute_cost(n), -n)
    )


def test_packing_without_top_up_limits_padding_and_never_splits_short_documents():
    lengths = random.Random(0).choices([2, 3], k=6000)
    windows = list(pack(make_pieces(lengths), 9, max_open=100, top_up=False))
    assert sum(map(len, windows)) == len(lengths)
    assert 9 * len(windows) < 1.01 * sum(lengths)


@pytest.mark.parametrize("max_open, most_padded", [(1000, 1), (49, 4)])
def test_top_up_fills_windows_when_no_two_pieces_fit(max_open, most_padded):
    sizes = get_window_lengths(
        pack(make_pieces([61] * 200), 100, max_open, top_up=True)
    )
    assert sum(sizes) == 61 * 200 and max(sizes) == 100
    assert sum(size < 100 for size in sizes) <= most_padded


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, byte_tokenizer):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = pack_documents(docs_df, byte_tokenizer, capacity=48, end_id=5).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 5]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert max(get_sequence_lengths(pieces)) == 48


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert pack_documents(make_documents_df(spark, []), byte_tokenizer).count() == 0


def test_query_checksums_and_padding(spark, corpus, byte_tokenizer, tmp_path):
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    ids_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }
    main(
        ["sequence-packing", f"--corpus={corpus}", f"--output={tmp_path}/pieces"], spark
    )
    pieces = spark.read.parquet(f"{tmp_path}/pieces").collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == token_counts[piece.doc_id]
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : token_counts[piece.doc_id]]
        )
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 1024 and 1024 * len(lengths) < 1.01 * sum(lengths)
