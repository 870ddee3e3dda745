"""Test that token files store token IDs compactly and round-trip them losslessly and in order."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from loglake.llm import queries
from loglake.llm.arrays import lengths_to_offsets
from loglake.llm.stream_vbyte import decode_lists, encode_lists
from loglake.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)


def encode_reference_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def test_stream_vbyte_produces_expected_control_and_data_bytes():
    control, data = encode_lists(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=9),
        max_size=6,
    )
)
def test_stream_vbyte_round_trip(lists):
    values = sum(lists, [])
    lengths = np.array(list(map(len, lists)), int)
    encoded = encode_lists(np.array(values, np.uint32), lengths_to_offsets(lengths))
    assert decode_lists(*encoded, lengths).tolist() == values


def test_decode_rejects_truncated_data():
    with pytest.raises(ValueError, match="do not fit"):
        decode_lists(
            pa.array([b"\x01"]), pa.array([b"\x01\x02\x03\x04"]), np.array([4])
        )


def test_edge_case_rows_round_trip_in_order(spark, byte_tokenizer, tmp_path):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    output_dir = tmp_path / "token files"
    write_token_files(docs_df, str(output_dir), byte_tokenizer, shards=3)

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, encode_reference_bytes(tokenizer, text)) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    shard_tables = [
        pq.read_table(path) for path in sorted((output_dir / "shards").glob("part-*"))
    ]
    shard_columns = pa.concat_tables(shard_tables).to_pydict()
    assert len(shard_tables) == 3 and shard_columns["doc_id"] == [
        doc_id for doc_id, _ in rows
    ]
    assert sum(map(len, shard_columns["data"])) < 1.05 * sum(shard_columns["n_tokens"])
    token_counts = Counter(
        np.frombuffer(b"".join(ids for _, ids in expected), "<u4").tolist()
    )
    ranked_ids = (
        pq.read_table(output_dir / "vocabulary").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_corpus_can_be_read_but_not_overwritten(spark, byte_tokenizer, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), byte_tokenizer)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), byte_tokenizer
        )


def test_query_checksums(spark, corpus, byte_tokenizer):
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    expected = set()
    start = 0
    for row in (
        pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        id_bytes = encode_reference_bytes(tokenizer, row["text"])
        expected.add((row["doc_id"], start, len(id_bytes) // 4, zlib.crc32(id_bytes)))
        start += len(id_bytes) // 4
    assert set(map(tuple, queries.token_files(spark, corpus).collect())) == expected
