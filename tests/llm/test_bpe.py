"""Test that streaming BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loglake.llm import bpe, queries, tokenization
from loglake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from loglake.llm.tokenization import ID_TYPE, encode_documents, read_tokenizer
from loglake.llm.transducer import (
    BpeModel,
    StreamingDecoder,
    StreamingEncoder,
    compute_required_lookahead,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
TEXT_FRAGMENTS = [
    *" \n\t\u00a0.,!?'aesΣİé1漢🙂\u0301\u0323\u1100\u1161",
    "'re",
    "the",
    "<|endoftext|>",
]
edge_case_text = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@cache
def load(name: str) -> tuple[BpeModel, Tokenizer]:
    tokenizer_json = read_tokenizer(name)
    return BpeModel(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_reference_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_tokenizer_json(merges: list[tuple[str, str]]) -> str:
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    tokens = [*list(config["model"]["vocab"])[:256], *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(config | {"added_tokens": []})


def test_lookahead_counts_only_chains_of_later_merge_rules():
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_required_lookahead(merges) == 4
    assert compute_required_lookahead(reversed(merges)) == 1
    assert compute_required_lookahead([]) == 0
    with pytest.raises(ValueError, match="before a rule"):
        compute_required_lookahead([("ab", "a"), ("a", "b")])


@pytest.mark.parametrize("seed", range(12))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 2 + seed:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    tokenizer_json = make_tokenizer_json(merges)
    encoder = StreamingEncoder(BpeModel(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    word = "".join(rng.choices(tokens, k=5000))
    assert encoder.feed(word) + encoder.finish() == encode_reference_ids(
        tokenizer, word
    )


@both_tokenizers
@pytest.mark.parametrize(
    "alphabet",
    [
        "a",
        "etaoin",
        "ab1+/",
        "-=",
        " \n",
        "漢字かな",
        ["<|endoftext|>"],
        TEXT_FRAGMENTS,
    ],
)
def test_encodes_long_runs_in_constant_memory(name, alphabet):
    (model, tokenizer), rng = load(name), random.Random(1)
    text = "".join(rng.choices(alphabet, k=12_000))
    encoder = StreamingEncoder(model)
    ids = []
    offset = 0
    while offset < len(text):
        ids += encoder.feed(text[offset : (offset := offset + rng.randint(1, 300))])
        assert encoder.held <= 1024 + 2 * model.lookahead + 2
    assert ids + encoder.finish() == encode_reference_ids(tokenizer, text)


@both_tokenizers
@settings(max_examples=200, deadline=None)
@given(st.lists(edge_case_text, max_size=4))
def test_chunked_encoding_matches_reference(name, texts):
    encoded = encode_documents(
        read_tokenizer(name), pa.array(texts, pa.string()), end_id=7
    )
    actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded.to_pylist()]
    assert actual == [[*encode_reference_ids(load(name)[1], text), 7] for text in texts]


@both_tokenizers
def test_chunk_boundaries_preserve_merges_with_punctuation_and_whitespace(name):
    text = "".join(
        f"a{char}.{char}  b{char}\n{char}\nc" for char in map(chr, range(0x3100))
    )
    [ids] = encode_documents(
        read_tokenizer(name), pa.array([text]), end_id=0
    ).to_pylist()
    assert np.array_equal(
        np.frombuffer(ids, ID_TYPE), [*encode_reference_ids(load(name)[1], text), 0]
    )


def test_pre_tokenizer_treats_consecutive_letters_as_one_word():
    letters = "".join(filter(str.isalpha, map(chr, range(0x110000))))
    assert len(load(BYTE_TOKENIZER)[0].words(f" {letters}")) == 1


def test_chunk_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_CHUNKS", 4)
    encoder = tokenization.ChunkedEncoder(lambda chunk: list(map(ord, chunk)))
    for text in EDGE_CASE_TEXTS * 2:
        assert encoder(pa.array([text], pa.string())).to_pylist() == [
            (text or "").encode("utf-32-le")
        ]


def test_unsupported_tokenizer_falls_back_to_unchunked_encoding():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "Well, then.\nNext"
    [ids] = encode_documents(tokenizer_json, pa.array([text]), end_id=0).to_pylist()
    expected = encode_reference_ids(Tokenizer.from_str(tokenizer_json), text)
    assert np.frombuffer(ids, ID_TYPE).tolist() == [*expected, 0]
    with pytest.raises(ValueError, match="split text into words"):
        BpeModel(tokenizer_json)


@both_tokenizers
@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=20))
def test_incremental_decoding_matches_reference_on_invalid_utf8(name, ids):
    model, tokenizer = load(name)
    decoder = StreamingDecoder(model)
    decoded = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.finish()
    assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


@both_tokenizers
def test_edge_case_rows_match_reference(spark, name):
    rows = make_edge_case_rows()
    tokenizer = load(name)[1]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = bpe.encode(docs_df, read_tokenizer(name), decode_again=True).collect()
    expected = [
        (doc_id, encode_reference_ids(tokenizer, text)) for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_encode_decode_round_trip(spark, byte_tokenizer):
    rows = make_edge_case_rows()
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), byte_tokenizer), byte_tokenizer
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_handles_invalid_token_ids_and_empty_input(spark, byte_tokenizer):
    invalid_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 99999)) AS t(doc_id, ids)"
    )
    assert dict(bpe.decode(invalid_df, byte_tokenizer).collect()) == {1: "", 2: "a"}
    assert bpe.encode(make_documents_df(spark, []), byte_tokenizer).count() == 0


def test_query_digests(spark, corpus):
    tokenizer = load(WORD_TOKENIZER)[1]
    expected = set()
    for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        ids = encode_reference_ids(tokenizer, row["text"])
        results = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in results)
        expected.add((row["doc_id"], len(ids), *digests))
    assert set(map(tuple, queries.bpe_round_trip(spark, corpus).collect())) == expected
