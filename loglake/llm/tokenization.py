"""Corpus tokenisation with a per-worker cache of encoded chunks.

Standard BPE tokenizers never merge across a space or between a word and its trailing punctuation.
Texts are split into chunks at those boundaries, each distinct chunk is encoded once, and the
results are concatenated with Arrow. Token ids are serialised as little-endian uint32 values.
"""

import codecs
import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loglake.llm.arrays import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")

# Chunk cache capacity per Python worker. Each entry takes about 40 bytes.
REMEMBERED_CHUNKS = 800_000
_MAX_PARTS = 200

# Byte-level alphabet: printable bytes map to themselves, the rest to code points above U+00FF.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

# Pre-tokenizer regex used by tokenizers with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers that can be applied to each chunk independently.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Operators broadcast the returned string, so executors do not need a copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def get_max_token_id(definition: str) -> int:
    """Return the highest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


def supports_chunked_encoding(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and can encode chunks independently."""
    *split_steps, last_step = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    if last_step["type"] != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    expected_patterns = (
        [] if last_step.get("use_regex", True) else [{"Regex": _WORD_PATTERN}]
    )
    return (
        [step.get("pattern") for step in split_steps] == expected_patterns
        and all(
            step in _LOCAL_NORMALISERS
            for step in _get_component_steps(config["normalizer"], "normalizers")
        )
        and not any(
            re.search(r"[\s.,!?]", token["content"])
            or any(
                token[flag]
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in config["added_tokens"]
        )
    )


class ChunkedEncoder:
    """Encodes texts chunk by chunk, calling ``encode_chunk`` only on cache misses."""

    def __init__(self, encode_chunk: Callable[[str], list[int]]):
        self._encode_chunk = encode_chunk
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed bytes. Null texts are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        if len(self._known) > REMEMBERED_CHUNKS:
            # Frequent chunks tend to appear early, so evict the newest entries.
            self._known = self._known.slice(0, REMEMBERED_CHUNKS * 3 // 4)
        unique_chunks = unique_chunks.cast(pa.binary())
        positions = pc.index_in(self._known["chunk"], unique_chunks)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(unique_chunks)), hit_indices)
        new_chunks = unique_chunks.take(miss_indices)
        texts = (
            chunk.decode(errors="replace")
            for chunk in new_chunks.to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(
            list(map(_pack_ids, map(self._encode_chunk, texts))), pa.binary()
        )
        self._known = pa.concat_tables(
            [self._known, pa.table({"chunk": new_chunks, "ids": new_ids})]
        )
        if self._known["chunk"].num_chunks > _MAX_PARTS:
            self._known = self._known.combine_chunks()
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).cast(pa.large_binary())
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def encode_documents(definition: str, texts: pa.Array, end_id: int) -> pa.Array:
    """Encode each text with the tokenizers library, append ``end_id`` and pack the ids as bytes."""
    end_bytes, separator = pa.array(
        [np.array(end_id, ID_TYPE).tobytes(), b""], pa.large_binary()
    )
    return pc.binary_join_element_wise(
        _build_library_encoder(definition)(texts), end_bytes, separator
    )


@lru_cache(maxsize=1)
def _build_library_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    symbols = "".join(sorted(SYMBOL_TO_BYTE, key=SYMBOL_TO_BYTE.get))
    model = tokenizer.model

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_with_fast_path(chunk: str) -> list[int]:
        """Skip pre-tokenisation, which costs more than merging, for a single alphabetic word."""
        if chunk.removeprefix(" ").isalpha():
            word, _ = codecs.charmap_decode(chunk.encode(), None, symbols)
            return [token.id for token in model.tokenize(word)]
        return encode(chunk)

    def encode_unchunked(texts: pa.Array) -> pa.Array:
        encoded = [_pack_ids(encode(text or "")) for text in texts.to_pylist()]
        return pa.array(encoded, pa.large_binary())

    if not supports_chunked_encoding(config):
        return encode_unchunked
    needs_full_pipeline = (
        config["normalizer"]
        or config["pre_tokenizer"]["type"] != "ByteLevel"
        or any(token["content"].isalpha() for token in config["added_tokens"])
    )
    return ChunkedEncoder(encode if needs_full_pipeline else encode_with_fast_path)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the possible last two bytes of a text ending in any given character."""
    lookup = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        lookup[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return lookup


# Only one- and two-byte letters, which a byte pair identifies, that remain letters when lowercased.
_IS_LETTER_SUFFIX = _build_suffix_lookup(
    char for char in map(chr, range(0x800)) if (char + char.lower()).isalpha()
)
_IS_WHITESPACE_SUFFIX = _build_suffix_lookup(
    filter(str.isspace, map(chr, range(0x3001)))
)
_IS_SPACE = np.isin(np.arange(256), list(b" \n"))
_IS_SPACE_OR_PUNCTUATION = bytes(byte in b" \n.,!?" for byte in range(256))


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries between texts, before whitespace or trailing punctuation and at line starts."""
    candidates = (
        np.flatnonzero(
            np.frombuffer(
                data[2:-1].tobytes().translate(_IS_SPACE_OR_PUNCTUATION), bool
            )
        )
        + 2
    )
    delimiters = data.take(candidates)
    suffixes = data.take(candidates - 2).astype(np.intp) << 8 | data.take(
        candidates - 1
    )
    can_split = _IS_LETTER_SUFFIX.take(suffixes) | _IS_SPACE.take(
        delimiters
    ) & ~_IS_WHITESPACE_SUFFIX.take(suffixes)
    line_starts = candidates[can_split & (delimiters == ord("\n"))] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = can_split
    is_boundary[line_starts[_IS_LETTER_SUFFIX[0, data[line_starts]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
