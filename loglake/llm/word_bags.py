"""Sparse bag-of-words features for linear models, built from hashed words and prefixes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglake.llm.arrays import to_binary_array, flatten_bytes, local_indices

FEATURE_BITS = 22
NUM_FEATURES = 1 << FEATURE_BITS
# Placeholder for words shorter than a given prefix length. It is never assigned a weight.
NO_FEATURE = 0

# Prefix lengths in bytes. Prefixes let a model recognise a stem with an unseen suffix.
_STEM_BYTES = (4, 5, 6, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class WordBags:
    """A sparse document-term matrix in COO format: ``text`` index, ``word`` index and ``value``.

    Each value is the square root of the relative term frequency, which normalises for text length.
    ``features`` holds each word's hashed feature indices, all of which share the word's value.
    """

    count: int
    text: np.ndarray
    word: np.ndarray
    value: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordBags":
        """Build bag-of-words features from untruncated texts. Null texts are treated as empty."""
        data, offsets = flatten_bytes(texts)
        cleaned_texts = to_binary_array(_PUNCTUATION_TO_SPACE.take(data), offsets).view(
            pa.large_string()
        )
        token_lists = pc.utf8_split_whitespace(cleaned_texts)
        tokens = token_lists.flatten().dictionary_encode()
        lowercase_tokens = pc.utf8_lower(tokens.dictionary)
        words = pc.replace_substring_regex(
            lowercase_tokens, r"[^\pL\pM\pN]", ""
        ).dictionary_encode()
        pairs = pc.list_parent_indices(token_lists).to_numpy() << 32
        pairs |= words.indices.to_numpy().take(tokens.indices.to_numpy())
        pairs, counts = np.unique(pairs, return_counts=True)
        text_idx = (pairs >> 32).astype(np.int32)
        word_idx = pairs.astype(np.int32)
        is_nonempty = pc.binary_length(words.dictionary).to_numpy().take(word_idx) > 0
        text_idx = text_idx[is_nonempty]
        word_idx = word_idx[is_nonempty]
        counts = counts[is_nonempty]
        values = np.sqrt(
            counts / np.bincount(text_idx, counts).take(text_idx), dtype=np.float32
        )
        return cls(
            len(texts), text_idx, word_idx, values, _hash_features(words.dictionary)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with ``weights``."""
        word_weights = weights.take(self.features).sum(axis=1)
        return np.bincount(
            self.text, self.value * word_weights.take(self.word), self.count
        )

    def count_features(self, text_mask: np.ndarray, totals: np.ndarray) -> None:
        """Add feature counts to ``totals``, counting each distinct word once per selected text."""
        doc_frequencies = np.bincount(
            self.word[text_mask[self.text]], minlength=len(self.features)
        )
        for features in self.features.T:
            np.add.at(totals, features, doc_frequencies.astype(totals.dtype))

    def entries(
        self, feature_to_column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return COO arrays (text, column, value), skipping features mapped to a negative column."""
        columns = feature_to_column.take(self.features)
        active_entries = np.flatnonzero((columns >= 0).any(axis=1).take(self.word))
        columns = columns[self.word[active_entries]]
        row, slot = np.nonzero(columns >= 0)
        return (
            self.text[active_entries[row]],
            columns[row, slot],
            self.value[active_entries[row]],
        )


def _hash_features(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    starts = offsets[:-1, None]
    lengths = np.diff(offsets)[:, None]
    weights = (
        np.full(lengths.max(initial=0), _HASH_MULTIPLIER)
        .cumprod()
        .take(local_indices(lengths[:, 0]))
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), (weights * data).cumsum()))
    feature_lengths = np.hstack(
        [lengths, np.broadcast_to(_STEM_BYTES, (len(words), len(_STEM_BYTES)))]
    )
    hashes = (
        prefix_sums[starts + np.minimum(feature_lengths, lengths)] - prefix_sums[starts]
    )
    # Distinguish a whole word from an identical prefix of a longer word.
    hashes[:, 0] = ~hashes[:, 0]
    buckets = ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 64 - FEATURE_BITS).astype(
        np.int32
    )
    return np.where(feature_lengths <= lengths, buckets, NO_FEATURE)
