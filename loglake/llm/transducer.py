"""Byte-pair encoding as a streaming transducer with bounded lookahead.

Future input can change only a bounded suffix of the token sequence, and the bound can be derived
from the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Earlier tokens are stable, so they are emitted and dropped from the buffer.
"""

import codecs
import json
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loglake.llm.arrays import flatten_bytes
from loglake.llm.tokenization import SYMBOL_TO_BYTE, supports_chunked_encoding

_NO_MERGE_RANK = sys.maxsize
# Number of characters to normalise and pre-tokenise at a time.
_TEXT_WINDOW = 1024


def compute_required_lookahead(
    merges: Iterable[Sequence[str]], word_suffix: str = ""
) -> int:
    """Return how many symbols must follow a token before further input cannot change it.

    Instability propagates left from the end of the input: if an unstable token can be the right
    side of a merge, the preceding token is unstable too. Merges apply in rank order, so this only
    follows chains of increasing rank. ``chain_lengths`` tracks the longest chain ending in each token.
    """
    chain_lengths: dict[str, int] = defaultdict(int)
    used_tokens: set[str] = set()
    for left, right in merges:
        merged = left + right
        if merged in used_tokens:
            raise ValueError(
                f"the merge list uses {merged!r} before a rule that makes it"
            )
        used_tokens.update((left, right))
        chain_lengths[left] = max(chain_lengths[left], chain_lengths[right] + len(left))
        chain_lengths[merged] = max(chain_lengths[merged], chain_lengths[left])
    # With an end-of-word suffix, the last symbol is itself unstable.
    return max(chain_lengths.values(), default=0) + bool(word_suffix)


class BpeModel:
    """Lookup tables for a byte-level BPE tokenizer, loaded from its JSON definition.

    The tokenizers library is used only for Unicode normalisation and pre-tokenisation.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        if not supports_chunked_encoding(config) or decoder not in (None, "ByteLevel"):
            raise ValueError(
                "only byte-level tokenizers that split text into words are supported"
            )
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.lookahead = compute_required_lookahead(merges, word_suffix)
        self._rank = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]

        alphabet = SYMBOL_TO_BYTE
        self.symbol_id = {symbol: vocab[symbol] for symbol in alphabet}
        self.word_end_id = {
            vocab[symbol]: vocab[symbol + word_suffix] for symbol in alphabet
        }
        self.width = {token_id: len(token) for token, token_id in vocab.items()}
        self.special_id = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_id, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.context = max([16, *map(len, longest_first)])

        # With no decoder configured, decoding joins the raw tokens with spaces.
        self.separator = b"" if decoder else b" "
        id_to_bytes = [b""] * (max((vocab | self.special_id).values()) + 1)
        for token, token_id in (vocab | self.special_id).items():
            is_byte_level = decoder and alphabet.keys() >= set(token)
            token_bytes = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
            id_to_bytes[token_id] = self.separator + token_bytes
        self.spellings = pa.array(id_to_bytes, pa.large_binary())

        preprocessor_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalise = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

    def words(self, text: str) -> list[str]:
        """Normalise ``text`` and split it into words, with one symbol per byte."""
        return [word for word, _ in self._split(self._normalise(text))]

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a window of symbols, lowest rank first and left to right."""
        tokens, get_rank = symbols.copy(), self._rank.get
        ranks = [
            *map(get_rank, pairwise(tokens), repeat(_NO_MERGE_RANK)),
            _NO_MERGE_RANK,
        ]
        while (rank := min(ranks)) != _NO_MERGE_RANK:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = merged = self._merged[rank]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE_RANK)
            if index + 1 < len(tokens):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE_RANK)
        return tokens


class StreamingEncoder:
    """Incrementally encodes text to token ids, for any chunk boundaries and word lengths.

    Between calls it buffers one window of text and fewer than ``2 * lookahead + 2`` symbols. Only a
    run of combining marks is buffered in full, because normalisation may reorder all of it.
    """

    def __init__(self, model: BpeModel):
        self._model = model
        self._text = ""
        self._symbols: list[int] = []

    @property
    def held(self) -> int:
        """The number of buffered characters and symbols."""
        return len(self._text) + len(self._symbols)

    def feed(self, chunk: str) -> list[int]:
        """Consume a chunk of text and return the token ids that have become stable."""
        ids: list[int] = []
        for start in range(0, len(chunk), _TEXT_WINDOW):
            self._text += chunk[start : start + _TEXT_WINDOW]
            if len(self._text) >= _TEXT_WINDOW and (
                split_point := self._last_safe_cut()
            ):
                offset, inside_word = split_point
                self._take_text(self._text[:offset], inside_word, ids)
                self._text = self._text[offset:]
        return ids

    def finish(self) -> list[int]:
        """Return the remaining token ids and reset the encoder."""
        ids: list[int] = []
        self._take_text(self._text, False, ids)
        self._text = ""
        return ids

    def _last_safe_cut(self) -> tuple[int, bool] | None:
        """Find the last split offset that preserves pre-tokenisation, and whether it is mid-word."""
        model, text = self._model, self._text
        min_offset = max(model.context, len(text) - _TEXT_WINDOW)
        for offset in range(len(text) - model.context, min_offset, -1):
            left = text[offset - model.context : offset]
            right = text[offset : offset + model.context]
            if unicodedata.combining(right[0]) or model.special.search(left + right):
                continue
            left_words = model.words(left)
            right_words = model.words(right)
            joined_words = model.words(left + right)
            if joined_words == left_words + right_words:
                return offset, False
            if (
                left_words
                and right_words
                and joined_words
                == [*left_words[:-1], left_words[-1] + right_words[0], *right_words[1:]]
            ):
                return offset, True
        special_ends = [match.end() for match in model.special.finditer(text)]
        return next(((end, False) for end in reversed(special_ends[:-1])), None)

    def _take_text(self, text: str, ends_inside_word: bool, ids: list[int]) -> None:
        model = self._model
        for part in model.special.split(text):
            if part in model.special_id:
                self._end_word(ids)
                ids.append(model.special_id[part])
                continue
            for index, word in enumerate(model.words(part)):
                if index:
                    self._end_word(ids)
                self._extend_word(word, ids)
        if not ends_inside_word:
            self._end_word(ids)

    def _extend_word(self, word: str, ids: list[int]) -> None:
        """Buffer the word's symbols and emit tokens followed by at least ``lookahead`` symbols."""
        model, symbols = self._model, self._symbols
        step = model.lookahead + 1
        for start in range(0, len(word), step):
            symbols.extend(map(model.symbol_id.get, word[start : start + step]))
            if len(symbols) >= 2 * step:
                emitted = 0
                for token in model.merge(symbols):
                    if emitted + model.width[token] > len(symbols) - model.lookahead:
                        break
                    emitted += model.width[token]
                    ids.append(token)
                del symbols[:emitted]

    def _end_word(self, ids: list[int]) -> None:
        if symbols := self._symbols:
            symbols[-1] = self._model.word_end_id[symbols[-1]]
            ids += self._model.merge(symbols)
            symbols.clear()


class StreamingDecoder:
    """Incrementally decodes token ids to text.

    A token may end mid-character, so up to three bytes of an incomplete UTF-8 sequence are buffered.
    Invalid bytes decode to U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, model: BpeModel):
        self._model = model
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: Sequence[int]) -> str:
        """Consume token ids and return the characters that they complete."""
        ids = np.asarray(ids, np.int64)
        id_to_bytes = self._model.spellings
        data = flatten_bytes(
            id_to_bytes.take(ids[(ids >= 0) & (ids < len(id_to_bytes))])
        )[0].tobytes()
        if data and not self._started:
            data, self._started = data.removeprefix(self._model.separator), True
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush any incomplete UTF-8 sequence and reset the decoder."""
        self._started = False
        return self._characters.decode(b"", final=True)
