"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) balances the
number of partially filled windows across fill levels, so the next document is likely to complete a
window whatever its length. It is an online algorithm: each task packs its partition in a single
streaming pass, with no shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loglake.llm.arrays import split_batches
from loglake.llm.documents import select_id_and_text
from loglake.llm.tokenization import ID_TYPE, encode_documents
from loglake.llm.workers import map_batches

_PIECES_SCHEMA = (
    "doc_id long, start long, doc_tokens long, ids binary, length long, sequence_id long,"
    " offset long"
)
_IDS_PER_BATCH = 1 << 20
_INFINITE_COST = np.iinfo(np.int64).max


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, stored as bytes."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        """Return the token slice ``[start, stop)``, with positions relative to this piece."""
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_open: int = 4096,
    top_up: bool = True,
) -> DataFrame:
    """Tokenise each text without truncation, append ``end_id``, and pack the ids into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens`` ids,
    its ``ids`` (little-endian unsigned 32-bit) and ``length``, and its ``offset`` in the sequence
    ``sequence_id``. Sequence ids are unique but not consecutive. See ``pack`` for packing options.

    Null text is treated as empty and produces only ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Empty input produces no pieces, and other columns are
    ignored. Rows are packed in read order, so a task that rereads its files after executor loss
    produces the same sequences.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, "text"):
            encoded = encode_documents(tokenizer_broadcast.value, batch["text"], end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
                yield Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        windows = pack(encode_batches(batches), capacity, max_open, top_up)
        indexed_windows = enumerate(windows, TaskContext.get().partitionId() << 32)
        for sequences in batched(indexed_windows, max(1, _IDS_PER_BATCH // capacity)):
            rows = [
                row
                for seq_id, window in sequences
                for row in _window_to_rows(seq_id, window)
            ]
            yield [pa.array(column) for column in zip(*rows)]

    return map_batches(select_id_and_text(docs), pack_partition, _PIECES_SCHEMA)


def pack(
    documents: Iterable[Piece], capacity: int, max_open: int, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows of at most ``capacity`` tokens.

    Each document fills as many complete windows as possible, and its remainder is placed unsplit.
    Open windows are flushed at the end of the input and, to bound memory, whenever their count
    exceeds ``max_open``. With ``top_up``, a flush splits the emptiest windows to fill the others,
    so at most one window per flush needs padding.
    """
    windows = _OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if completed := windows.place(document.part(start, start + capacity)):
                yield completed
        if windows.count > max_open:
            yield from windows.close_all(top_up)
    yield from windows.close_all(top_up)


def best_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level where adding ``length`` tokens minimises the sum of squared ``counts``.

    ``counts[h]`` is the number of open windows with ``h`` tokens. Level 0 (a new window) and the
    last level (a full window) are excluded from the sum. Ties go to the highest fill level.
    """
    source_counts = counts[: len(counts) - length]
    target_counts = counts[length:]
    cost_delta = 2 * (target_counts - source_counts) + 2
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = _INFINITE_COST
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


class _OpenWindows:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int):
        self.count = 0
        self._capacity = capacity
        self._levels = np.zeros(capacity + 1, np.int64)
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the lowest-cost window, and return that window if it is now full."""
        if piece.length == self._capacity:
            return [piece]
        level = best_fill_level(self._levels, piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self._capacity:
            return window
        self._at_level[level].append(window)
        self._levels[level] += 1
        self.count += 1
        return None

    def close_all(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows, fullest first."""
        levels = np.repeat(np.arange(self._capacity + 1), self._levels)
        pending = deque(self._take(level) for level in levels)
        while pending:
            window = pending.pop()
            free_space = self._capacity - sum(piece.length for piece in window)
            while top_up and free_space and pending:
                piece = pending[0].pop()
                if piece.length > free_space:
                    pending[0].append(piece.part(free_space, piece.length))
                elif not pending[0]:
                    pending.popleft()
                window.append(piece.part(0, free_space))
                free_space -= window[-1].length
            yield window

    def _take(self, level: int) -> list[Piece]:
        self._levels[level] -= 1
        self.count -= 1
        return self._at_level[level].pop()


def _window_to_rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield *piece, piece.length, sequence_id, offset
        offset += piece.length
