"""Detection of already stored log rows, using Bloom filters to speed up an exact comparison.

Each log row sets eight bits in one 256-bit block, and each block is a table row. A filter is built
by aggregating on the block and probed by joining on it, so it can scale beyond a single machine.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from loglake.operators.cleaning import deduplicate_logs, row_hash
from loglake.operators.joins import MAX_BROADCAST_ROWS
from loglake.schemas import LOG_FIELDS
from loglake.session import materialize
from loglake.sources.tables import ParquetTable

# 1.5 bytes per row gives a false positive rate of about 0.6%.
BITS_PER_ROW = 12

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_WORD_BITS = 64
# Above this many scans, it is cheaper to shuffle the stored rows.
_MAX_SCANS = 16


def write_bloom_filter(logs: DataFrame, path: str) -> None:
    """Build a Bloom filter from ``logs`` and overwrite the one at ``path``."""
    num_blocks = _compute_block_count(logs)
    ParquetTable(logs.sparkSession, path).replace(
        _build_bloom_filter(logs, num_blocks), {"blocks": num_blocks}
    )


def probe_bloom_filter(backlog: DataFrame, path: str) -> DataFrame:
    """Deduplicate the backlog and add ``maybe_loaded``, false only for definitely new rows."""
    filter_table = ParquetTable(backlog.sparkSession, path)
    bloom_filter = filter_table.read()
    probes = _with_hashes(deduplicate_logs(backlog), filter_table.notes["blocks"])
    joined = probes.join(bloom_filter, "block", "left")
    return joined.select(*LOG_FIELDS, _has_all_bits().alias("maybe_loaded"))


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return ``stored`` rows that match an incoming row, plus a few false positives.

    To avoid shuffling the stored rows, a Bloom filter of the incoming rows is broadcast in chunks
    of at most ``max_broadcast`` blocks, with one scan per chunk. By default a chunk covers 40
    million rows. Above sixteen chunks a full comparison is cheaper, so all stored rows are returned.
    """
    num_blocks = _compute_block_count(incoming)
    if num_blocks > _MAX_SCANS * max_broadcast:
        return stored.select(*LOG_FIELDS)
    num_chunks = math.ceil(num_blocks / max_broadcast)
    bloom_filter = _build_bloom_filter(incoming, num_blocks)
    probes = _with_hashes(stored, num_blocks)

    def probe_chunk(index: int) -> DataFrame:
        chunk = broadcast(bloom_filter.filter(col("block") % num_chunks == index))
        return probes.join(chunk, "block").filter(_has_all_bits()).select(*LOG_FIELDS)

    # Materialize all scans but one, so executors hold only one chunk at a time.
    return reduce(
        DataFrame.union,
        (materialize(probe_chunk(i)) for i in range(1, num_chunks)),
        probe_chunk(0),
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the distinct incoming log rows that are not in ``stored``, using null-safe equality.

    The comparison uses an aggregation rather than a join, so heavily duplicated rows are combined
    before the shuffle.
    """
    candidates = prefilter_stored_rows(stored, incoming, max_broadcast)
    return (
        incoming.select(*LOG_FIELDS, lit(False).alias("stored"))
        .unionByName(candidates.withColumn("stored", lit(True)))
        .groupBy(*LOG_FIELDS)
        .agg(bool_or("stored").alias("stored"))
        .filter(~col("stored"))
        .drop("stored")
    )


def _compute_block_count(logs: DataFrame) -> int:
    return logs.count() * BITS_PER_ROW // (len(_WORDS) * _WORD_BITS) + 1


def _build_bloom_filter(logs: DataFrame, num_blocks: int) -> DataFrame:
    words = (bit_or(_bit_mask(index)).alias(word) for index, word in enumerate(_WORDS))
    return _with_hashes(logs, num_blocks).groupBy("block").agg(*words)


def _with_hashes(logs: DataFrame, num_blocks: int) -> DataFrame:
    return logs.withColumn("hash", row_hash()).withColumns(
        {"block": pmod("hash", lit(num_blocks)), "bit_choices": xxhash64("hash")}
    )


def _has_all_bits() -> Column:
    masks = map(_bit_mask, range(len(_WORDS)))
    return reduce(
        and_, (col(w).bitwiseAND(m).eqNullSafe(m) for w, m in zip(_WORDS, masks))
    )


def _bit_mask(word_number: int) -> Column:
    """Return a row's two-bit mask for one word of its block. Six hash bits select each bit."""
    first_bit, second_bit = (
        expr(
            f"shiftleft(1L, int(shiftright(bit_choices, {6 * hash_index}) & {_WORD_BITS - 1}))"
        )
        for hash_index in (2 * word_number, 2 * word_number + 1)
    )
    return first_bit.bitwiseOR(second_bit)
