"""A compact file format for tokenised corpora.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one
byte, and are encoded with ``stream_vbyte``. A corpus is a folder of three tables:

    vocabulary/  rank, token_id, frequency
    shards/      one row per document, sorted by doc_id across files in file name order:
                 shard, doc_id, offset (token offset within the shard), n_tokens, control, data
    index/       shard, n_docs, n_tokens, start (token count of all earlier shards); written last

Parquet is only the container. It stores control and data bytes in separate, uncompressed columns,
and lets Spark commit the shards on any file system even when tasks fail and are retried.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from loglake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
)
from loglake.llm.documents import select_id_and_text
from loglake.llm.stream_vbyte import decode_lists, encode_lists
from loglake.llm.tokenization import ID_TYPE, encode_documents, get_max_token_id
from loglake.llm.workers import map_batches
from loglake.operators.joins import broadcast_if_few
from loglake.session import staged
from loglake.sources.storage import join, literal_path

_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the corpus to a new ``folder``.

    Null text is treated as empty and stored as just ``end_id``. All rows are written, including
    duplicates. Null document ids sort last, rows with the same id are ordered by content hash, and
    token frequency ties are broken by token id. Empty input gives an empty corpus. Other columns
    are ignored. If ``shards`` is not set, Spark's shuffle settings determine the number of files.
    """
    spark = docs.sparkSession
    # Ranks are known only after all texts are tokenised, so stage the ids in the smallest dtype.
    id_dtype = np.min_scalar_type(
        max(get_max_token_id(tokenizer), end_id)
    ).newbyteorder("<")
    tokenised = _tokenise(docs, tokenizer, end_id, id_dtype)
    with staged(tokenised, compression="zstd", **_NO_DICTIONARY_OPTIONS) as tokenised:
        _rank_by_frequency(tokenised, id_dtype).write.parquet(
            join(folder, "vocabulary")
        )
        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("ids")]
        partitioned = tokenised.repartitionByRange(
            *([shards] if shards else []), *sort_keys
        )
        encoded = _encode_partitions(
            partitioned.sortWithinPartitions(*sort_keys),
            id_dtype,
            _read_ids_by_rank(spark, folder),
        )
        writer = encoded.withColumn("shard", spark_partition_id()).write.options(
            **_NO_DICTIONARY_OPTIONS
        )
        writer.parquet(join(folder, "shards"), compression="none")
    _build_index(_read_part(spark, folder, "shards")).write.parquet(
        join(folder, "index")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds the original token ids as
    little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    index = _read_part(spark, folder, "index").select("shard", "start")
    ids_by_rank_bc = spark.sparkContext.broadcast(_read_ids_by_rank(spark, folder))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "data"):
            lengths = batch["n_tokens"].to_numpy()
            ids = ids_by_rank_bc.value.take(
                decode_lists(batch["control"], batch["data"], lengths)
            )
            yield [
                batch["doc_id"],
                batch["start"],
                lengths,
                to_binary_array(ids, lengths_to_offsets(lengths)),
            ]

    encoded = _read_part(spark, folder, "shards").join(
        broadcast_if_few(index, index.count()), "shard"
    )
    with_offsets = encoded.withColumn("start", col("start") + col("offset"))
    return map_batches(
        with_offsets,
        decode_batches,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenise(
    docs: DataFrame, tokenizer: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            data, byte_offsets = flatten_bytes(
                encode_documents(tokenizer_bc.value, batch["text"], end_id)
            )
            ids = data.view(ID_TYPE).astype(id_dtype)
            offsets = byte_offsets // ID_TYPE.itemsize
            yield [batch["doc_id"], to_binary_array(ids, offsets)]

    return map_batches(
        select_id_and_text(docs), tokenise_batches, "doc_id long, ids binary"
    )


def _rank_by_frequency(tokenised: DataFrame, id_dtype: np.dtype) -> DataFrame:
    """Build the vocabulary table. The single-partition sort is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(flatten_bytes(batch["ids"])[0].view(id_dtype))
            yield [np.flatnonzero(counts), counts[counts > 0]]

    counts = map_batches(
        tokenised.select("ids"), count_tokens, "token_id long, frequency long"
    )
    totals = counts.groupBy("token_id").agg(F.sum("frequency").alias("frequency"))
    rank = row_number().over(Window.orderBy(desc("frequency"), "token_id")) - 1
    return totals.select(rank.alias("rank"), "token_id", "frequency")


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    vocabulary = _read_part(spark, folder, "vocabulary").toArrow().sort_by("rank")
    return vocabulary["token_id"].to_numpy().astype(ID_TYPE)


def _encode_partitions(
    sorted_docs: DataFrame, id_dtype: np.dtype, ids_by_rank: np.ndarray
) -> DataFrame:
    """Encode each partition, tracking token offsets in the same pass to avoid a window shuffle."""
    ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, ID_TYPE)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    ranks_bc = sorted_docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        base_offset = 0
        for batch in split_batches(batches, "ids"):
            data, byte_offsets = flatten_bytes(batch["ids"])
            offsets = byte_offsets // id_dtype.itemsize
            encoded = encode_lists(ranks_bc.value.take(data.view(id_dtype)), offsets)
            yield [
                batch["doc_id"],
                base_offset + offsets[:-1],
                np.diff(offsets),
                *encoded,
            ]
            base_offset += offsets[-1]

    schema = "doc_id long, offset long, n_tokens long, control binary, data binary"
    return map_batches(sorted_docs, encode_batches, schema)


def _build_index(shards_df: DataFrame) -> DataFrame:
    """Build the index table. The single-partition sort handles only one row per shard."""
    shard_sizes = shards_df.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return shard_sizes.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_shards))
    )


def _read_part(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(literal_path(join(folder, table_name)))
