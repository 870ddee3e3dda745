"""Encoding and decoding documents with the streaming BPE transducer.

These jobs do not shuffle. Each input row produces one output row, so null and duplicate ids pass
through, and empty input produces empty output. Null text is treated as empty and has no tokens.
Texts are never truncated. Other columns are ignored. ``tokenizer`` is a JSON definition, as
returned by ``tokenization.read_tokenizer``.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from loglake.llm.arrays import (
    SLICE_BYTES,
    bounded_slices,
    flatten_bytes,
    flatten_lists,
    split_batches,
)
from loglake.llm.documents import select_id_and_text
from loglake.llm.tokenization import ID_TYPE, ChunkedEncoder
from loglake.llm.transducer import BpeModel, StreamingDecoder, StreamingEncoder
from loglake.llm.workers import map_batches

_IDS_PER_BATCH = 8192


def encode(docs: DataFrame, tokenizer: str, decode_again: bool = False) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, matching the tokenizers library.

    No special tokens are added, but those that appear in the text are recognised. With
    ``decode_again``, the same pass also returns ``decoded``, the text that a model would see.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        model, encode_texts = _load(definition.value)
        for batch in split_batches(batches, "text"):
            data, byte_offsets = flatten_bytes(encode_texts(batch["text"]))
            ids = data.view(ID_TYPE)
            offsets = byte_offsets // ID_TYPE.itemsize
            decoded = [_decode_each(model, ids, offsets)] if decode_again else []
            yield [
                batch["doc_id"],
                pa.LargeListArray.from_arrays(offsets, ids),
                *decoded,
            ]

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return the ``doc_id`` and ``decoded`` text for each row of ``ids``, keeping special tokens.

    A null list decodes to empty text. Null and out-of-vocabulary ids are skipped.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        model, _ = _load(definition.value)
        for batch in batches:
            sizes = batch["ids"].value_lengths().to_numpy()
            for row_slice in bounded_slices(sizes, SLICE_BYTES // ID_TYPE.itemsize):
                yield [
                    batch["doc_id"][row_slice],
                    _decode_each(model, *flatten_lists(batch["ids"][row_slice])),
                ]

    ids = array_compact(coalesce(col("ids").cast("array<long>"), array()))
    df = encoded.select(col("doc_id").cast("long").alias("doc_id"), ids.alias("ids"))
    return map_batches(df, decode_batches, "doc_id long, decoded string")


@lru_cache(maxsize=1)
def _load(definition: str) -> tuple[BpeModel, ChunkedEncoder]:
    """Load the model and encoder. The transducer resets after each chunk, so output is cacheable."""
    model = BpeModel(definition)

    def encode_chunk(chunk: str) -> list[int]:
        encoder = StreamingEncoder(model)
        return encoder.feed(chunk) + encoder.finish()

    return model, ChunkedEncoder(encode_chunk)


def _decode_each(model: BpeModel, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    decoder, texts = StreamingDecoder(model), []
    for start, stop in pairwise(offsets.tolist()):
        batch_bounds = pairwise([*range(start, stop, _IDS_PER_BATCH), stop])
        texts.append(
            "".join(decoder.feed(ids[lo:hi]) for lo, hi in batch_bounds)
            + decoder.finish()
        )
    return pa.array(texts, pa.string())
