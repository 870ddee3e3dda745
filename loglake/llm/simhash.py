"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct
from xxhash import xxh64_intdigest

from loglake.llm.arrays import split_batches
from loglake.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    select_id_and_text,
    join_by_key,
    temp_column_name,
)
from loglake.llm.hamming_join import hamming_components
from loglake.llm.workers import map_batches
from loglake.operators.joins import broadcast_if_few, skew_aware_join
from loglake.session import materialize, materialize_and_aggregate, staged

HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def compute_simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (long) and near-duplicate ``component_id``.

    Documents match if their fingerprints are within Hamming distance ``max_distance``, with no
    false negatives. Each connected component is identified by its smallest id. Texts are never
    truncated. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. Rows with a null id are also matched, and ``component_id`` is null only if
    all ids in the component are null. Empty input gives empty output. Other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_aware_join(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by text hash,
    then arbitrarily among rows with the same id and text.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    key = struct(*DOCUMENT_KEY)
    key_counts = members.groupBy("group", *DOCUMENT_KEY).count()
    canonical_keys = members.groupBy("group").agg(F.min(key).alias("keeper"))
    # Most rows are the only canonical row in their group and pass through unchanged.
    flagged = skew_aware_join(key_counts, canonical_keys, "group").withColumn(
        "stays", key == col("keeper")
    )
    duplicate_keys, (n_duplicate_keys, n_tied_keys) = materialize_and_aggregate(
        flagged.filter(~col("stays") | (col("count") > 1)).select(
            *DOCUMENT_KEY, "stays"
        ),
        struct(count("*"), count_if("stays")),
    )
    unique_docs = join_by_key(
        docs, broadcast_if_few(duplicate_keys, n_duplicate_keys), "left_anti"
    )
    tied_keys = broadcast_if_few(duplicate_keys.filter("stays"), n_tied_keys)
    tied_docs = join_by_key(docs, tied_keys, "left_semi")
    key_col = temp_column_name()
    deduplicated = tied_docs.withColumn(
        key_col, struct(*document_key())
    ).dropDuplicates([key_col])
    return unique_docs.union(deduplicated.drop(key_col))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, document key, ``fingerprint`` and numeric ``group`` id."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance not negative"
        )

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = np.array(
                [compute_simhash(text, shingle_words) for text in texts], np.int64
            )
            yield [*batch.drop_columns("text").columns, fingerprints]

    keyed_docs = select_id_and_text(docs).select("*", *document_key())
    schema = "doc_id long, doc_order long, text_hash long, fingerprint long"
    with (
        staged(
            map_batches(keyed_docs, fingerprint_batches, schema)
        ) as doc_fingerprints,
        staged(
            doc_fingerprints.select("fingerprint").distinct()
        ) as distinct_fingerprints,
    ):
        groups = hamming_components(distinct_fingerprints, max_distance).toDF(
            "fingerprint", "group"
        )
        joined = doc_fingerprints.join(groups, "fingerprint", "left")
        return materialize(joined.withColumn("group", coalesce("group", "fingerprint")))
