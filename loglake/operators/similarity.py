"""A Jaccard similarity join that finds similar sets without comparing all pairs.

1. Encode each set as a bitmap, with one row per non-zero 64-bit word.
2. Deduplicate identical sets by fingerprint (``kind``), keeping one representative of each.
3. Bucket the representatives by MinHash LSH band; only those that share a bucket are candidates.
4. Split large buckets by their sets' rarest items (prefix filtering). No qualifying pair is lost.
5. Verify the candidates against their bitmaps, then expand fingerprints back to set IDs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from loglake.operators.joins import skew_aware_join
from loglake.session import materialize, materialize_and_aggregate

# A pair with similarity s shares a bucket with probability 1 - (1 - s**6)**16: 99.2% at 0.8.
BANDS = 16
HASHES_PER_BAND = 6

# Bucket size above which a bucket is split. Also limits the matches per row for one salted key.
LARGE_BUCKET_THRESHOLD = 128

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    bucket_limit: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with exact ``shared`` item count and Jaccard ``similarity``.

    ``members`` has an ``id`` and an integer ``item`` from a bounded range, such as calendar
    minutes; duplicate rows are allowed. No returned pair is below ``threshold``. The bands are
    tuned for thresholds of 0.8 and above, where the false negative rate is under 1%.
    """
    bitmaps = materialize(_build_bitmaps(members).filter(col("size") >= min_size))
    signatures = materialize(_compute_signatures(bitmaps))
    representative_ids = (
        signatures.groupBy("kind").agg(F.min("id").alias("id")).select("id")
    )
    distinct_sets = signatures.join(representative_ids, "id", "left_semi")
    similar_pairs = _verify_candidates(
        _find_candidate_pairs(distinct_sets, bitmaps, threshold, bucket_limit),
        bitmaps,
        threshold,
    )
    duplicate_sets = signatures.groupBy("kind", "size").count().filter(col("count") > 1)
    identical_pairs = duplicate_sets.select(
        col("kind").alias("kind_a"),
        col("kind").alias("kind_b"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    pairs = similar_pairs.unionByName(identical_pairs)
    for side in "ab":
        ids = _add_column_suffix(signatures.select("kind", "id"), side)
        pairs = _salted_join(pairs, ids, f"kind_{side}", f"id_{side}", bucket_limit)
    is_unique_pair = (col("kind_a") != col("kind_b")) | (col("id_a") < col("id_b"))
    return pairs.filter(is_unique_pair).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "shared",
        "similarity",
    )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Encode each set as one row of ``bits`` per bitmap ``word``, with the set's total ``size``."""
    bit_offset = col("item").bitwiseAND(_WORD_BITS - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    return (
        members.groupBy("id", shiftright("item", _WORD_SHIFT).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .withColumn("size", F.sum(bit_count("bits")).over(Window.partitionBy("id")))
    )


def _explode_bitmaps(bitmaps: DataFrame) -> DataFrame:
    exploded = bitmaps.withColumn(
        "place", explode(sequence(lit(0), lit(_WORD_BITS - 1)))
    )
    item = (col("word") * _WORD_BITS + col("place")).alias("item")
    return exploded.filter(getbit("bits", "place") == 1).select("id", "size", item)


def _compute_signatures(bitmaps: DataFrame) -> DataFrame:
    """Return each set's ``size``, MinHash ``bands`` and 128-bit fingerprint (``kind``)."""

    def hash_band(index: int) -> Column:
        seeds = range(index * HASHES_PER_BAND, (index + 1) * HASHES_PER_BAND)
        min_hashes = ", ".join(
            f"min(xxhash64(mixed ^ xxhash64({seed})))" for seed in seeds
        )
        return expr(f"xxhash64({min_hashes})")

    fingerprint = struct(
        bit_xor("mixed").alias("low"), bit_xor(xxhash64("mixed")).alias("high")
    )
    return (
        _explode_bitmaps(bitmaps)
        .withColumn("mixed", xxhash64("item"))
        .groupBy("id", "size")
        .agg(
            fingerprint.alias("kind"),
            array(*map(hash_band, range(BANDS))).alias("bands"),
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, bitmaps: DataFrame, threshold: float, bucket_limit: int
) -> DataFrame:
    """Return distinct pairs of sets that share a bucket and have a size ratio >= ``threshold``."""
    entries = signatures.select("id", "kind", "size", explode("bands").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("load")).filter(col("load") > 1)
    )
    collisions = skew_aware_join(entries, bucket_sizes, "bucket")
    entries, max_bucket_size = materialize_and_aggregate(collisions, F.max("load"))
    if (max_bucket_size or 0) > bucket_limit:
        refined = _apply_prefix_filter(
            entries.filter(col("load") > bucket_limit), bitmaps, threshold
        )
        entries = materialize(
            entries.filter(col("load") <= bucket_limit).unionByName(refined)
        )
    left, right = (
        _add_column_suffix(entries.drop("load"), side, "bucket") for side in "ab"
    )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    return (
        _salted_join(left, right, "bucket", "id_b", bucket_limit)
        .filter((col("id_a") < col("id_b")) & (size_ratio >= threshold))
        .drop("bucket")
        .distinct()
    )


def _apply_prefix_filter(
    entries: DataFrame, bitmaps: DataFrame, threshold: float
) -> DataFrame:
    """Split each bucket by the rarest items of its sets (prefix filtering).

    A set of size n shares at least ``threshold * n`` items with any match, including one of its
    ``n - threshold * n + 1`` rarest. Pairs that share only frequent items are pruned.
    When the sets are all near-duplicates, this would repeat each pair for many items, so a
    bucket is split only if that reduces its number of comparisons.
    """
    items = _explode_bitmaps(
        bitmaps.join(entries.select("id").distinct(), "id", "left_semi")
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("count", "item"))
    prefix_items = (
        skew_aware_join(items, items.groupBy("item").count(), "item")
        .withColumn("rank", rank)
        .filter((col("size") - col("rank") + 1) / col("size") >= threshold)
        .select("id", "item")
    )
    prefix_entries = materialize(entries.join(prefix_items, "id"))
    buckets_to_split = (
        prefix_entries.groupBy("bucket", "load", "item")
        .count()
        .groupBy("bucket")
        .agg(F.sum((col("count") / col("load")) ** 2).alias("relative_cost"))
        .filter(col("relative_cost") < 1)
    )
    split_entries = skew_aware_join(
        prefix_entries, buckets_to_split, "bucket", "left_semi"
    )
    refined = split_entries.withColumn("bucket", xxhash64("bucket", "item")).drop(
        "item"
    )
    return skew_aware_join(
        entries, buckets_to_split, "bucket", "left_anti"
    ).unionByName(refined)


def _verify_candidates(
    candidates: DataFrame, bitmaps: DataFrame, threshold: float
) -> DataFrame:
    left, right = (
        _add_column_suffix(bitmaps.drop("size"), side, "word") for side in "ab"
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        candidates.join(left, "id_a")
        .join(right, ["id_b", "word"])
        .groupBy("kind_a", "kind_b", "size_a", "size_b")
        .agg(F.sum(bit_count(col("bits_a").bitwiseAND(col("bits_b")))).alias("shared"))
        .select(
            "kind_a",
            "kind_b",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, rows_per_salt: int
) -> DataFrame:
    """Inner join on a salted key, with about ``rows_per_salt`` right rows per key and salt."""
    salt_counts = right.groupBy(key).agg(
        ceil(count("*") / rows_per_salt).alias("lanes")
    )
    salt = pmod(xxhash64(salt_by), col("lanes")) + 1
    all_salts = explode(sequence(lit(1), "lanes"))
    salted_right = skew_aware_join(right, salt_counts, key).withColumn("lane", salt)
    replicated_left = skew_aware_join(left, salt_counts, key).withColumn(
        "lane", all_salts
    )
    return replicated_left.join(salted_right, [key, "lanes", "lane"]).drop(
        "lanes", "lane"
    )


def _add_column_suffix(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )
