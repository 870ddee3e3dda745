"""Exact and near-duplicate line removal across a corpus.

Two lines are within edit distance ``k`` if and only if they share a variant reachable in at most
``k`` edits in total, where an edit deletes a character from one line or masks the same position in
both (Mor and Fraenkel, 1982; Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
Variant hashes therefore serve as join keys. Each line is paired only with the earliest line that
has the variant, which avoids an all-pairs comparison.

A line has about two variants per character for each edit. Two lossless optimisations limit the
cost: exact duplicates are handled first, and variants that cannot match are never generated.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    floor,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loglake.functions.evaluation import let_bind
from loglake.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_by_key,
    temp_column_name,
    text_or_empty,
)
from loglake.llm.workers import map_batches
from loglake.operators.joins import broadcast_if_few, skew_aware_join
from loglake.session import materialize_and_aggregate, staged

# Identifies a line. Column order matters: this is also the sort key that decides which is earlier.
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_LINE_HASH = ["hash_high", "hash_low"]
_LINE_KEY_SCHEMA = "doc_order long, text_hash long, line_no int"
_VARIANTS_SCHEMA = f"{_LINE_KEY_SCHEMA}, variant long, deleted int, spare int"
_VARIANTS_PER_BATCH = 200_000

# Variants use a polynomial hash modulo 2**64, so an edit updates the hash in constant time.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))
_BLANK = np.uint64(0x110001)


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, count_column: str = "n_removed"
) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then position. The earlier line may be
    in the same document and may itself be removed. Empty lines and lines of only ASCII whitespace
    are always kept. Each near-duplicate candidate costs ``O(length ** max_edits)``.

    All rows and columns are preserved. ``count_column`` is added or replaced with the number of
    lines removed. Null text stays null, and text with every line removed becomes empty. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and get the same result. Empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    lines = _explode_lines(docs)
    with ExitStack() as stack:
        signatures = stack.enter_context(staged(_compute_signatures(lines, max_edits)))
        distinct_lines = stack.enter_context(staged(_first_occurrences(signatures)))
        duplicates = _find_exact_duplicates(signatures, distinct_lines)
        if max_edits:
            candidates = _find_candidates(distinct_lines, lines, max_edits, stack)
            duplicates = duplicates.union(
                _find_near_duplicates(candidates, max_edits, stack)
            )
        removals, total_removed = materialize_and_aggregate(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                collect_set("line_no").alias("line_nos")
            ),
            zeroifnull(F.sum(size("line_nos"))),
        )
    match_column = temp_column_name()
    line_nos = col(match_column)["line_nos"]
    text = when(line_nos.isNull(), col("text")).otherwise(_remove_lines(line_nos))
    num_removed = zeroifnull(array_size(line_nos)).cast("long")
    return (
        join_by_key(
            docs, broadcast_if_few(removals, total_removed), "left", match_column
        )
        .withColumns({"text": text, count_column: num_removed})
        .drop(match_column)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(*document_key(), split(text_or_empty(), "\n").alias("lines"))
    lines = keyed.select(
        *DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(r"\S"))


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return let_bind(split(text_or_empty(), "\n"), join_remaining_lines)


def _segments(max_edits: int) -> Iterator[tuple[Column, Column, Column]]:
    """Yield the label, start and end of each segment a line may share with a near-duplicate.

    If the shorter of two near-duplicates is split into ``max_edits + 1`` segments, at least one is
    unedited, with no more edits than segments on either side of it (Li et al., "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    for length_diff in range(num_segments):
        shorter_len = col("length").cast("long") - length_diff
        for i in range(num_segments):
            num_after = max_edits - i
            start, end = (
                floor(shorter_len * edge / num_segments) for edge in (i, i + 1)
            )
            for shift in range(
                max(-i, length_diff - num_after), min(i, length_diff + num_after) + 1
            ):
                yield shorter_len * num_segments + i, (start + shift).cast("int"), (
                    end + shift
                ).cast("int")


def _compute_signatures(lines: DataFrame, max_edits: int) -> DataFrame:
    """Reduce each line to a 128-bit hash, its length and segment hashes to keep shuffles small."""
    segments = [
        xxhash64(label, substring("line", start + 1, end - start))
        for label, start, end in _segments(max_edits)
    ]
    hashes = [xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH]
    with_length = lines.withColumn("length", length("line"))
    return with_length.select(
        *_LINE_KEY, *hashes, "length", array(*segments).alias("segments")
    )


def _first_occurrences(signatures: DataFrame) -> DataFrame:
    """Return the earliest signature of each distinct line, with its frequency in ``copies``."""
    first = F.min(struct(*_LINE_KEY, "length", "segments")).alias("first")
    grouped = signatures.groupBy(_LINE_HASH).agg(first, count("*").alias("copies"))
    return grouped.select(*_LINE_HASH, "first.*", "copies")


def _find_exact_duplicates(
    signatures: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the keys of all later occurrences. Spark handles join skew from very common lines."""
    first_keys = distinct_lines.filter("copies > 1").select(
        *_LINE_HASH, struct(_LINE_KEY).alias("first")
    )
    occurrences = signatures.join(first_keys, _LINE_HASH)
    return occurrences.filter(struct(_LINE_KEY) != col("first")).select(_LINE_KEY)


def _find_candidates(
    distinct_lines: DataFrame, lines: DataFrame, max_edits: int, stack: ExitStack
) -> DataFrame:
    """Return the lines that share a segment with another. Only these can be near-duplicates.

    ``[fixed_from, fixed_to)`` is the intersection of a line's shared segments and needs no edits.
    """
    segments = distinct_lines.select(
        *_LINE_KEY, "length", posexplode("segments").alias("nth", "segment")
    )
    shared_segments = _filter_duplicate_keys(segments, "segment")
    _, starts, ends = zip(*_segments(max_edits))
    spans = shared_segments.groupBy(_LINE_KEY).agg(
        F.max(array(*starts)[col("nth")]).alias("fixed_from"),
        F.min(array(*ends)[col("nth")]).alias("fixed_to"),
    )
    with staged(spans) as spans:
        with_text = lines.join(broadcast_if_few(spans, spans.count()), _LINE_KEY)
        return stack.enter_context(staged(with_text))


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, stack: ExitStack
) -> DataFrame:
    """Return the keys of lines that share a variant with an earlier line and pass verification."""
    # Each line expands into many variants, so repartition even a small input across all cores.
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    repartitioned = candidates.repartition(
        max(parallelism, len(candidates.inputFiles())), *_LINE_KEY
    )
    variants = map_batches(
        repartitioned,
        lambda batches: _generate_variant_batches(batches, max_edits),
        _VARIANTS_SCHEMA,
    )
    shared_variants = stack.enter_context(
        staged(_filter_duplicate_keys(variants, "variant"))
    )
    keyed_variants = shared_variants.withColumn("place", struct(_LINE_KEY))
    # A variant with `spare` edits remaining can match one with at most that many deletions.
    earliest = [
        F.min(when(col("deleted") <= n, col("place"))) for n in range(max_edits + 1)
    ]
    first_keys = keyed_variants.groupBy("variant").agg(array(*earliest).alias("firsts"))
    pairs = (
        skew_aware_join(keyed_variants, first_keys, "variant")
        .select("place", col("firsts")[col("spare")].alias("earlier"))
        .filter(col("earlier") < col("place"))
        .distinct()
    )
    texts = candidates.select(struct(_LINE_KEY).alias("place"), "line")
    text_pairs = pairs.join(texts, "place").join(
        texts.toDF("earlier", "earlier_line"), "earlier"
    )
    return _verify_candidates(
        text_pairs.select("line", "earlier_line", "place.*"), max_edits
    )


def _verify_candidates(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Check edit distances in linear time; Spark's ``levenshtein`` is quadratic in line length."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            lines = (
                map(_to_code_points, batch[name].to_pylist())
                for name in ("line", "earlier_line")
            )
            is_match = [
                _is_within_edit_distance(left, right, max_edits)
                for left, right in zip(*lines)
            ]
            yield batch.select(_LINE_KEY).filter(pa.array(is_match, pa.bool_())).columns

    return map_batches(pairs, verify_partition, _LINE_KEY_SCHEMA)


def _is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check for an edit distance of at most ``max_edits``, branching at the first mismatch."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return abs(len(left) - len(right)) <= max_edits
    pos = mismatches[0]
    skips = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        _is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in skips
    )


def _to_code_points(line: str) -> np.ndarray:
    """Return the code points plus one, so that none is zero and the hash depends on the length."""
    return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + 1


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = rows.groupBy(key).count().filter(col("count") > 1).select(key)
    return skew_aware_join(rows, duplicate_keys, key, "left_semi")


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[list]:
    hashes, metadata, num_buffered = [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            codes = _to_code_points(row["line"])
            positions = np.arange(len(codes))
            editable = positions[
                (positions < row["fixed_from"]) | (positions >= row["fixed_to"])
            ]
            for variants, deletions, edits_left in _generate_variant_hashes(
                codes, editable, max_edits
            ):
                hashes.append(variants)
                metadata.append(
                    [*(row[name] for name in _LINE_KEY), deletions, edits_left]
                )
                if (
                    num_buffered := num_buffered + len(variants)
                ) >= _VARIANTS_PER_BATCH:
                    yield _variant_columns(hashes, metadata)
                    hashes, metadata, num_buffered = [], [], 0
    if hashes:
        yield _variant_columns(hashes, metadata)


def _variant_columns(
    hashes: list[np.ndarray], metadata: list[list[int]]
) -> list[np.ndarray]:
    *line_key, deletions, edits_left = np.repeat(
        np.array(metadata).T, list(map(len, hashes)), axis=1
    )
    return [*line_key, np.concatenate(hashes).view(np.int64), deletions, edits_left]


def _generate_variant_hashes(
    codes: np.ndarray,
    editable: np.ndarray,
    edits_left: int,
    deletions: int = 0,
    include_original: bool = True,
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield groups of a line's variant hashes with their deletion count and remaining edits."""
    weights = np.full(len(codes), _HASH_BASE).cumprod()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), (codes * weights).cumsum()))
    line_hash = prefix_sums[-1:]
    if include_original:
        yield line_hash, deletions, edits_left
    deletion_hashes = (
        prefix_sums[editable]
        + (line_hash - prefix_sums[editable + 1]) * _HASH_BASE_INVERSE
    )
    # Deleting any character in a run of identical characters gives the same variant.
    duplicate_indices = np.flatnonzero(deletion_hashes[1:] == deletion_hashes[:-1])
    yield np.delete(deletion_hashes, duplicate_indices), deletions + 1, edits_left - 1
    yield line_hash + (_BLANK - codes[editable]) * weights[
        editable
    ], deletions, edits_left - 1
    for i, pos in enumerate(editable if edits_left > 1 else ()):
        masked = codes.copy()
        remaining = editable[i + 1 :]
        masked[pos] = _BLANK
        yield from _generate_variant_hashes(
            masked, remaining, edits_left - 1, deletions, False
        )
        yield from _generate_variant_hashes(
            np.delete(codes, pos), remaining - 1, edits_left - 1, deletions + 1, False
        )
