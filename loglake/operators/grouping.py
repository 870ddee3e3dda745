"""Aggregation on high-cardinality keys, with tasks sized by row count.

Spark aggregates map-side and sizes tasks by compressed bytes. A log row takes a few bytes on disk
but over a hundred in a hash table, so when most keys are unique, one input split needs gigabytes
of memory. These operators count the rows and repartition them before aggregating.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    posexplode,
    rand,
    when,
    xxhash64,
)

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_500_000

# By default Spark streams shuffle writes for up to this many partitions. Above that it buffers each
# input split, spilling as needed, so tasks grow to their maximum size before more are added.
_STREAMING_PARTITIONS = 200

# Expected number of hits in the hot key sample for a key with one task's worth of rows.
_HOT_KEY_SAMPLE_HITS = 100

# Keys with at most this many sample hits are treated as noise, however small the tasks are.
_NOISE_SAMPLE_HITS = 10

# Maximum number of keys collected to the driver. Any other key has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def estimate_task_count(rows: DataFrame, count: int | None = None) -> int:
    """Estimate the task count for ``rows``: 1 for a small input or a stream with no count.

    Pass the row ``count`` to avoid a scan.
    """
    if count is None:
        count = 0 if rows.isStreaming else rows.count()
    if count <= ROWS_PER_TASK:
        return 1
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        min(math.ceil(count / ROWS_PER_TASK), _STREAMING_PARTITIONS),
        math.ceil(count / MAX_ROWS_PER_TASK),
    )


def estimate_tasks_and_hot_keys(
    rows: DataFrame, *groupings: Sequence[str], share: float = 1.0
) -> tuple[int, list[Column]]:
    """Return the task count for ``rows`` and a hot key predicate per grouping, using one scan.

    A key is hot if it has more than ``share`` of a task's rows. Detection uses a sample, so the
    predicates may route rows but must not affect results. No key is hot if the input fits one task.
    """
    if rows.isStreaming:
        return estimate_task_count(rows), [lit(False)] * len(groupings)
    key_hashes = {
        index: xxhash64(*columns) for index, columns in enumerate(groupings, 1)
    }
    fraction = min(_HOT_KEY_SAMPLE_HITS / (share * ROWS_PER_TASK), 1.0)
    # Grouping 0 has a constant key and counts all rows. The others count only sampled rows.
    unsampled_keys = array(lit(0))
    sampled_keys = array(lit(0), *key_hashes.values())
    grouping_keys = when(rand(seed=0) < fraction, sampled_keys).otherwise(
        unsampled_keys
    )
    top_keys = (
        rows.select(posexplode(grouping_keys).alias("grouping", "key"))
        .groupBy("grouping", "key")
        .agg(F.count("*").alias("hits"))
        .filter(col("hits") > _NOISE_SAMPLE_HITS)
        .orderBy(desc("hits"))
        .take(_MAX_HOT_KEYS)
    )
    count = top_keys[0].hits if top_keys else 0
    tasks = estimate_task_count(rows, count)
    hot_keys = [
        row
        for row in top_keys
        if tasks > 1 and row.hits / fraction > share * count / tasks
    ]
    return tasks, [
        key_hash.isin([row.key for row in hot_keys if row.grouping == index])
        for index, key_hash in key_hashes.items()
    ]


def spread(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition ``rows`` by key into ``tasks`` partitions. This is a no-op for a single task."""
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    tasks: int,
    is_hot: Column | None = None,
) -> DataFrame:
    """Apply ``reducer``, which must process each key independently. Keys may be null.

    Keys with more than one task's worth of rows are aggregated map-side, so their rows are never
    shuffled to a single task. They are detected by sampling, which affects routing but not results.
    Pass ``is_hot`` from ``estimate_tasks_and_hot_keys`` to avoid the sampling scan.
    """
    if tasks == 1:
        return reducer(rows)
    if is_hot is None:
        key_hash = xxhash64(*keys)
        hits = (
            rows.sample(min(_HOT_KEY_SAMPLE_HITS / ROWS_PER_TASK, 1.0), seed=0)
            .groupBy(key_hash)
            .count()
        )
        hot_keys = [
            key for key, _ in hits.filter(col("count") > _HOT_KEY_SAMPLE_HITS).collect()
        ]
        is_hot = key_hash.isin(hot_keys)
    # If there are no hot keys, the optimizer prunes the second union branch and its scan.
    return reducer(spread(rows.filter(~is_hot), keys, tasks)).unionByName(
        reducer(rows.filter(is_hot))
    )


def count_rows(rows: DataFrame, tasks: int, is_hot: Column | None = None) -> DataFrame:
    """Return each distinct row with its ``count``, treating nulls as equal."""
    keys = rows.columns
    return reduce_by_key(rows, keys, lambda df: df.groupBy(keys).count(), tasks, is_hot)
