"""Order-dependent calculations that avoid sorting all rows of a key in one task.

A window partitioned only by key sends all of the key's rows to one task, and a single gateway or
topic partition may hold a third of the data. These operators split the ordered rows into bounded
blocks, process each block separately, and carry only one or two rows per block across boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    sequence,
    when,
    zeroifnull,
)

from loglake.operators.grouping import spread


def rows_after_gaps(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    start_col: str,
    end_col: str,
    wider_than: int,
) -> DataFrame:
    """Return the intervals that start more than ``wider_than`` after the previous one ends.

    A key's intervals run from ``start_col`` to ``end_col`` and must not overlap, and ``block`` must
    be non-decreasing in their order. Adds a ``previous`` column with the previous interval's end.
    """
    previous_end = col("previous")
    follows_gap = col(start_col) - previous_end > wider_than
    within_block = Window.partitionBy(*keys, "_block").orderBy(start_col)
    neighbors_df = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(end_col).over(within_block),
            "_next": lead(start_col).over(within_block),
        }
    )
    # The first and last intervals of a key's blocks share one window partition. Gaps found within
    # a block are final and stay partitioned by block, however many there are.
    is_boundary = previous_end.isNull() | col("_next").isNull()
    across_blocks = Window.partitionBy(
        *keys, when(~is_boundary, col("_block"))
    ).orderBy(start_col)
    return (
        neighbors_df.filter(is_boundary | follows_gap)
        .withColumn(
            "previous", coalesce(previous_end, lag(end_col).over(across_blocks))
        )
        .filter(follows_gap)
        .drop("_block", "_next")
    )


def with_sum_before(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``sum_before``: the sum over a key's preceding rows, sorted by block and ``order_by``."""
    partials = _with_preceding_aggregates(df, keys, block, order_by, value_col, F.sum)
    total = zeroifnull("_in_block") + zeroifnull("_carried")
    return partials.select(*df.columns, total.alias("sum_before"))


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``max_before``: the maximum over a key's preceding rows, or null for its first row."""
    partials = _with_preceding_aggregates(df, keys, block, order_by, value_col, F.max)
    return partials.select(
        *df.columns, greatest("_in_block", "_carried").alias("max_before")
    )


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    reach: int,
    block_size: int,
    tasks: int = 1,
) -> DataFrame:
    """Add ``trailing_sum``: the sum of ``value_col`` over ``reach`` positions ending at each row.

    Positions are integers and may repeat within a key. Rows near the end of a block are replicated
    into the next block, so no window frame is truncated. The result keeps its ``block`` column and
    is partitioned by keys and block, which later windows can reuse without another shuffle. If
    ``tasks`` is above 1 it sets the partition count; otherwise Spark chooses.
    """
    if reach > block_size:
        raise ValueError("a frame cannot be longer than a block")
    source_block = floor(col(position_col) / block_size)
    last_block = floor((col(position_col) + (reach - 1)) / block_size)
    frame = (
        Window.partitionBy(*keys, "block")
        .orderBy(position_col)
        .rangeBetween(1 - reach, 0)
    )
    replicated = df.withColumn("block", explode(sequence(source_block, last_block)))
    return (
        spread(replicated, [*keys, "block"], tasks)
        .withColumn("trailing_sum", F.sum(value_col).over(frame))
        .filter(col("block") == source_block)
    )


def _with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add aggregates over the preceding rows in the same block and over all preceding blocks."""
    preceding = (Window.unboundedPreceding, -1)
    within_block = (
        Window.partitionBy(*keys, "_block").orderBy(*order_by).rowsBetween(*preceding)
    )
    across_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding)
    blocked_df = df.withColumn("_block", block)
    prefix_aggs = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias("_total"))
        .select(
            *keys, "_block", agg_func("_total").over(across_blocks).alias("_carried")
        )
    )
    joined = blocked_df.join(prefix_aggs, [*keys, "_block"])
    return joined.withColumn("_in_block", agg_func(value_col).over(within_block))
