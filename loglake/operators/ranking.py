"""Top-k lists and exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exists,
    expr,
    row_number,
    shiftright,
    when,
)

# Values that differ only in this many low bits share a bin, so a bin has at most 65,536 values.
BIN_BITS = 16


def top_by_count(
    counts: DataFrame, group_col: str, item_col: str, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows by ``count``, with ``rank`` and the group ``total``.

    Ties are broken by ascending item. Spark pushes the ``row_number`` limit into every map task, so
    only each task's top rows are shuffled. The total is aggregated separately because a sum over
    the same window would disable that optimization.
    """
    window = Window.partitionBy(group_col).orderBy(desc("count"), item_col)
    top_rows = counts.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= limit
    )
    totals = counts.groupBy(col(group_col).alias("_group")).agg(
        F.sum("count").alias("total")
    )
    # A plain equi-join would add a null filter to one side only, so counts would be computed twice.
    return top_rows.join(totals, col(group_col).eqNullSafe(col("_group"))).drop(
        "_group"
    )


def exact_percentiles(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int],
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Compute ``p<percent>`` columns per group: the value at rank ``ceil(percent * n / 100)``.

    ``histogram`` holds the ``count`` of each integer value in a group. Each rank is first located
    in a coarse bin, and only the bins that contain a target rank are sorted.
    """

    def nearest_rank(percent: int) -> Column:
        return expr(f"(total * {percent} + 99) div 100")

    binned = histogram.withColumn("bin", shiftright(value_col, bin_bits))
    group_window = Window.partitionBy(group_col)
    bins = (
        binned.groupBy(group_col, "bin")
        .agg(F.sum("count").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn("through", F.sum("size").over(group_window.orderBy("bin")))
        .withColumn("below", col("through") - col("size"))
    )
    ranks = array(*map(nearest_rank, percents))
    target_bins = bins.filter(
        exists(ranks, lambda rank: rank.between(bins.below + 1, bins.through))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(group_col, "bin").orderBy(value_col)
    )
    ranked = binned.join(target_bins, [group_col, "bin"]).withColumn(
        "reached", col("below") + running_count
    )
    return ranked.groupBy(group_col).agg(
        *(
            F.min(when(col("reached") >= nearest_rank(percent), col(value_col))).alias(
                f"p{percent}"
            )
            for percent in percents
        )
    )
