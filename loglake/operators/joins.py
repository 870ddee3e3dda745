"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from loglake.functions.evaluation import evaluate_once
from loglake.session import materialize_and_aggregate

# Broadcast threshold for narrow rows, equivalent to a hash table of 100 to 200 MB per executor.
MAX_BROADCAST_ROWS = 2_000_000


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, letting Spark split skewed partitions.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. An aggregate on the join key is not
    reshuffled, so all rows of a hot key would end up in one task. Hiding the partitioning before
    and after the join prevents that, and costs nothing if the aggregate is broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how in ("inner", "left_semi"):
        # Spark would infer this filter on one side only, preventing reuse of the common subplan.
        df, agg_df = (
            side.filter(col(join_keys[0]).isNotNull()) for side in (df, agg_df)
        )
    joined = df.join(_hide_partitioning(agg_df, join_keys[0]), join_keys, how)
    return _hide_partitioning(joined, join_keys[0])


def broadcast_if_few(
    df: DataFrame, row_count: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within ``limit``; otherwise leave it to shuffle."""
    return broadcast(df) if row_count <= limit else df


def split_hot_keys(df: DataFrame, key: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key occurs at most ``limit`` times and rows with hot keys.

    The first part can use a simpler plan that handles each key in one task. ``key`` must not be
    null.
    """
    key_counts = df.groupBy(key).count()
    hot_df, num_keys = materialize_and_aggregate(
        key_counts.filter(col("count") > limit), count("*")
    )
    if not num_keys:
        return df, df.limit(0)
    hot_keys = broadcast_if_few(hot_df.select(key), num_keys)
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` with an identical column whose partitioning is unknown to the planner."""
    return df.withColumn(key, evaluate_once(col(key)))
