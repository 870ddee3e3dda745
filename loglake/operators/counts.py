"""Connection counts by IP address, user agent and day, overall or per time window.

Counts are partially aggregated in each task before the shuffle, so a heavily skewed key costs no
more than any other.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, struct, when

from loglake.functions.time import WINDOW, format_duration, slot_index, slot_start
from loglake.operators.records import format_day, filter_valid_event_time, with_date

# Maps each standard metric to its grouping column.
METRIC_KEYS = {"ip": "ip", "agent": "agent", "daily": "day"}


def count_by(logs: DataFrame, key: str) -> DataFrame:
    """Count rows by any column or by the derived ``day``. Nulls form their own group."""
    if key != "day":
        return logs.groupBy(key).count()
    return format_day(with_date(logs).groupBy(key).count())


def count_by_window(
    events: DataFrame, *keys: str, size: int = WINDOW, slide: int | None = None
) -> DataFrame:
    """Count rows by event-time ``window`` and keys, on a batch or a watermarked stream."""
    window = F.window(
        "event_time", format_duration(size), format_duration(slide or size)
    )
    return events.groupBy(window, *keys).count()


def metric_counts(logs: DataFrame, *within: str) -> DataFrame:
    """Compute all standard metrics (``metric``, ``label``, ``count``) in one scan and shuffle."""
    keys = list(METRIC_KEYS.values())
    metric = coalesce(
        *(when(grouping(key) == 0, name) for name, key in METRIC_KEYS.items())
    )
    label = coalesce(*(col(key).cast("string") for key in keys))
    return (
        with_date(logs)
        .groupingSets([[*within, key] for key in keys], *within, *keys)
        .agg(metric.alias("metric"), count("*").alias("count"))
        .select("metric", *within, label.alias("label"), "count")
    )


def window_metric_counts(logs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Compute ``metric_counts`` per tumbling ``window``, skipping rows with no event time."""
    slot = col("slot")
    window = struct(
        slot_start(slot, size).alias("start"), slot_start(slot + 1, size).alias("end")
    )
    counts = metric_counts(
        filter_valid_event_time(logs).withColumn(
            "slot", slot_index("event_time", size)
        ),
        "slot",
    )
    return counts.select("metric", window.alias("window"), "label", "count")


def union_metrics(metric_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-metric DataFrames, renaming each one's key column to ``label``."""
    labelled_dfs = (
        df.withColumnRenamed(METRIC_KEYS[metric], "label").select(
            lit(metric).alias("metric"), "*"
        )
        for metric, df in metric_dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def pivot_counts(counts: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum each input's ``count`` by key into a column named after the input, defaulting to 0.

    A single aggregation replaces a chain of outer joins and lets null keys match.
    """
    tagged_dfs = (
        df.select(*keys, "count", lit(side).alias("side"))
        for side, df in enumerate(counts.values())
    )
    sums = (
        F.sum(when(col("side") == side, col("count")).otherwise(0)).alias(name)
        for side, name in enumerate(counts)
    )
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*sums)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` at its position."""
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    index = df.columns.index("window")
    return df.select(*df.columns[:index], *bounds, *df.columns[index + 1 :])
