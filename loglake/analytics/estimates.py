"""Approximate aggregations using sketches whose size does not grow with cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from loglake.analytics.addresses import daily_ip_counts
from loglake.functions.sketches import address_sketch
from loglake.functions.time import week_start, utc_date
from loglake.operators.records import filter_valid_ip_events

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of counters in a frequent-items sketch per possible heavy hitter.
COUNTERS_PER_HEAVY_HITTER = 10

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 512


def daily_sketches(logs: DataFrame) -> DataFrame:
    """Compute ``connections`` and a mergeable HLL ``sketch`` of IPs per ``date``, for storage."""
    return (
        filter_valid_ip_events(logs)
        .groupBy(utc_date("event_time").alias("date"))
        .agg(count("*").alias("connections"), address_sketch(col("ip")).alias("sketch"))
    )


def distinct_ips_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs per day, per week and overall, using only the daily sketches."""
    period_starts = [
        col("date").alias("day"),
        week_start("date").alias("week"),
        lit(None).cast("date").alias("all"),
    ]
    return (
        sketches.unpivot(["connections", "sketch"], period_starts, "period", "start")
        .groupBy("period", col("start").cast("string").alias("period_start"))
        .agg(
            F.sum("connections").alias("connections"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ips"),
        )
    )


def heavy_hitters(logs: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find IPs and agents that make up at least ``1 / one_in`` of their field's non-null values.

    A single scan builds a frequent-items sketch in each task. Counts are never underestimated, and
    are overestimated by less than a third of the threshold, so no heavy hitter is missed and no
    value far below the threshold is reported.
    """
    counters = lit(COUNTERS_PER_HEAVY_HITTER * one_in)
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        logs.unpivot([], ["ip", "agent"], "field", "value")
        .filter(col("value").isNotNull())
        .withColumn("lane", pmod(spark_partition_id(), lit(MERGE_BUCKETS)))
        .groupBy("field", "lane")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy("field")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), counters).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
        .select("field", "total", inline(top_items).alias("value", "approx_count"))
        .filter(col("approx_count") * one_in >= col("total"))
        .drop("total")
    )


def load_quantiles(logs: DataFrame) -> DataFrame:
    """Compute each day's IP count and approximate quantiles of connections per IP."""
    percentiles = (50, 90, 99)
    fractions = [pct / 100 for pct in percentiles]
    daily_stats = (
        daily_ip_counts(logs)
        .groupBy("date")
        .agg(
            count("*").alias("ips"),
            percentile_approx("count", fractions, QUANTILE_ACCURACY).alias("loads"),
        )
    )
    quantile_cols = (
        get("loads", i).alias(f"p{pct}") for i, pct in enumerate(percentiles)
    )
    return daily_stats.select(
        col("date").cast("string").alias("day"), "ips", *quantile_cols
    )
