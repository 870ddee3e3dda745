"""IP address activity reports: top IPs, new and returning IPs, retention and sampling.

Any non-null string counts as an IP. Windows partitioned by IP hold one row per day or week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loglake.functions.addresses import canonical_ip
from loglake.functions.time import week_start, utc_date
from loglake.operators.joins import skew_aware_join
from loglake.operators.ranking import top_by_count
from loglake.operators.records import filter_valid_ip_events
from loglake.schemas import LOG_FIELDS
from loglake.session import materialize

ACTIVE_DAYS = 7
_SAMPLE_BUCKETS = 1_000_000


def top_ips_per_day(logs: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's top IPs, with their share of daily traffic and previous-day count."""
    ip_window = Window.partitionBy("ip").orderBy("date")
    was_active = datediff("date", lag("date").over(ip_window)) == 1
    previous_count = when(was_active, lag("count").over(ip_window)).otherwise(0)
    counts = daily_ip_counts(logs).withColumn("previous_count", previous_count)
    return top_by_count(counts, "date", "ip", top).select(
        col("date").cast("string").alias("day"),
        "rank",
        "ip",
        "count",
        (col("count") / col("total")).alias("share"),
        "previous_count",
    )


def daily_active_ips(logs: DataFrame) -> DataFrame:
    """Count active, new, returning and rolling seven-day active IPs per day.

    Each active day counts its IP for seven days or until the IP's next active day, whichever is
    sooner. These intervals do not overlap, so a sum gives the exact distinct count.
    """
    ip_window = Window.partitionBy("ip").orderBy("date")
    days_until_next = datediff(lead("date").over(ip_window), "date")
    active_days = daily_ip_counts(logs).select(
        "date",
        lag("date").over(ip_window).isNull().alias("is_new"),
        least(days_until_next, lit(ACTIVE_DAYS)).alias("span"),
    )
    exploded_spans = (
        active_days.groupBy("date", "is_new", "span")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("span") - 1)))
    )
    same_day_count = when(col("age") == 0, col("count")).otherwise(0)
    return (
        exploded_spans.groupBy(date_add("date", col("age")).cast("string").alias("day"))
        .agg(
            F.sum(same_day_count).alias("active_ips"),
            F.sum(when(col("is_new"), same_day_count).otherwise(0)).alias("new_ips"),
            F.sum(when(~col("is_new"), same_day_count).otherwise(0)).alias(
                "returning_ips"
            ),
            F.sum("count").alias("active_7d"),
        )
        .filter(col("active_ips") > 0)
    )


def retention_cohorts(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of IPs first seen in the same week."""
    active_weeks = (
        filter_valid_ip_events(logs)
        .select("ip", week_start(utc_date("event_time")).alias("week"))
        .distinct()
    )
    cohort_counts = (
        active_weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("ip")))
        .groupBy("cohort", "week")
        .agg(count("*").alias("active_ips"))
        .withColumn(
            "cohort_ips", F.max("active_ips").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_counts.select(
        col("cohort").cast("string").alias("cohort_week"),
        (datediff("week", "cohort") / 7).cast("int").alias("weeks_later"),
        "cohort_ips",
        "active_ips",
        (col("active_ips") / col("cohort_ips")).alias("retention"),
    )


def sample_whole_ips(
    logs: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a ``fraction`` of IPs, sampled by a deterministic hash of IP and seed."""
    bucket = pmod(xxhash64(lit(seed), "ip"), lit(_SAMPLE_BUCKETS))
    is_sampled = col("ip").isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
    return logs.filter(is_sampled).select(*LOG_FIELDS)


def spelling_variants(logs: DataFrame) -> DataFrame:
    """Find non-canonical IP strings, which split an address's counts across several keys.

    Each row has the variant's ``count``, its ``canonical_ip``, and the total count across all
    representations of that address.
    """
    counts = logs.groupBy("ip").count()
    normalized = materialize(counts.withColumn("canonical_ip", canonical_ip(col("ip"))))
    totals = normalized.groupBy("canonical_ip").agg(
        F.sum("count").alias("canonical_count")
    )
    variants = normalized.filter(col("ip") != col("canonical_ip"))
    return skew_aware_join(variants, totals, "canonical_ip").select(
        "ip", "canonical_ip", "count", "canonical_count"
    )


def daily_ip_counts(logs: DataFrame) -> DataFrame:
    """Return the connection ``count`` per UTC ``date`` and ``ip``."""
    return (
        filter_valid_ip_events(logs)
        .groupBy(utc_date("event_time").alias("date"), "ip")
        .count()
    )
