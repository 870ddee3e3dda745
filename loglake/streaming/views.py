"""Streaming views: stateful log transformations whose finalized rows are appended to a folder.

A view is a function from a log DataFrame to a result DataFrame, run with ``start_view``. All view
state is bounded by the watermark and restored from the checkpoint on restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    session_window,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from loglake.analytics.sessions import SESSION_GAP
from loglake.functions.sketches import address_sketch
from loglake.functions.time import DAY, HOUR, MINUTE, WINDOW, format_duration, utc_day
from loglake.layout import StreamOutput
from loglake.operators.counts import count_by_window, flatten_window
from loglake.operators.records import (
    parse_records,
    filter_valid_ip_events,
    with_watermark,
)
from loglake.operators.verdicts import with_sender
from loglake.schemas import LOG_SCHEMA, empty_dataframe
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_to_folder

View = Callable[[DataFrame], DataFrame]


def start_view(
    spark: SparkSession,
    topic: Topic,
    output: StreamOutput,
    view: View,
    every: int | None = None,
) -> list[StreamingQuery]:
    """Append a view's finalized rows to a Parquet folder, exactly once across restarts."""
    return [
        append_to_folder(
            view(parse_records(topic.stream(spark))), output, "parquet", every
        )
    ]


def read_view(spark: SparkSession, path: str, view: View) -> DataFrame:
    """Read a view's current output, which may be empty."""
    return spark.read.schema(view(empty_dataframe(spark, LOG_SCHEMA)).schema).parquet(
        path
    )


def daily_totals(logs: DataFrame) -> DataFrame:
    """Return the record ``count`` for each completed UTC ``day``."""
    daily_counts = count_by_window(with_watermark(logs), size=DAY)
    return daily_counts.select(utc_day("window.start").alias("day"), "count")


def sliding_agent_counts(logs: DataFrame, slide: int = 5 * MINUTE) -> DataFrame:
    """Count connections per agent in 10-minute windows that slide every ``slide`` seconds."""
    return flatten_window(count_by_window(with_watermark(logs), "agent", slide=slide))


def hourly_agent_rollup(logs: DataFrame) -> DataFrame:
    """Compute each agent's hourly total, peak 10-minute count and number of active windows."""
    return (
        count_by_window(with_watermark(logs), "agent")
        .groupBy(window("window", format_duration(HOUR)), "agent")
        .agg(
            F.sum("count").alias("count"),
            F.max("count").alias("peak_count"),
            count("*").alias("active_windows"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )


def sessions(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize logs by IP, ending a session after more than ``gap`` seconds of inactivity."""
    return (
        with_watermark(filter_valid_ip_events(logs))
        .groupBy("ip", session_window("event_time", format_duration(gap)))
        .agg(F.max("event_time").alias("session_end"), count("*").alias("connections"))
        .select(
            "ip",
            col("session_window.start").alias("session_start"),
            "session_end",
            "connections",
        )
    )


def rate_alerts(logs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the one-minute tumbling windows in which an IP made at least ``limit`` connections."""
    # Pre-aggregating by agent gives an exact distinct count without storing sets in state.
    return (
        count_by_window(
            with_watermark(filter_valid_ip_events(logs)), "ip", "agent", size=MINUTE
        )
        .groupBy("window", "ip")
        .agg(F.sum("count").alias("count"), count("agent").alias("distinct_agents"))
        .filter(col("count") >= limit)
        .select(
            col("window.start").alias("window_start"), "ip", "count", "distinct_agents"
        )
    )


def distinct_ip_estimates(logs: DataFrame) -> DataFrame:
    """Count records and estimate distinct IPs per 10-minute window, using a few-KB HLL sketch."""
    return (
        with_watermark(logs)
        .groupBy(window("event_time", format_duration(WINDOW)))
        .agg(
            count("*").alias("count"),
            hll_sketch_estimate(address_sketch(col("ip"))).alias("approx_ips"),
        )
        .select(col("window.start").alias("window_start"), "count", "approx_ips")
    )


def sender_counts(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count connections and IPs per 10-minute window and sender type (bot, human or unknown)."""
    # Pre-aggregate so that the join sees one row per IP and window, even for high-traffic IPs.
    return (
        with_sender(count_by_window(with_watermark(logs), "ip"), labels)
        .groupBy("window", "sender")
        .agg(F.sum("count").alias("count"), count("ip").alias("ips"))
        .select(col("window.start").alias("window_start"), "sender", "count", "ips")
    )
