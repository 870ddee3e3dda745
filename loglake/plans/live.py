"""Queries that run the streaming views and return their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loglake.operators.upsert import AggregateTable
from loglake.plans.rehearsal import (
    RESTART_AT,
    create_scratch_lake,
    replay_topic_in_two_runs,
)
from loglake.sources.capture import captured_topic, read_captured
from loglake.sources.outputs import RunFolder
from loglake.streaming import running_totals, views
from loglake.streaming.deduplication import CLEAN_SCHEMA, start_clean_records
from loglake.streaming.late_records import LATE_SCHEMA, start_late_records
from loglake.streaming.new_addresses import NEW_ADDRESS_SCHEMA, start_new_addresses
from loglake.streaming.rankings import RANKING_SCHEMA, start_window_rankings
from loglake.streaming.runner import await_all

SERVING_CUTOFF = RESTART_AT


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one total per completed day, preserving the open day's state across a restart."""
    return _run_view_with_restart(spark, data_dir, views.daily_totals)


def stream_clean_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete records and deduplicate the rest across a restart."""
    lake = create_scratch_lake(spark)
    output = lake.live("clean_records")
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(start_clean_records(spark, topic, output))
    return RunFolder(spark, output.path).read(CLEAN_SCHEMA)


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per agent in closed 10-minute windows that slide every 5 minutes."""
    return _run_view_once(spark, data_dir, views.sliding_agent_counts)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and peak counts per agent for each closed hourly window."""
    return _run_view_once(spark, data_dir, views.hourly_agent_rollup)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions closed by a 30-minute inactivity gap."""
    return _run_view_once(spark, data_dir, views.sessions)


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed 1-minute windows in which an IP made 20 or more connections."""
    return _run_view_once(spark, data_dir, views.rate_alerts)


def stream_approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and approximate distinct IP count for each closed window."""
    return _run_view_once(spark, data_dir, views.distinct_ip_estimates)


def stream_sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic from bot, human and unlabelled IPs in each closed window."""
    labels_df = read_captured(spark, data_dir, "ip_labels")
    return _run_view_once(
        spark, data_dir, partial(views.sender_counts, labels=labels_df)
    )


def stream_top_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three IPs by connection count in each closed window."""
    output = create_scratch_lake(spark).live("rankings")
    await_all(start_window_rankings(spark, captured_topic(spark, data_dir), output))
    return RunFolder(spark, output.path).read(RANKING_SCHEMA)


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late records that arrive after a restart for windows that closed before it."""
    lake = create_scratch_lake(spark)
    output = lake.live("late_records")
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(start_late_records(spark, topic, output))
    return RunFolder(spark, output.path).read(LATE_SCHEMA)


def stream_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each IP not in the lake table, emitted only once."""
    lake = create_scratch_lake(spark)
    output = lake.live("new_addresses")
    history_df = read_captured(spark, data_dir, "lake_logs")
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(start_new_addresses(spark, topic, output, history_df))
    return RunFolder(spark, output.path).read(NEW_ADDRESS_SCHEMA)


def stream_running_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals per IP after upserting two micro-batches."""
    lake = create_scratch_lake(spark)
    output = lake.live("address_totals")
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(running_totals.start_address_totals(spark, topic, output))
    return AggregateTable(spark, output.path).read(running_totals.ADDRESS_TOTALS_SCHEMA)


def serving_view_batch_plus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count by day and agent, using the lake table before the cutoff and the stream after it."""
    output = create_scratch_lake(spark).live("serving_view")
    topic = captured_topic(spark, data_dir)
    history_df = read_captured(spark, data_dir, "lake_logs")
    await_all(
        running_totals.start_serving_view(
            spark, topic, output, history_df, SERVING_CUTOFF
        )
    )
    return running_totals.read_serving_view(spark, output.path)


def _run_view_once(spark: SparkSession, data_dir: str, view: views.View) -> DataFrame:
    output = create_scratch_lake(spark).live("view")
    await_all(views.start_view(spark, captured_topic(spark, data_dir), output, view))
    return views.read_view(spark, output.path, view)


def _run_view_with_restart(
    spark: SparkSession, data_dir: str, view: views.View
) -> DataFrame:
    lake = create_scratch_lake(spark)
    output = lake.live("view")
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(views.start_view(spark, topic, output, view))
    return views.read_view(spark, output.path, view)
