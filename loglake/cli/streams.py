"""Commands that read from or write to the topic."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from loglake.functions.time import LATENESS, WINDOW
from loglake.jobs.cycle import run_cycle
from loglake.jobs.lake_table import read_logs
from loglake.layout import Lake
from loglake.operators.records import encode_records
from loglake.sources.folders import read_labels
from loglake.sources.topics import DEFAULT_TOPIC, open_topic
from loglake.streaming import views
from loglake.streaming.deduplication import start_clean_records
from loglake.streaming.ingest import (
    start_console_preview,
    start_ingest,
    start_validating_ingest,
)
from loglake.streaming.late_records import start_late_records
from loglake.streaming.new_addresses import start_new_addresses
from loglake.streaming.rankings import start_window_rankings
from loglake.streaming.runner import await_all
from loglake.streaming.running_totals import start_address_totals, start_serving_view
from loglake.streaming.window_metrics import start_window_metrics

SourceOptions = Mapping[str, str] | None

LIVE_VIEWS = {
    "daily_totals": partial(views.start_view, view=views.daily_totals),
    "sliding_agent_counts": partial(views.start_view, view=views.sliding_agent_counts),
    "hourly_agent_rollup": partial(views.start_view, view=views.hourly_agent_rollup),
    "sessions": partial(views.start_view, view=views.sessions),
    "rate_alerts": partial(views.start_view, view=views.rate_alerts),
    "distinct_ip_estimates": partial(
        views.start_view, view=views.distinct_ip_estimates
    ),
    "clean_records": start_clean_records,
    "late_records": start_late_records,
    "rankings": start_window_rankings,
    "address_totals": start_address_totals,
}


def ingest(
    spark: SparkSession,
    source: str,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    validate: bool = False,
    console: bool = False,
    source_option: SourceOptions = None,
) -> None:
    """Ingest the topic's records into the landing zone as JSON Lines, exactly once."""
    source_topic = open_topic(source, topic, source_option)
    start_queries = start_validating_ingest if validate else start_ingest
    await_all(start_queries(spark, source_topic, lake, every, console))


def tail(
    spark: SparkSession,
    source: str,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Show up to 10 parsed records per micro-batch."""
    await_all(
        start_console_preview(spark, open_topic(source, topic, source_option), every)
    )


def stream_metrics(
    spark: SparkSession,
    source: str,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    window: int = WINDOW,
    lateness: int = LATENESS,
    max_ahead: int | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Count streaming connections by IP, agent and day, and write each window as it closes."""
    source_topic = open_topic(source, topic, source_option)
    window_options = {"size": window, "lateness": lateness, "max_ahead": max_ahead}
    await_all(start_window_metrics(spark, source_topic, lake, every, **window_options))


def live(
    spark: SparkSession,
    view: str,
    source: str,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Maintain a streaming view in the folder live/VIEW."""
    source_topic = open_topic(source, topic, source_option)
    await_all(LIVE_VIEWS[view](spark, source_topic, lake.live(view), every=every))


def sender_counts(
    spark: SparkSession,
    source: str,
    lake: Lake,
    labels: str,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Write per-window counts of bot, human and unknown traffic to live/sender_counts."""
    source_topic = open_topic(source, topic, source_option)
    view = partial(views.sender_counts, labels=read_labels(spark, labels))
    await_all(
        views.start_view(spark, source_topic, lake.live("sender_counts"), view, every)
    )


def new_addresses(
    spark: SparkSession,
    source: str,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Write first-seen IPs that are not in the lake table to live/new_addresses."""
    source_topic = open_topic(source, topic, source_option)
    history_df = read_logs(spark, lake.table)
    await_all(
        start_new_addresses(
            spark, source_topic, lake.live("new_addresses"), history_df, every
        )
    )


def serving_view(
    spark: SparkSession,
    source: str,
    lake: Lake,
    cutoff: datetime,
    topic: str = DEFAULT_TOPIC,
    every: int | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Count by day and agent in live/serving_view, switching from table to topic at the cutoff."""
    source_topic = open_topic(source, topic, source_option)
    history_df = read_logs(spark, lake.table)
    await_all(
        start_serving_view(
            spark, source_topic, lake.live("serving_view"), history_df, cutoff, every
        )
    )


def replay(
    spark: SparkSession,
    table: str,
    source: str,
    topic: str,
    source_option: SourceOptions = None,
) -> None:
    """Publish every stored connection to a topic so streaming jobs can reprocess history."""
    open_topic(source, topic, source_option).publish(
        encode_records(read_logs(spark, table))
    )


def cycle(
    spark: SparkSession,
    source: str,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    table_format: str = "parquet",
    source_option: SourceOptions = None,
) -> None:
    """Ingest, load, compact and recompute metrics once, resuming each stage where it stopped."""
    run_cycle(spark, open_topic(source, topic, source_option), lake, table_format)


COMMANDS = (
    cycle,
    ingest,
    tail,
    stream_metrics,
    live,
    sender_counts,
    new_addresses,
    serving_view,
    replay,
)
