"""Streaming counts by IP address, agent and day in 10-minute windows.

A window is written once, when the maximum event time is ``LATENESS`` past its end, and is then
evicted from state. Records that arrive later are dropped; ``late_records`` can capture them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.time import LATENESS, WINDOW
from loglake.jobs.metrics import STREAMING
from loglake.layout import Lake, StreamOutput
from loglake.operators.counts import METRIC_KEYS, count_by_window, union_metrics
from loglake.operators.records import (
    parse_records,
    with_watermark,
    with_day,
    with_event_time,
)
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_to_folder


def start_window_metrics(
    spark: SparkSession,
    topic: Topic,
    lake: Lake,
    every: int | None = None,
    metrics: Mapping[str, str] = METRIC_KEYS,
    size: int = WINDOW,
    lateness: int = LATENESS,
    max_ahead: int | None = None,
) -> list[StreamingQuery]:
    """Append closed windows to the JSON folders ``metrics/streaming/<metric>``.

    ``metrics`` maps each folder name to its grouping column. Each metric is a separate query with
    its own checkpoint, so it can be added or rebuilt independently. ``daily`` is each window's
    total, labelled with its day.

    A single future-dated record advances the watermark and permanently closes earlier windows. Set
    ``max_ahead`` to drop records timestamped more than that many seconds after their broker time.
    """
    logs = with_event_time(parse_records(topic.stream(spark), keep=["broker_time"]))
    if max_ahead is not None:
        logs = logs.filter(
            unix_seconds("event_time") - unix_seconds("broker_time") <= max_ahead
        )
    events = with_day(with_watermark(logs, lateness))
    return [
        append_to_folder(
            count_by_window(events, key, size=size),
            _get_metric_output(lake, name),
            "json",
            every,
        )
        for name, key in metrics.items()
    ]


def read_open_windows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read partial counts for open windows, in the same unioned format as the finalized metrics.

    The counts come from checkpointed state, without affecting running queries, and cover the last
    10 to 20 minutes of traffic not yet written to the metric folders.
    """

    def read_metric_state(metric: str) -> DataFrame:
        state = spark.read.format("statestore").load(
            _get_metric_output(lake, metric).checkpoint
        )
        return state.select("key.*", "value.count")

    return union_metrics({metric: read_metric_state(metric) for metric in METRIC_KEYS})


def _get_metric_output(lake: Lake, metric: str) -> StreamOutput:
    return lake.stream_output("metrics", STREAMING, metric)
