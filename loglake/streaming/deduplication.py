"""Streaming deduplication of complete log records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.time import LATENESS, format_duration
from loglake.layout import StreamOutput
from loglake.operators.cleaning import drop_incomplete
from loglake.operators.records import parse_records, filter_valid_event_time
from loglake.schemas import LOG_FIELDS
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_each_batch

CLEAN_SCHEMA = "timestamp string, ip string, agent string"


def start_clean_records(
    spark: SparkSession,
    topic: Topic,
    output: StreamOutput,
    every: int | None = None,
    lateness: int = LATENESS,
) -> list[StreamingQuery]:
    """Append the first occurrence of each complete record to a folder, dropping duplicates.

    A record stays in state until the watermark passes it. Records behind the watermark are dropped.
    """
    # Spark's initial watermark is the epoch, so records from a reset clock would count as late.
    clamped_event_time = greatest("event_time", timestamp_millis(lit(1)))
    events = (
        filter_valid_event_time(drop_incomplete(parse_records(topic.stream(spark))))
        .withColumn("event_time", clamped_event_time)
        .withWatermark("event_time", format_duration(lateness))
    )
    return [
        append_each_batch(
            _get_first_occurrences(events), output, every=every, output_mode="update"
        )
    ]


def _get_first_occurrences(events: DataFrame) -> DataFrame:
    """Return the distinct records first seen in the current micro-batch.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task, so a producer stuck in
    a loop could cause severe skew. Aggregation combines duplicates before the shuffle.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    timestamped = events.withColumn("delivered_at", current_timestamp())
    return (
        timestamped.groupBy(*LOG_FIELDS, "event_time")
        .agg(
            F.min("delivered_at").alias("first"), F.max("delivered_at").alias("latest")
        )
        .filter(col("first") == col("latest"))
        .select(*LOG_FIELDS)
    )
