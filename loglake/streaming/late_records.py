"""Capture late records dropped by the window metrics and use them to correct the counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.time import LATENESS, MICROS, WINDOW, slot_end_micros
from loglake.layout import StreamOutput
from loglake.operators.counts import pivot_counts, window_metric_counts
from loglake.operators.records import parse_records, filter_valid_event_time
from loglake.schemas import TOPIC_POSITION
from loglake.session import cached
from loglake.sources.outputs import CommitMetadata, RunFolder
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_each_batch

LATE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, event_time timestamp, ip string, agent string, "
    "watermark timestamp"
)
_WATERMARK_KEY = "watermark micros"


def start_late_records(
    spark: SparkSession,
    topic: Topic,
    output: StreamOutput,
    every: int | None = None,
    lateness: int = LATENESS,
) -> list[StreamingQuery]:
    """Append records that arrive after their window has closed to a side output.

    Spark does not expose the rows it drops, so this query applies the same rule using its own
    watermark, which is committed together with the late rows. The output exactly matches the rows
    dropped by the window metrics when both queries have the same micro-batch boundaries.
    """

    def write_late_records(
        folder: RunFolder, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        watermark = lit(folder.notes.get(_WATERMARK_KEY)).cast("bigint")
        batch_watermark = unix_micros(F.max("event_time")) - lateness * MICROS
        with cached(batch_df):
            (next_watermark,) = batch_df.agg(
                greatest(watermark, batch_watermark)
            ).first()
            late_records = batch_df.filter(
                slot_end_micros("event_time", WINDOW) <= watermark
            )
            output_df = late_records.withColumn(
                "watermark", timestamp_micros(watermark)
            )
            folder.append(output_df, {**metadata, _WATERMARK_KEY: next_watermark})

    logs = filter_valid_event_time(
        parse_records(topic.stream(spark), keep=TOPIC_POSITION)
    )
    events = logs.select(*TOPIC_POSITION, "event_time", "ip", "agent")
    return [append_each_batch(events, output, write_late_records, every)]


def apply_late_corrections(
    window_metrics: DataFrame, late_records: DataFrame
) -> DataFrame:
    """Add late record counts to the unioned window metrics without reprocessing history."""
    counts_by_source = {
        "on_time": window_metrics,
        "late": window_metric_counts(late_records),
    }
    pivoted = pivot_counts(counts_by_source, ["metric", "window", "label"])
    return pivoted.withColumn("count", col("on_time") + col("late"))
