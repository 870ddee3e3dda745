"""Top IP addresses by connection count per window, emitted when the window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loglake.layout import StreamOutput
from loglake.operators.counts import count_by_window
from loglake.operators.ranking import top_by_count
from loglake.operators.records import (
    parse_records,
    filter_valid_ip_events,
    with_watermark,
)
from loglake.session import cached
from loglake.sources.outputs import CommitMetadata, RunFolder
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_each_batch

RANKING_SCHEMA = (
    "window_start timestamp, rank int, ip string, count bigint, window_total bigint"
)


def start_window_rankings(
    spark: SparkSession,
    topic: Topic,
    output: StreamOutput,
    every: int | None = None,
    top: int = 3,
) -> list[StreamingQuery]:
    """Append the ``top`` IP addresses of each closed 10-minute window to a folder, exactly once.

    All counts for a window are emitted in the same micro-batch, so they can be ranked with batch
    operations and no state row has to hold an entire window.
    """

    def write_rankings(
        folder: RunFolder, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with cached(batch_df):
            # Spark commits streaming state only when the micro-batch is fully consumed.
            if batch_df.count():
                ranked = top_by_count(batch_df, "window_start", "ip", top)
                total = col("total").alias("window_total")
                folder.append(
                    ranked.select("window_start", "rank", "ip", "count", total),
                    metadata,
                )

    counts = count_by_window(
        with_watermark(filter_valid_ip_events(parse_records(topic.stream(spark)))), "ip"
    )
    flattened_counts = counts.select(
        col("window.start").alias("window_start"), "ip", "count"
    )
    return [append_each_batch(flattened_counts, output, write_rankings, every)]
