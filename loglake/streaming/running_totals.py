"""Running totals maintained by streaming upserts. Late records are always included.

Each micro-batch is aggregated independently and merged into the table, which records the batch ID.
The queries are otherwise stateless.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.time import as_utc
from loglake.layout import StreamOutput
from loglake.operators.counts import pivot_counts
from loglake.operators.records import (
    format_day,
    parse_records,
    with_date,
    with_event_time,
)
from loglake.operators.upsert import AggregateTable
from loglake.sources.outputs import IncrementId
from loglake.sources.storage import join
from loglake.sources.tables import ParquetTable
from loglake.sources.topics import Topic
from loglake.streaming.runner import start_foreach_batch

ADDRESS_TOTALS_SCHEMA = "ip string, count bigint, last_seen timestamp"
_SERVING_KEYS = ("day", "agent")
_SERVING_SCHEMA = "day date, agent string, count bigint"


def start_address_totals(
    spark: SparkSession, topic: Topic, output: StreamOutput, every: int | None = None
) -> list[StreamingQuery]:
    """Upsert each IP address's ``count`` and ``last_seen`` into an ``AggregateTable``."""

    def upsert_batch(batch_df: DataFrame, increment_id: IncrementId) -> None:
        merge_exprs = {"count": "sum(count)", "last_seen": "max(last_seen)"}
        AggregateTable(batch_df.sparkSession, output.path).upsert(
            batch_df, ["ip"], merge_exprs, increment_id
        )

    logs = with_event_time(parse_records(topic.stream(spark)))
    updates = logs.select(
        "ip", lit(1).alias("count"), col("event_time").alias("last_seen")
    )
    return [start_foreach_batch(updates, output.checkpoint, upsert_batch, every)]


def start_serving_view(
    spark: SparkSession,
    topic: Topic,
    output: StreamOutput,
    history: DataFrame,
    cutoff: datetime,
    every: int | None = None,
) -> list[StreamingQuery]:
    """Count by day and agent, using ``history`` before the cutoff and the stream from then on.

    History is aggregated on the first run. The cutoff cannot change afterwards, because the batch
    and streaming ranges would overlap or leave a gap.
    """
    cutoff = as_utc(cutoff)
    before_cutoff = col("event_time") < lit(cutoff)
    batch_table = ParquetTable(spark, join(output.path, "batch"))
    if not batch_table.exists:
        backfill = with_date(history).filter(
            (col("day") <= str(cutoff.date())) & before_cutoff
        )
        batch_table.append(
            backfill.groupBy(*_SERVING_KEYS).count(), {"cutoff": cutoff.isoformat()}
        )
    elif batch_table.notes["cutoff"] != cutoff.isoformat():
        raise ValueError(
            f"{output.path} was built with the cutoff {batch_table.notes['cutoff']}"
        )

    def upsert_batch(batch_df: DataFrame, increment_id: IncrementId) -> None:
        table = AggregateTable(batch_df.sparkSession, join(output.path, "stream"))
        updates = batch_df.withColumn("count", lit(1))
        table.upsert(updates, _SERVING_KEYS, {"count": "sum(count)"}, increment_id)

    stream_df = with_date(parse_records(topic.stream(spark))).filter(~before_cutoff)
    return [
        start_foreach_batch(
            stream_df.select(*_SERVING_KEYS), output.checkpoint, upsert_batch, every
        )
    ]


def read_serving_view(spark: SparkSession, path: str) -> DataFrame:
    """Read ``batch_count``, ``stream_count`` and their sum, ``count``, per day and agent."""
    batch_counts = ParquetTable(spark, join(path, "batch")).read()
    stream_counts = AggregateTable(spark, join(path, "stream")).read(_SERVING_SCHEMA)
    pivoted = pivot_counts(
        {"batch_count": batch_counts, "stream_count": stream_counts}, _SERVING_KEYS
    )
    return format_day(pivoted).withColumn(
        "count", col("batch_count") + col("stream_count")
    )
