"""Ingestion from the topic into the landing zone, with an optional console preview."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.wire import VALID
from loglake.layout import Lake
from loglake.operators.records import parse_records, validate_records
from loglake.session import create_scratch_folder
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_to_folder, start_foreach_batch

CONSOLE_ROWS = 10
ACCEPTED_SCHEMA = (
    "partition_id bigint, msg_offset bigint, timestamp string, ip string, agent string"
)
QUARANTINE_SCHEMA = f"{ACCEPTED_SCHEMA}, status string, value binary"


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    lake: Lake,
    every: int | None = None,
    console: bool = False,
) -> list[StreamingQuery]:
    """Write all records to the topic's landing folder as JSON Lines, without validation."""
    logs = parse_records(topic.stream(spark))
    landing_query = append_to_folder(logs, lake.landing(topic.name), "json", every)
    return [
        landing_query,
        *(start_console_preview(spark, topic, every) if console else []),
    ]


def start_validating_ingest(
    spark: SparkSession,
    topic: Topic,
    lake: Lake,
    every: int | None = None,
    console: bool = False,
) -> list[StreamingQuery]:
    """Ingest valid records and quarantine invalid ones with their status and raw bytes.

    Validation depends only on a record's bytes and each sink has its own checkpoint, so every
    record is written to exactly one sink, regardless of which query stops first.
    """
    validated = validate_records(topic.stream(spark))
    is_valid = col("status") == VALID
    accepted = validated.filter(is_valid).drop("status", "value")
    return [
        append_to_folder(accepted, lake.landing(topic.name), "json", every),
        append_to_folder(
            validated.filter(~is_valid), lake.quarantine(topic.name), "parquet", every
        ),
        *(start_console_preview(spark, topic, every) if console else []),
    ]


def read_quarantine(spark: SparkSession, lake: Lake, topic: str) -> DataFrame:
    """Read a topic's records that failed validation, with their ``status`` and raw ``value``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(lake.quarantine(topic).path)


def print_delivery(rows: DataFrame, number: int) -> None:
    """Print a micro-batch's preview rows without truncating values."""
    print(f"Delivery {number}")
    rows.show(CONSOLE_ROWS, truncate=False)


def start_console_preview(
    spark: SparkSession,
    topic: Topic,
    every: int | None = None,
    show: Callable[[DataFrame, int], None] = print_delivery,
) -> list[StreamingQuery]:
    """Preview a few parsed records per micro-batch. Offsets are not retained between runs.

    The limit is applied before collecting; Spark's console sink would collect the entire batch.
    """
    query = start_foreach_batch(
        parse_records(topic.stream(spark)),
        create_scratch_folder(spark, "console"),
        lambda batch_df, increment_id: show(
            batch_df.limit(CONSOLE_ROWS), increment_id.number
        ),
        every,
    )
    return [query]
