"""Conversions between topic records and log rows, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from loglake.functions.evaluation import evaluate_once
from loglake.functions.time import LATENESS, format_duration, event_time, utc_date
from loglake.functions.wire import (
    encode_payload,
    split_payload,
    decode_payload,
    record_status,
)
from loglake.schemas import LOG_FIELDS, TOPIC_POSITION


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's ``value`` to a string."""
    return records.select(decode_payload(col("value")).alias("value"))


def parse_records(
    records: DataFrame, keep: Sequence[str] = (), keep_agent_commas: bool = False
) -> DataFrame:
    """Parse each record into log fields, preceded by its ``keep`` columns.

    Fields are not trimmed or validated: missing fields are null and extra fields are ignored.
    """
    fields = evaluate_once(split_payload(col("value"), keep_agent_commas)).alias(
        "fields"
    )
    log_cols = [
        get("fields", index).alias(name) for index, name in enumerate(LOG_FIELDS)
    ]
    return records.select(*keep, fields).select(*keep, *log_cols)


def validate_records(records: DataFrame) -> DataFrame:
    """Return each record's position, parsed fields, validation ``status`` and raw ``value``."""
    parsed = with_event_time(parse_records(records, keep=[*TOPIC_POSITION, "value"]))
    status = record_status(col("value"), col("ip"), col("agent"), col("event_time"))
    return parsed.select(*TOPIC_POSITION, *LOG_FIELDS, status.alias("status"), "value")


def encode_records(logs: DataFrame) -> DataFrame:
    """Encode each log row as a binary ``value`` for publishing."""
    return logs.select(encode_payload(*map(col, LOG_FIELDS)).alias("value"))


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_time`` unless it already exists. Unparseable timestamps give null."""
    if "event_time" in logs.columns:
        return logs
    return logs.withColumn("event_time", evaluate_once(event_time(col("timestamp"))))


def with_date(logs: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC date as ``day``, leaving existing columns unchanged."""
    events = with_event_time(logs)
    if "day" in logs.columns:
        return events
    return events.withColumn("day", utc_date("event_time"))


def with_day(logs: DataFrame) -> DataFrame:
    """Apply ``with_date`` and format ``day`` as a string for output."""
    return format_day(with_date(logs))


def format_day(df: DataFrame) -> DataFrame:
    """Format ``day`` as ``yyyy-MM-dd``. Dates group and sort faster, so do this last."""
    return df.withColumn("day", col("day").cast("string"))


def filter_date_range(logs: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive UTC date range, pruning partitions on tables partitioned by day."""
    return with_date(logs).filter(col("day").between(str(start_date), str(end_date)))


def filter_valid_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop the rows where it is null."""
    return with_event_time(logs).filter(col("event_time").isNotNull())


def filter_valid_ip_events(logs: DataFrame) -> DataFrame:
    """Keep the rows where both ``ip`` and ``event_time`` are non-null."""
    return filter_valid_event_time(logs.filter(col("ip").isNotNull()))


def with_watermark(logs: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Drop stream rows with no event time and set a watermark with a delay of ``lateness``."""
    return filter_valid_event_time(logs).withWatermark(
        "event_time", format_duration(lateness)
    )
