"""Commands that aggregate, compact, load, clean and repair data in the lake."""

import logging
from datetime import date, datetime

from pyspark.sql import SparkSession

from loglake.cli.streams import SourceOptions
from loglake.jobs import lake_table
from loglake.jobs.compaction import TARGET_FILE_BYTES, compact_landing
from loglake.jobs.metrics import (
    add_to_running_metrics,
    backfill_window_metrics,
    recount_landing,
    write_counts,
)
from loglake.jobs.privacy import mask_personal_addresses
from loglake.jobs.registry import add_to_registry
from loglake.jobs.retention import expire_before
from loglake.jobs.run_log import log_compaction, log_load
from loglake.jobs.summaries import store_daily_sketches
from loglake.layout import Lake
from loglake.operators.membership import write_bloom_filter
from loglake.operators.records import parse_records
from loglake.sources.folders import read_labels, read_parquet_logs
from loglake.sources.storage import join
from loglake.sources.topics import DEFAULT_TOPIC, open_topic

logger = logging.getLogger(__name__)


def batch_metrics(spark: SparkSession, landing: str, metrics: str) -> None:
    """Recompute landing zone counts by IP, agent and day, and overwrite the batch metrics."""
    recount_landing(spark, landing, metrics)


def count(spark: SparkSession, table: str, key: str, metrics: str) -> None:
    """Count lake table rows by one column and overwrite the JSON output in METRICS/by/KEY."""
    write_counts(lake_table.read_logs(spark, table), key, join(metrics, "by", key))


def backfill(spark: SparkSession, table: str, metrics: str) -> None:
    """Backfill the 10-minute window metrics from historical logs."""
    backfill_window_metrics(lake_table.read_logs(spark, table), metrics)


def upsert(spark: SparkSession, staged: str, lake: Lake, increment: str) -> None:
    """Upsert an incremental batch into the running metrics and the IP registry."""
    logs = read_parquet_logs(spark, staged)
    targets = {
        lake.running_metrics: add_to_running_metrics,
        lake.registry: add_to_registry,
    }
    for path, apply_increment in targets.items():
        if not apply_increment(logs, path, increment):
            logger.info("%s holds the increment %s already", path, increment)


def summarize(spark: SparkSession, lake: Lake) -> None:
    """Write the lake table's daily IP sketches and a Bloom filter of its rows."""
    logs = lake_table.read_logs(spark, lake.table)
    store_daily_sketches(logs, lake.sketches)
    write_bloom_filter(logs, lake.membership)


def load(
    spark: SparkSession,
    landing: str,
    table: str,
    table_format: str = "parquet",
    keep_further: bool = False,
    missing_rows: int = 0,
    run_log: str | None = None,
) -> None:
    """Append each new landing file to the lake table once, and preview up to 20 table rows."""
    target = lake_table.open_lake_table(spark, table, table_format)
    lake_table.load_landing(target, landing, keep_further, missing_rows)
    if run_log:
        log_load(run_log, landing, target)
    lake_table.preview(target).show(truncate=False)


def compact(
    spark: SparkSession,
    landing: str,
    merged: str,
    target_bytes: int = TARGET_FILE_BYTES,
    without_table: bool = False,
    missing_rows: int = 0,
    run_log: str | None = None,
) -> None:
    """Compact new landing files. Source files are retired once both compacted and loaded."""
    compact_landing(spark, landing, merged, target_bytes, without_table, missing_rows)
    if run_log:
        log_compaction(spark, run_log, landing, merged)


def append(
    spark: SparkSession, staged: str, table: str, table_format: str = "parquet"
) -> None:
    """Append staged logs to the lake table unchanged. New tables are partitioned by day."""
    target = lake_table.open_lake_table(spark, table, table_format)
    lake_table.append_logs(target, read_parquet_logs(spark, staged))


def clean_append(
    spark: SparkSession, staged: str, table: str, table_format: str = "parquet"
) -> None:
    """Deduplicate staged rows, drop incomplete ones and append the rest to the lake table."""
    lake_table.clean_and_append(
        lake_table.open_lake_table(spark, table, table_format), staged
    )


def merge(
    spark: SparkSession, staged: str, table: str, table_format: str = "parquet"
) -> None:
    """Insert staged rows that are not already in the lake table."""
    target = lake_table.open_lake_table(spark, table, table_format)
    lake_table.merge_new_rows(target, read_parquet_logs(spark, staged))


def clean_table(spark: SparkSession, table: str) -> None:
    """Remove duplicate and incomplete rows from the lake table in place."""
    lake_table.clean_in_place(lake_table.open_lake_table(spark, table))


def rebuild_days(
    spark: SparkSession,
    source: str,
    table: str,
    first_day: date,
    last_day: date,
    topic: str = DEFAULT_TOPIC,
    source_option: SourceOptions = None,
) -> None:
    """Overwrite a date range of the lake table with the records the topic retains for it."""
    logs = parse_records(open_topic(source, topic, source_option).read(spark))
    lake_table.rebuild_days(
        lake_table.open_lake_table(spark, table), logs, first_day, last_day
    )


def expire(spark: SparkSession, table: str, cutoff: datetime) -> None:
    """Delete connections before a cutoff from the lake table, keeping only their counts."""
    expire_before(lake_table.open_lake_table(spark, table), cutoff)


def mask(spark: SparkSession, table: str, labels: str) -> None:
    """Mask IP addresses labeled as human in the lake table."""
    mask_personal_addresses(
        lake_table.open_lake_table(spark, table), read_labels(spark, labels)
    )


def consolidate(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files left in the lake table by frequent loads."""
    lake_table.open_lake_table(spark, table).consolidate(target_bytes)


COMMANDS = (
    batch_metrics,
    count,
    backfill,
    upsert,
    summarize,
    load,
    compact,
    append,
    clean_append,
    merge,
    clean_table,
    rebuild_days,
    expire,
    mask,
    consolidate,
)
