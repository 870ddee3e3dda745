"""Queries that run the compaction, load, cleaning, repair and retention jobs on stored logs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, lit

from loglake.jobs import compaction, lake_table, retention, run_log
from loglake.jobs.cycle import run_cycle
from loglake.jobs.metrics import read_metrics
from loglake.jobs.privacy import mask_personal_addresses
from loglake.jobs.registry import add_to_registry
from loglake.operators.cleaning import drop_incomplete, deduplicate_logs
from loglake.operators.counts import metric_counts, pivot_counts
from loglake.operators.records import format_day, parse_records
from loglake.operators.upsert import AggregateTable
from loglake.plans.rehearsal import (
    replay_landing_in_two_runs,
    restore_flat_table,
    restore_landing,
    restore_table_by_day,
    create_scratch_lake,
    replay_topic_in_two_runs,
)
from loglake.schemas import LOG_FIELDS, LOG_SCHEMA
from loglake.sources.capture import captured_path, read_captured
from loglake.sources.folders import EXTRA_FIELDS_COLUMN

DAMAGED_DAYS = (date(2024, 3, 26), date(2024, 3, 28))
RETENTION_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the whole landing zone in one run and return the compacted rows."""
    lake = create_scratch_lake(spark)
    compaction.compact_landing(
        spark, restore_landing(spark, data_dir, lake), lake.merged
    )
    return compaction.read_merged(spark, lake.merged).select(*LOG_FIELDS)


def compact_landing_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted rows after two incremental compactions and a rerun with no new data."""
    lake = create_scratch_lake(spark)
    for landing_path in replay_landing_in_two_runs(spark, data_dir, lake):
        compaction.compact_landing(spark, landing_path, lake.merged)
    compaction.compact_landing(spark, landing_path, lake.merged)
    return compaction.read_merged(spark, lake.merged)


def load_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after two incremental loads and a rerun with no new data."""
    lake = create_scratch_lake(spark)
    restore_flat_table(spark, data_dir, lake)
    for landing_path in replay_landing_in_two_runs(spark, data_dir, lake):
        lake_table.load_landing(
            lake_table.open_lake_table(spark, lake.table), landing_path
        )
    table = lake_table.open_lake_table(spark, lake.table)
    lake_table.load_landing(table, landing_path)
    return table.read().select("agent", "ip", "timestamp")


def compact_and_load_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and load two batches, then return each row's extra JSON fields from both stores."""
    lake = create_scratch_lake(spark)
    table = lake_table.open_lake_table(spark, lake.table)
    for landing_path in replay_landing_in_two_runs(spark, data_dir, lake):
        compaction.compact_landing(spark, landing_path, lake.merged)
        lake_table.load_landing(table, landing_path, keep_further=True)

    def explode_fields(store: str, df: DataFrame) -> DataFrame:
        extra_fields = explode_outer(EXTRA_FIELDS_COLUMN).alias("field", "value")
        return df.select(lit(store).alias("store"), *LOG_FIELDS, extra_fields)

    merged_df = compaction.read_merged(spark, lake.merged, keep_further=True)
    return explode_fields("merged", merged_df).union(
        explode_fields("table", table.read(merged_df.schema))
    )


def maintenance_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log of six interleaved compaction and load runs over two batches."""
    lake = create_scratch_lake(spark)

    def compact(landing_path: str) -> None:
        compaction.compact_landing(spark, landing_path, lake.merged)
        run_log.log_compaction(spark, lake.run_log, landing_path, lake.merged)

    def load(landing_path: str) -> None:
        table = lake_table.open_lake_table(spark, lake.table)
        lake_table.load_landing(table, landing_path)
        run_log.log_load(lake.run_log, landing_path, table)

    jobs_per_batch = [(compact, load), (load, load, compact, compact)]
    for landing_path, jobs in zip(
        replay_landing_in_two_runs(spark, data_dir, lake), jobs_per_batch
    ):
        for job in jobs:
            job(landing_path)
    return run_log.read_run_log(spark, lake.run_log)


def topic_to_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full cycles and return per-label counts from the metrics, table and merged folder."""
    lake = create_scratch_lake(spark)
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        run_cycle(spark, topic, lake)
    counts_by_source = {
        "count": read_metrics(spark, lake.metrics),
        "lake_count": metric_counts(
            lake_table.open_lake_table(spark, lake.table).read(LOG_SCHEMA)
        ),
        "merged_count": metric_counts(compaction.read_merged(spark, lake.merged)),
    }
    return pivot_counts(counts_by_source, ["metric", "label"])


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows from the staged logs, keeping duplicates."""
    return drop_incomplete(read_captured(spark, data_dir, "staged_logs"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged logs, keeping incomplete rows."""
    return deduplicate_logs(read_captured(spark, data_dir, "staged_logs"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after appending the staged logs, including nulls and duplicates."""
    table = restore_flat_table(spark, data_dir, create_scratch_lake(spark))
    lake_table.append_logs(table, read_captured(spark, data_dir, "staged_logs"))
    return table.read().select(*LOG_FIELDS)


def clean_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after appending the distinct, complete rows of the staged logs."""
    table = restore_flat_table(spark, data_dir, create_scratch_lake(spark))
    lake_table.clean_and_append(table, captured_path(data_dir, "staged_logs"))
    return table.read().select(*LOG_FIELDS)


def lake_merge_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after merging the same staged logs into it twice."""
    table = restore_table_by_day(spark, data_dir, create_scratch_lake(spark))
    for _ in range(2):
        lake_table.merge_new_rows(table, read_captured(spark, data_dir, "staged_logs"))
    return table.read().select(*LOG_FIELDS)


def lake_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after overwriting it with its own distinct, complete rows."""
    table = restore_flat_table(spark, data_dir, create_scratch_lake(spark))
    lake_table.clean_in_place(table)
    return table.read().select("agent", "ip", "timestamp")


def lake_typed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table partitioned by day, with a typed event time where one can be parsed."""
    return format_day(
        restore_table_by_day(spark, data_dir, create_scratch_lake(spark)).read()
    )


def lake_rebuild_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after rebuilding the damaged day partitions from the topic."""
    table = restore_table_by_day(spark, data_dir, create_scratch_lake(spark))
    replacement_df = parse_records(read_captured(spark, data_dir, "topic_records"))
    lake_table.rebuild_days(table, replacement_df, *DAMAGED_DAYS)
    return format_day(table.read().select(*LOG_FIELDS, "day"))


def lake_expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and return counts by day and agent for the archive and the lake table."""
    table = restore_table_by_day(spark, data_dir, create_scratch_lake(spark))
    retention.expire_before(table, RETENTION_CUTOFF)
    return retention.counts_by_store(table)


def lake_consolidate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged logs and topic records to a new table, then compact each day partition."""
    table = lake_table.open_lake_table(spark, create_scratch_lake(spark).table)
    lake_table.append_logs(table, read_captured(spark, data_dir, "staged_logs"))
    lake_table.append_logs(
        table, parse_records(read_captured(spark, data_dir, "topic_records"))
    )
    table.consolidate(compaction.TARGET_FILE_BYTES)
    return format_day(table.read().select(*LOG_FIELDS, "day"))


def lake_mask_personal_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake table after masking all format variants of the IPs labelled as human."""
    table = restore_flat_table(spark, data_dir, create_scratch_lake(spark))
    mask_personal_addresses(table, read_captured(spark, data_dir, "ip_labels"))
    return table.read().select(*LOG_FIELDS)


def ip_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the IP registry from the lake table, then upsert the staged logs into it."""
    path = create_scratch_lake(spark).registry
    for table_name in ("lake_logs", "staged_logs"):
        add_to_registry(read_captured(spark, data_dir, table_name), path, table_name)
    return AggregateTable(spark, path).read()
