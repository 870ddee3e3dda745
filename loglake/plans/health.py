"""Health check queries for the topic, landing zone and lake table."""

from pyspark.sql import DataFrame, SparkSession

from loglake.analytics import delivery, landing, quality, reconciliation
from loglake.jobs.lake_table import preview
from loglake.jobs.metrics import STREAMING, read_metric
from loglake.operators.records import parse_records
from loglake.plans.rehearsal import (
    restore_flat_table,
    get_run_number,
    create_scratch_lake,
    replay_topic_in_two_runs,
    write_lines,
)
from loglake.sources.capture import read_captured
from loglake.sources.folders import parse_json_lines, read_json_folder
from loglake.sources.storage import join
from loglake.streaming.runner import await_all
from loglake.streaming.window_metrics import start_window_metrics

COMPACTION_UNIT_BYTES = 128 * 1024


def scan_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landing lines as a plain JSON Lines directory, retaining malformed lines."""
    staging_dir = join(create_scratch_lake(spark).root, "staging")
    write_lines(read_captured(spark, data_dir, "landing_lines"), staging_dir)
    return read_json_folder(spark, staging_dir)


def profile_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the landing files."""
    return landing.profile_fields(read_captured(spark, data_dir, "landing_lines"))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landing file against the commit log, returning its status and line count."""
    return landing.audit_files(
        read_captured(spark, data_dir, "landing_files"),
        read_captured(spark, data_dir, "landing_commits"),
        read_captured(spark, data_dir, "landing_lines"),
    )


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's committed landing files to compaction groups of about 128 KB."""
    return landing.plan_compaction(
        read_captured(spark, data_dir, "landing_files"),
        read_captured(spark, data_dir, "landing_commits"),
        COMPACTION_UNIT_BYTES,
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return delivery.offset_gaps(read_captured(spark, data_dir, "topic_records"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latency from event time to broker arrival, by hour."""
    return delivery.delay_profile(read_captured(spark, data_dir, "topic_records"))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that the window metrics would drop for each candidate watermark delay."""
    return delivery.lateness_tradeoff(read_captured(spark, data_dir, "topic_records"))


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses whose clocks run ahead of the broker's and may close windows too early."""
    return delivery.fast_clocks(read_captured(spark, data_dir, "topic_records"))


def topic_resend_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delays between the first delivery of a payload and its duplicates."""
    return delivery.resend_delays(read_captured(spark, data_dir, "topic_records"))


def lake_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows from the lake table."""
    table = restore_flat_table(spark, data_dir, create_scratch_lake(spark))
    return preview(table).select("agent", "ip", "timestamp")


def lake_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each log field in the lake table, by day."""
    return quality.quality_by_day(read_captured(spark, data_dir, "lake_logs"))


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the lake table."""
    return quality.repeated_rows(read_captured(spark, data_dir, "lake_logs"))


def reconcile_topic_landing_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows lost or duplicated between the topic, landing zone and lake table, by day."""
    lines = read_captured(spark, data_dir, "landing_lines")
    commits = read_captured(spark, data_dir, "landing_commits")
    return reconciliation.reconcile_stages(
        topic=parse_records(read_captured(spark, data_dir, "topic_records")),
        landed=parse_json_lines(lines.join(commits, "file_name", "left_semi")),
        lake=read_captured(spark, data_dir, "lake_logs"),
    )


def reconcile_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-agent streaming counts across a restart with batch, explaining any shortfall."""
    lake = create_scratch_lake(spark)
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(start_window_metrics(spark, topic, lake, metrics={"agent": "agent"}))
    records = read_captured(spark, data_dir, "topic_records")
    logs = parse_records(
        records.withColumn("delivery", get_run_number("broker_time")), keep=["delivery"]
    )
    stream_counts = read_metric(spark, lake.metrics, STREAMING, "agent")
    return reconciliation.explain_stream_shortfall(logs, stream_counts)
