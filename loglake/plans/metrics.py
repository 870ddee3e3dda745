"""Batch and streaming queries for the standard counts by IP, user agent and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglake.jobs import metrics
from loglake.operators.counts import count_by, count_by_window, flatten_window
from loglake.operators.records import filter_valid_event_time
from loglake.plans.rehearsal import (
    replay_landing_in_two_runs,
    restore_landing,
    create_scratch_lake,
    replay_topic_in_two_runs,
)
from loglake.sources.capture import captured_topic, read_captured
from loglake.sources.outputs import RunFolder
from loglake.streaming.late_records import (
    LATE_SCHEMA,
    apply_late_corrections,
    start_late_records,
)
from loglake.streaming.runner import await_all
from loglake.streaming.window_metrics import read_open_windows, start_window_metrics


def count_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored connections per IP."""
    return count_by(read_captured(spark, data_dir, "lake_logs"), "ip")


def count_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored connections per exact user agent string."""
    return count_by(read_captured(spark, data_dir, "lake_logs"), "agent")


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored connections per UTC day. Rows with no event time count under a null day."""
    return count_by(read_captured(spark, data_dir, "lake_logs"), "day")


def window_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored connections per 10-minute window and agent."""
    events_df = filter_valid_event_time(read_captured(spark, data_dir, "lake_logs"))
    return flatten_window(count_by_window(events_df, "agent"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the three batch metrics from the landing zone's committed files."""
    lake = create_scratch_lake(spark)
    metrics.recount_landing(spark, restore_landing(spark, data_dir, lake), lake.metrics)
    return metrics.read_metrics(spark, lake.metrics)


def batch_metrics_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the batch metrics twice, with the second run overwriting the first."""
    lake = create_scratch_lake(spark)
    for landing_path in replay_landing_in_two_runs(spark, data_dir, lake):
        metrics.recount_landing(spark, landing_path, lake.metrics)
    return metrics.read_metrics(spark, lake.metrics)


def metrics_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build running metrics from the lake table, then upsert the same staged logs twice."""
    path = create_scratch_lake(spark).running_metrics
    for table_name in ("lake_logs", "staged_logs", "staged_logs"):
        metrics.add_to_running_metrics(
            read_captured(spark, data_dir, table_name), path, table_name
        )
    return metrics.read_running_metrics(spark, path)


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three 10-minute window metrics from the lake table."""
    lake = create_scratch_lake(spark)
    metrics.backfill_window_metrics(
        read_captured(spark, data_dir, "lake_logs"), lake.metrics
    )
    return flatten_window(metrics.read_metrics(spark, lake.metrics, metrics.BACKFILL))


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in one run and return the three metrics for closed 10-minute windows."""
    lake = create_scratch_lake(spark)
    await_all(start_window_metrics(spark, captured_topic(spark, data_dir), lake))
    return flatten_window(metrics.read_metrics(spark, lake.metrics, metrics.STREAMING))


def stream_metrics_with_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final window metrics together with provisional counts from the state store."""
    lake = create_scratch_lake(spark)
    await_all(start_window_metrics(spark, captured_topic(spark, data_dir), lake))
    closed_df = metrics.read_metrics(spark, lake.metrics, metrics.STREAMING)
    open_df = read_open_windows(spark, lake).withColumn("is_final", lit(False))
    return flatten_window(
        closed_df.withColumn("is_final", lit(True)).unionByName(open_df)
    )


def stream_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window metrics after one restart with new records (some late) and one without."""
    lake = create_scratch_lake(spark)
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(start_window_metrics(spark, topic, lake))
    await_all(start_window_metrics(spark, topic, lake))
    return flatten_window(metrics.read_metrics(spark, lake.metrics, metrics.STREAMING))


def window_metrics_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window metrics across a restart and correct them with the saved late records."""
    lake = create_scratch_lake(spark)
    late_output = lake.live("late_records")
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        metric_queries = start_window_metrics(spark, topic, lake)
        await_all(metric_queries + start_late_records(spark, topic, late_output))
    late_df = RunFolder(spark, late_output.path).read(LATE_SCHEMA)
    metrics_df = metrics.read_metrics(spark, lake.metrics, metrics.STREAMING)
    return flatten_window(apply_late_corrections(metrics_df, late_df))
