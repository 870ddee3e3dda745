"""Helpers that restore a capture into a scratch lake so production jobs can run against it.

Captured rows are restored as is: none are added, modified or dropped.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loglake.jobs.lake_table import append_logs, open_lake_table
from loglake.layout import Lake
from loglake.session import create_scratch_folder
from loglake.sources.capture import read_captured
from loglake.sources.storage import join
from loglake.sources.tables import Table
from loglake.sources.topics import DEFAULT_TOPIC, FolderTopic
from loglake.streaming.runner import append_to_folder, await_all

# Simulated restarts stop the job at this time and resume it once the remaining data has arrived.
RESTART_AT = datetime(2024, 3, 28, 12, tzinfo=UTC)

LINES_PER_LANDING_FILE = 10_000


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on the cluster's shared storage."""
    return Lake(create_scratch_folder(spark, "lake"))


def create_scratch_topic(lake: Lake) -> FolderTopic:
    """Create an empty folder-backed topic inside a scratch lake."""
    return FolderTopic(join(lake.root, "topics", DEFAULT_TOPIC))


def get_run_number(arrival_time_col: str) -> Column:
    """Return 1 for rows that arrived before the restart and 2 otherwise."""
    return when(col(arrival_time_col) < lit(RESTART_AT), 1).otherwise(2)


def replay_topic_in_two_runs(
    spark: SparkSession, data_dir: str, lake: Lake
) -> Iterator[FolderTopic]:
    """Yield a topic with the records from before the restart, then again with the rest added."""
    records_df = read_captured(spark, data_dir, "topic_records")
    topic = create_scratch_topic(lake)
    for run_filter in _build_restart_filters("broker_time"):
        topic.deliver(records_df.filter(run_filter))
        yield topic


def restore_landing(spark: SparkSession, data_dir: str, lake: Lake) -> str:
    """Restore the captured landing zone as files with a real commit log and return its path."""
    (landing_path,) = _replay_commits(spark, data_dir, lake, [lit(True)])
    return landing_path


def replay_landing_in_two_runs(
    spark: SparkSession, data_dir: str, lake: Lake
) -> Iterator[str]:
    """Yield the landing path after replaying the pre-restart commits, then again after the rest."""
    return _replay_commits(
        spark, data_dir, lake, _build_restart_filters("committed_at")
    )


def restore_flat_table(spark: SparkSession, data_dir: str, lake: Lake) -> Table:
    """Restore the captured lake table as an unpartitioned Parquet folder."""
    read_captured(spark, data_dir, "lake_logs").write.parquet(lake.table)
    return open_lake_table(spark, lake.table)


def restore_table_by_day(spark: SparkSession, data_dir: str, lake: Lake) -> Table:
    """Restore the captured lake table with parsed event times, partitioned by day."""
    table = open_lake_table(spark, lake.table)
    append_logs(table, read_captured(spark, data_dir, "lake_logs"))
    return table


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write captured lines to a new folder as text files, without commit log entries."""
    lines_df.select("json_line").write.option(
        "maxRecordsPerFile", LINES_PER_LANDING_FILE
    ).text(folder)


def _build_restart_filters(arrival_time_col: str) -> list[Column]:
    is_before_restart = col(arrival_time_col) < lit(RESTART_AT)
    return [is_before_restart, ~is_before_restart]


def _replay_commits(
    spark: SparkSession, data_dir: str, lake: Lake, run_filters: list[Column]
) -> Iterator[str]:
    """Replay committed lines through a streaming file sink, yielding the landing path per run.

    Lines from uncommitted files are written to the same folder as orphan files.
    """
    landing = lake.landing(DEFAULT_TOPIC)
    source_path = join(lake.root, "commits")
    lines_df = read_captured(spark, data_dir, "landing_lines")
    commits_df = read_captured(spark, data_dir, "landing_commits")
    write_lines(lines_df.join(commits_df, "file_name", "left_anti"), landing.path)
    for run_filter in run_filters:
        commits_df.filter(run_filter).select("file_name").distinct().write.mode(
            "append"
        ).parquet(source_path)
        file_names_df = spark.readStream.schema("file_name string").parquet(source_path)
        committed_df = lines_df.join(file_names_df, "file_name").select("json_line")
        query = append_to_folder(
            committed_df, landing, "text", maxRecordsPerFile=LINES_PER_LANDING_FILE
        )
        await_all([query])
        yield landing.path
