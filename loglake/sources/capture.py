"""Readers for a capture: a snapshot of a whole deployment, stored as Parquet tables in one folder.

A capture lets every job and report run without access to the live system.
"""

from pyspark.sql import DataFrame, SparkSession

from loglake.schemas import LABEL_SCHEMA, LOG_SCHEMA, TOPIC_SCHEMA
from loglake.sources.storage import Storage, join
from loglake.sources.topics import FolderTopic

SCHEMAS = {
    # Records retained by the topic.
    "topic_records": TOPIC_SCHEMA,
    # The landing zone: every line of every file, the file listing and the sink's commit log.
    "landing_lines": "file_name string, line_no bigint, json_line string",
    "landing_files": "file_name string, size_bytes bigint, modified_at timestamp",
    "landing_commits": (
        "file_name string, batch_id bigint, size_bytes bigint, committed_at timestamp"
    ),
    # The lake table and the staged logs waiting to be loaded into it.
    "lake_logs": LOG_SCHEMA,
    "staged_logs": LOG_SCHEMA,
    # Labels indicating which IPs are bots.
    "ip_labels": LABEL_SCHEMA,
}


def captured_path(data_dir: str, table_name: str) -> str:
    """Return the path of the file or folder that holds a captured table."""
    return join(data_dir, f"{table_name}.parquet")


def read_captured(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a captured table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        captured_path(data_dir, table_name)
    )


def captured_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic that streams the captured records in place as a single micro-batch."""
    file_name = "topic_records.parquet"
    # A file stream source needs a folder, so read a single file from its parent with a glob filter.
    if Storage(spark, data_dir).is_file(file_name):
        return FolderTopic(data_dir, options={"pathGlobFilter": file_name})
    return FolderTopic(join(data_dir, file_name))
