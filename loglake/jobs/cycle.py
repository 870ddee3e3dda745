"""One scheduled end-to-end pipeline run, from topic ingestion to batch metrics."""

from pyspark.sql import SparkSession

from loglake.jobs.compaction import compact_landing
from loglake.jobs.lake_table import load_landing, open_lake_table
from loglake.jobs.metrics import update_batch_metrics
from loglake.layout import Lake
from loglake.sources.topics import Topic
from loglake.streaming.ingest import start_ingest
from loglake.streaming.runner import await_all


def run_cycle(
    spark: SparkSession, topic: Topic, lake: Lake, table_format: str = "parquet"
) -> None:
    """Ingest, load and compact the topic's new records, then update the all-time batch metrics.

    Each stage tracks its own progress, so the next cycle resumes where an interrupted one stopped.
    """
    landing_path = lake.landing(topic.name).path
    await_all(start_ingest(spark, topic, lake))
    table = open_lake_table(spark, lake.table, table_format)
    load_landing(table, landing_path)
    compact_landing(spark, landing_path, lake.merged)
    update_batch_metrics(table, lake.metrics)
