"""Queries that read from and write to the topic: parsing, ingestion, validation and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loglake.functions.wire import VALID
from loglake.operators.records import (
    decode_records,
    encode_records,
    parse_records,
    validate_records,
    with_day,
)
from loglake.operators.salvage import repair_records
from loglake.plans.rehearsal import (
    create_scratch_lake,
    create_scratch_topic,
    replay_topic_in_two_runs,
)
from loglake.schemas import TOPIC_POSITION
from loglake.sources.capture import captured_topic, read_captured
from loglake.sources.landing import LandingZone
from loglake.sources.outputs import RunFolder
from loglake.sources.storage import join
from loglake.sources.topics import DEFAULT_TOPIC
from loglake.streaming import ingest
from loglake.streaming.runner import await_all

_CONSOLE_SCHEMA = "delivery int, timestamp string, ip string, agent string"


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records, keeping partition and offset and truncating the agent at its first comma."""
    return parse_records(
        read_captured(spark, data_dir, "topic_records"), keep=TOPIC_POSITION
    )


def parse_keep_agent_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records, keeping partition and offset and preserving commas in the agent."""
    records_df = read_captured(spark, data_dir, "topic_records")
    return parse_records(records_df, keep=TOPIC_POSITION, keep_agent_commas=True)


def derive_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add event time and UTC day to staged rows. Both are null for an unparseable timestamp."""
    return with_day(read_captured(spark, data_dir, "staged_logs"))


def ingest_topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each topic record exactly once across a restart and return the landing zone rows."""
    lake = create_scratch_lake(spark)
    for topic in replay_topic_in_two_runs(spark, data_dir, lake):
        await_all(ingest.start_ingest(spark, topic, lake))
    return LandingZone(spark, lake.landing(DEFAULT_TOPIC).path).read()


def ingest_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation and return the valid and quarantined records with their status."""
    lake = create_scratch_lake(spark)
    topic = captured_topic(spark, data_dir)
    await_all(ingest.start_validating_ingest(spark, topic, lake))
    valid_df = spark.read.schema(ingest.ACCEPTED_SCHEMA).json(
        lake.landing(topic.name).path
    )
    quarantined_df = ingest.read_quarantine(spark, lake, topic.name)
    return valid_df.withColumn("status", lit(VALID)).unionByName(
        quarantined_df.drop("value")
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid record, with its repaired log row where a known repair applies."""
    validated_df = validate_records(read_captured(spark, data_dir, "topic_records"))
    return repair_records(validated_df.filter(col("status") != VALID))


def stream_console_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print up to ten parsed records per micro-batch and return the printed rows."""
    preview_output = RunFolder(spark, join(create_scratch_lake(spark).root, "shown"))

    def save_and_print_batch(batch_df: DataFrame, batch_number: int) -> None:
        preview_output.append(batch_df.select(lit(batch_number).alias("delivery"), "*"))
        saved_df = preview_output.read(_CONSOLE_SCHEMA).filter(
            col("delivery") == batch_number
        )
        ingest.print_delivery(saved_df.drop("delivery"), batch_number)

    topic = captured_topic(spark, data_dir)
    await_all(ingest.start_console_preview(spark, topic, show=save_and_print_batch))
    return preview_output.read(_CONSOLE_SCHEMA)


def replay_lake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the lake table to a topic and return the records as a consumer reads them."""
    topic = create_scratch_topic(create_scratch_lake(spark))
    topic.publish(encode_records(read_captured(spark, data_dir, "lake_logs")))
    return decode_records(topic.read(spark))
