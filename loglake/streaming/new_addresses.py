"""Streaming detection of previously unseen IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from loglake.layout import StreamOutput
from loglake.operators.records import parse_records
from loglake.schemas import TOPIC_POSITION
from loglake.sources.outputs import RunFolder
from loglake.sources.storage import join, literal_path
from loglake.sources.topics import Topic
from loglake.streaming.runner import append_each_batch

NEW_ADDRESS_SCHEMA = "ip string, first_arrival timestamp, agent string"

_ARRIVAL_ORDER = ("broker_time", *TOPIC_POSITION)
_KNOWN_ADDRESSES_KEY = "known addresses"


def start_new_addresses(
    spark: SparkSession,
    topic: Topic,
    output: StreamOutput,
    history: DataFrame,
    every: int | None = None,
) -> list[StreamingQuery]:
    """Append the first record of each IP address not in ``history`` to a folder, exactly once.

    History is scanned only on the first run. Its IPs seed the keyed state in the first
    micro-batch, and each later micro-batch looks up only the IPs it contains.
    """
    folder = RunFolder(spark, output.path)
    if _KNOWN_ADDRESSES_KEY not in folder.notes:
        folder.append(
            None,
            folder.attach(
                _KNOWN_ADDRESSES_KEY, history.select("ip").dropna().distinct()
            ),
        )
    snapshot_path = literal_path(join(folder.path, folder.notes[_KNOWN_ADDRESSES_KEY]))
    known_ips = spark.readStream.schema("ip string").parquet(snapshot_path)
    logs = parse_records(topic.stream(spark), keep=_ARRIVAL_ORDER).filter(
        col("ip").isNotNull()
    )
    occurrences = logs.withColumn("is_record", lit(True)).unionByName(
        known_ips.withColumn("is_record", lit(False)), allowMissingColumns=True
    )
    new_ips = _get_new_addresses(occurrences)
    return [append_each_batch(new_ips, output, every=every, output_mode="update")]


def _get_new_addresses(occurrences: DataFrame) -> DataFrame:
    """Return the IPs whose first occurrence is a topic record in the current micro-batch."""
    first = F.min(struct("is_record", "delivered_at", *_ARRIVAL_ORDER, "agent")).alias(
        "first"
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    timestamped = occurrences.withColumn("delivered_at", current_timestamp())
    return (
        timestamped.groupBy("ip")
        .agg(first, F.max("delivered_at").alias("latest"))
        .filter(col("first.is_record") & (col("first.delivered_at") == col("latest")))
        .select("ip", col("first.broker_time").alias("first_arrival"), "first.agent")
    )
