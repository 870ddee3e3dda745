"""Topic sources for connection records, backed by Kafka or a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from loglake.schemas import TOPIC_SCHEMA
from loglake.sources.storage import Storage, join

DEFAULT_TOPIC = "logs"
KAFKA_SCHEME = "kafka://"

# Maps Spark's Kafka source columns to their names in ``TOPIC_SCHEMA``.
KAFKA_COLUMNS = {
    "partition": "partition_id",
    "offset": "msg_offset",
    "topic": "topic",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
    "key": "msg_key",
    "value": "value",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Large partitions are split across multiple tasks. ``options`` are passed to the connector, for
    example ``maxOffsetsPerTrigger`` or ``kafka.*`` security settings.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from a checkpoint."""
        return self._load(spark, spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained records as a batch."""
        return self._load(spark, spark.read)

    def publish(self, records: DataFrame) -> None:
        """Publish each binary ``value`` without a key. Task retries may produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.select("value").write.format("kafka").options(**options).save()

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }
        records = reader.format("kafka").options(**options).load()
        renamed = records.select(
            *(col(old).alias(new) for old, new in KAFKA_COLUMNS.items())
        )
        return renamed.withColumn("partition_id", col("partition_id").cast("bigint"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for archives, replays and running without a broker.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """

    path: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest file, or resume from a checkpoint."""
        return (
            spark.readStream.schema(TOPIC_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the folder as a batch."""
        return (
            spark.read.schema(TOPIC_SCHEMA).options(**self.options).parquet(self.path)
        )

    def publish(self, records: DataFrame) -> None:
        """Append each binary ``value`` without a key, starting after the current maximum offset.

        The Spark partition ID is used as the topic partition, which avoids a shuffle.
        """
        spark = records.sparkSession
        last_offset = None
        if Storage(spark, self.path).exists():
            (last_offset,) = self.read(spark).agg(F.max("msg_offset")).first()
        first_offset = 0 if last_offset is None else last_offset + 1
        partition_row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        self.deliver(
            records.select(
                spark_partition_id().cast("bigint").alias("partition_id"),
                (partition_row_index + first_offset).alias("msg_offset"),
                lit(self.name).alias("topic"),
                current_timestamp().alias("broker_time"),
                lit(1).alias("timestamp_type"),
                lit(None).cast("binary").alias("msg_key"),
                "value",
            )
        )

    def deliver(self, records: DataFrame) -> None:
        """Append full topic records that already have partitions, offsets and broker timestamps."""
        records.write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(
    source: str, name: str = DEFAULT_TOPIC, options: Mapping[str, str] | None = None
) -> Topic:
    """Open topic ``name`` on ``kafka://host:port[,host:port]``, or as a folder under ``source``."""
    if source.startswith(KAFKA_SCHEME):
        return KafkaTopic(source.removeprefix(KAFKA_SCHEME), name, options or {})
    return FolderTopic(join(source, name), name, options or {})
