"""Explicit schemas. Readers use these instead of inferring a schema on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

LOG_FIELDS = ("timestamp", "ip", "agent")

# A raw connection log record: three nullable strings and no primary key.
LOG_SCHEMA = StructType([StructField(name, StringType()) for name in LOG_FIELDS])

# Partition and offset uniquely identify a topic record; ``value`` is its payload.
TOPIC_POSITION = ("partition_id", "msg_offset")
TOPIC_SCHEMA = (
    "partition_id bigint, msg_offset bigint, topic string, broker_time timestamp, "
    "timestamp_type int, msg_key binary, value binary"
)

# Bot labels for IPs; ``automated`` is null if the review was inconclusive.
LABEL_SCHEMA = "ip string, automated boolean, reviewed_at timestamp"


class SchemaMismatchError(ValueError):
    """Raised when data does not match the schema its destination requires."""


def require_same_columns(
    actual: StructType, expected: StructType, context: str
) -> None:
    """Raise if the schemas differ in column names or types, ignoring order and nullability."""
    if _get_column_types(actual) != _get_column_types(expected):
        raise SchemaMismatchError(
            f"{context}: expected {expected.simpleString()}, found {actual.simpleString()}"
        )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return sorted((field.name, field.dataType.simpleString()) for field in schema)
