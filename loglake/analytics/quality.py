"""Data quality reports for stored logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, length, lit, when

from loglake.functions.time import utc_date
from loglake.operators.grouping import count_rows, estimate_task_count
from loglake.operators.records import with_event_time
from loglake.schemas import LOG_FIELDS

_WHITESPACE = " \t\r\n"


def quality_by_day(logs: DataFrame) -> DataFrame:
    """Profile each log field per day: null, empty, padded and distinct counts, and max length."""
    value = col("value")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        with_event_time(logs)
        .withColumn("date", utc_date("event_time"))
        .unpivot("date", list(LOG_FIELDS), "field", "value")
        .groupBy("date", "field", "value")
        .count()
        .groupBy(col("date").cast("string").alias("day"), "field")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(value != btrim(value, lit(_WHITESPACE))).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def repeated_rows(logs: DataFrame) -> DataFrame:
    """Return duplicate rows with their number of ``copies``, using null-safe equality."""
    counts = count_rows(logs.select(*LOG_FIELDS), estimate_task_count(logs))
    return counts.filter(col("count") > 1).withColumnRenamed("count", "copies")
