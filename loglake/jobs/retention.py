"""Retention: expire old rows from the lake table and archive their counts by day and agent."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loglake.functions.time import as_utc
from loglake.operators.records import format_day
from loglake.sources.tables import Table

_ARCHIVE_SCHEMA = "day string, agent string, count bigint"
_ARCHIVE = "archived counts"


def expire_before(table: Table, cutoff: datetime) -> None:
    """Delete rows with an event time before ``cutoff`` and add their counts to the archive.

    The new archive is written first. The commit that deletes the rows also points the table to
    that archive, so a run that fails in between has no effect. A partition is only rewritten if
    the cutoff falls within it, and rows with a null event time are retained.
    """
    if table.partition_by != "day":
        raise ValueError(
            f"{table.path} must be stored by day before it can expire days"
        )
    cutoff = as_utc(cutoff)
    cutoff_day = str(cutoff.date())
    is_partial_day = cutoff.time() != time.min
    affected_days = {
        day
        for day in table.partitions()
        if day < cutoff_day or (is_partial_day and day == cutoff_day)
    }
    if not affected_days:
        return
    affected_rows = table.read().filter(col("day") <= max(affected_days))
    is_expired = col("event_time") < lit(cutoff)
    archive = (
        format_day(affected_rows.filter(is_expired))
        .select("day", "agent", lit(1).alias("count"))
        .unionByName(read_archive(table))
        .groupBy("day", "agent")
        .agg(F.sum("count").alias("count"))
    )
    retained_rows = affected_rows.filter((col("day") == cutoff_day) & ~is_expired)
    table.replace_partitions(
        affected_days, retained_rows, table.attach(_ARCHIVE, archive)
    )


def read_archive(table: Table) -> DataFrame:
    """Read the ``count`` of expired connections per ``day`` and ``agent``."""
    return table.attachment(_ARCHIVE, _ARCHIVE_SCHEMA)


def counts_by_store(table: Table) -> DataFrame:
    """Return all-time counts by day, agent and ``store`` (archive or table)."""
    archived_counts = read_archive(table).select(lit("archive").alias("store"), "*")
    table_counts = format_day(table.read().groupBy("day", "agent").count())
    return archived_counts.unionByName(
        table_counts.select(lit("table").alias("store"), "*")
    )
