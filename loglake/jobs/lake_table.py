"""Load, clean and repair the lake table.

A new lake table stores ``event_time`` alongside the three log fields and is partitioned by ``day``,
so readers can skip timestamp parsing and prune partitions. Legacy unpartitioned tables with only
the three fields are also supported and stay unpartitioned. A table may also have a ``further`` map
column, which holds any extra JSON fields.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loglake.operators.cleaning import clean, drop_incomplete, deduplicate_by_log_fields
from loglake.operators.membership import find_new_rows
from loglake.operators.records import filter_date_range, with_date, with_day
from loglake.schemas import LOG_FIELDS, LOG_SCHEMA
from loglake.sources.folders import (
    CORRUPT_LINE,
    EXTRA_FIELDS_COLUMN,
    parse_json_lines,
    read_parquet_logs,
)
from loglake.sources.landing import LOAD, LandedFiles, LandingZone
from loglake.sources.storage import Storage
from loglake.sources.tables import (
    COMMIT_LOG_DIR,
    Table,
    detect_table_format,
    isin_null_safe,
    open_table,
)

PREVIEW_ROWS = 20


def open_lake_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Open the lake table at ``path``. If absent, the first write creates it partitioned by day."""
    return open_table(spark, path, table_format, partition_by="day")


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake table at ``path``, or just the log fields if it holds plain Parquet data."""
    if detect_table_format(spark, path) == "delta" or Storage(spark, path).exists(
        COMMIT_LOG_DIR
    ):
        return open_table(spark, path).read()
    return read_parquet_logs(spark, path)


def append_logs(table: Table, logs: DataFrame) -> None:
    """Append rows as is, including nulls and duplicates."""
    table.append(_with_partition_column(table, logs))


def load_landing(
    table: Table, landing: str, keep_further: bool = False, missing_rows: int = 0
) -> None:
    """Append the rows of all committed landing files that have not been loaded yet.

    With ``keep_further``, a new table gets the ``further`` column. A table with that column always
    stores extra JSON fields there as strings, so new fields or type changes never alter its schema.
    """

    def write_batch(files: LandedFiles) -> None:
        parsed = parse_json_lines(
            files.lines, keep_further=keep_further or _has_extra_fields_column(table)
        )
        is_malformed = col(CORRUPT_LINE).isNotNull().alias(files.tally.flag)
        logs = parsed.select(is_malformed, "*").drop(CORRUPT_LINE)
        table.append(
            _with_partition_column(table, logs),
            files.notes,
            files.delivery,
            files.tally,
        )

    LandingZone(table.spark, landing).take_new_files(
        LOAD, table, write_batch, missing_rows=missing_rows
    )


def clean_and_append(table: Table, staging_path: str) -> None:
    """Append a Parquet folder's distinct complete rows, even if they are already in the table."""
    append_logs(table, clean(read_parquet_logs(table.spark, staging_path)))


def clean_in_place(table: Table) -> None:
    """Rewrite the table, dropping incomplete and duplicate rows."""
    # Among rows that differ only in extra fields, an arbitrary one is kept with its own extras.
    deduplicated = deduplicate_by_log_fields(
        drop_incomplete(table.read()).drop("event_time", "day")
    )
    table.replace(_with_partition_column(table, deduplicated))


def merge_new_rows(table: Table, backlog: DataFrame) -> None:
    """Insert the distinct backlog rows missing from the table, so replays are idempotent."""
    existing = table.read(LOG_SCHEMA)
    if table.exists and table.partition_by == "day":
        days = [day for (day,) in with_day(backlog).select("day").distinct().collect()]
        existing = with_day(existing).filter(isin_null_safe(col("day"), days))
    append_logs(table, find_new_rows(backlog, existing))


def rebuild_days(
    table: Table, logs: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the partitions ``start_date`` through ``end_date`` with the matching ``logs`` rows.

    Days with no rows in ``logs`` end up empty. No other partition is read or rewritten.
    """
    if end_date < start_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    days = {
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    }
    replacements = filter_date_range(logs.select(*LOG_FIELDS), start_date, end_date)
    table.replace_partitions(days, _with_partition_column(table, replacements))


def preview(table: Table, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return a few arbitrary rows from the latest snapshot, as a sanity check after a load."""
    return table.read(LOG_SCHEMA).limit(limit)


def _has_extra_fields_column(table: Table) -> bool:
    return table.exists and EXTRA_FIELDS_COLUMN in table.schema.names


def _with_partition_column(table: Table, logs: DataFrame) -> DataFrame:
    if _has_extra_fields_column(table) and EXTRA_FIELDS_COLUMN not in logs.columns:
        logs = logs.withColumn(
            EXTRA_FIELDS_COLUMN,
            lit(None).cast(table.schema[EXTRA_FIELDS_COLUMN].dataType),
        )
    return with_date(logs) if table.partition_by == "day" else logs
