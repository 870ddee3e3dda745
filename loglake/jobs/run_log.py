"""Persistent audit log of a landing zone's compaction and load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglake.sources.landing import COMPACT, LOAD, LandingZone
from loglake.sources.outputs import Output, RunFolder
from loglake.sources.tables import Table

_COUNT_COLUMNS = ("rows_taken", "malformed_rows", "stored_rows", "waiting_rows")


def log_compaction(
    spark: SparkSession, log_path: str, landing: str, merged_path: str
) -> None:
    """Append a log entry for a compaction that has just finished."""
    zone = LandingZone(spark, landing)
    output = RunFolder(spark, merged_path)
    _add_entry(log_path, COMPACT, zone, output, zone.rows_taken(output)[0])


def log_load(log_path: str, landing: str, table: Table) -> None:
    """Append a log entry for a load that has just finished. The count reads only file footers."""
    stored_rows = table.read().count() if table.exists else 0
    _add_entry(log_path, LOAD, LandingZone(table.spark, landing), table, stored_rows)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read each run's number, job, and processed, malformed, stored and pending row counts."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return RunFolder(spark, log_path, "json").read(
        f"run_no int, job string, {counts_ddl}"
    )


def _add_entry(
    log_path: str, job: str, zone: LandingZone, output: Output, stored_rows: int
) -> None:
    """Append an entry with the change in the output's totals since the job's previous entry.

    Totals are committed with the data, so rows from a run that failed before logging are counted
    exactly once, in that job's next entry.
    """
    run_log = RunFolder(output.spark, log_path, "json")
    totals = zone.rows_taken(output)
    processed_rows, malformed_rows = (
        current - previous
        for current, previous in zip(totals, run_log.notes.get(job, [0, 0]))
    )
    values = zip(
        ("job", *_COUNT_COLUMNS),
        (job, processed_rows, malformed_rows, stored_rows, zone.waiting_rows()),
    )
    entry = output.spark.sql("SELECT 1").select(
        [lit(value).alias(name) for name, value in values]
    )
    run_log.append(entry, {job: totals})
