"""Persisted daily sketches for estimating distinct IP counts without scanning the lake."""

from pyspark.sql import DataFrame, SparkSession

from loglake.analytics.estimates import daily_sketches, distinct_ips_by_period
from loglake.session import materialize
from loglake.sources.tables import ParquetTable


def store_daily_sketches(logs: DataFrame, path: str) -> None:
    """Upsert the IP sketches for the days in ``logs``, leaving other days unchanged.

    Sketches are retained after their source rows expire, and a daily run only needs recent days.
    """
    table = ParquetTable(logs.sparkSession, path)
    sketches = daily_sketches(logs)
    if table.exists:
        sketches = materialize(sketches)
        sketches = sketches.unionByName(
            table.read().join(sketches, "date", "left_anti")
        )
    table.replace(sketches)


def read_distinct_ips(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct IP counts per day, per week and overall from the stored sketches."""
    return distinct_ips_by_period(ParquetTable(spark, path).read())
