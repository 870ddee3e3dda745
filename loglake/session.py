"""Spark session setup and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from loglake.sources.storage import Storage, join

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

JOB_SETTINGS = {
    # The time zone affects how timestamps are displayed, not the results. UTC parses fastest.
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this type supports Parquet predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Disable the UI because scheduled jobs run unattended and concurrently.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a CLI job's session. Master, sizing and connectors come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**JOB_SETTINGS, **(settings or {})}).getOrCreate()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for state that cannot be repartitioned later.

    Uses one per core, with a minimum of 200 on a cluster because executors may still be starting.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if _is_local_mode(spark) else max(num_cores, 200)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on the cluster's shared storage that lasts until the application ends."""
    return Storage(spark, _get_shared_folder(spark)).make_temporary_folder(
        _scratch_name(purpose)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    Unlike a cache, the written table survives executor loss, supports column pruning in later
    steps and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and delete the files on exit."""
    storage = Storage(rows.sparkSession, _get_shared_folder(rows.sparkSession))
    with storage.temporary_folder(_scratch_name("step")) as folder:
        yield _write_and_reload(rows, folder, **options)


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return them with the value of one aggregate over the written data.

    Aggregating the stored rows, rather than observing the write, stays exact under task retries.
    """
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions inside the block and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    path = join(folder, "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_name(purpose: str) -> str:
    return f"loglake-{purpose}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loglake-"))
    return spark.sparkContext.getCheckpointDir()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
