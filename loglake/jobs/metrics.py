"""Persisted connection counts: full recomputes, window backfills and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loglake.operators.counts import (
    METRIC_KEYS,
    count_by,
    metric_counts,
    union_metrics,
    window_metric_counts,
)
from loglake.operators.upsert import AggregateTable, merge_by_key
from loglake.schemas import LOG_SCHEMA
from loglake.sources.landing import LandingZone
from loglake.sources.outputs import (
    IncrementId,
    CommitMetadata,
    read_commit_metadata,
    overwrite_folder,
    replacing,
    write_commit_metadata,
)
from loglake.sources.storage import Storage, join, literal_path
from loglake.sources.tables import Table

# The three kinds of metrics. Each is a folder with the JSON subfolders ip, agent and daily.
BATCH = "batch"
STREAMING = "streaming"
BACKFILL = "backfill"


def recount_landing(spark: SparkSession, landing: str, metrics_path: str) -> None:
    """Recompute the batch metrics from the current contents of the landing zone."""
    write_batch_metrics(LandingZone(spark, landing).read(), metrics_path)


def write_batch_metrics(logs: DataFrame, metrics_path: str) -> None:
    """Overwrite the JSON folders ``batch/{ip,agent,daily}`` under ``metrics_path``."""
    _replace_metric_folders(metric_counts(logs), join(metrics_path, BATCH))


def update_batch_metrics(table: Table, metrics_path: str) -> None:
    """Refresh the batch metrics for the whole table, incrementally where possible.

    The metrics record the table version they were computed from. If there have only been appends
    since, just the new rows are counted and merged in; any other change triggers a full recompute.
    """
    processed_version = read_commit_metadata(
        Storage(table.spark, metrics_path), BATCH
    ).get("version")
    if processed_version == table.version:
        return
    appended = table.appended_since(processed_version) if processed_version else None
    if appended is None:
        counts = metric_counts(table.read(LOG_SCHEMA))
    else:
        partial_counts = read_metrics(table.spark, metrics_path).unionByName(
            metric_counts(appended)
        )
        counts = merge_by_key(
            partial_counts, ["metric", "label"], {"count": "sum(count)"}
        )
    _replace_metric_folders(
        counts, join(metrics_path, BATCH), {"version": table.version}
    )


def write_counts(logs: DataFrame, key: str, output_path: str) -> None:
    """Overwrite a JSON folder with row counts grouped by ``key``."""
    overwrite_folder(count_by(logs, key), output_path)


def backfill_window_metrics(logs: DataFrame, metrics_path: str) -> None:
    """Overwrite the three JSON folders in ``backfill`` with windowed counts of historical data.

    The schema matches the streaming metrics, but no data is late and every window is final.
    """
    _replace_metric_folders(window_metric_counts(logs), join(metrics_path, BACKFILL))


def read_metric(
    spark: SparkSession, metrics_path: str, kind: str, metric: str
) -> DataFrame:
    """Read one metric's key and ``count``, plus a ``window`` struct for all kinds but ``BATCH``."""
    window_ddl = (
        "" if kind == BATCH else "window struct<start: timestamp, end: timestamp>, "
    )
    schema = f"{window_ddl}{METRIC_KEYS[metric]} string, count bigint"
    return spark.read.schema(schema).json(
        literal_path(join(metrics_path, kind, metric))
    )


def read_metrics(
    spark: SparkSession, metrics_path: str, kind: str = BATCH
) -> DataFrame:
    """Read and union the three metrics of one kind, keyed by ``metric`` and ``label``."""
    return union_metrics(
        {name: read_metric(spark, metrics_path, kind, name) for name in METRIC_KEYS}
    )


def add_to_running_metrics(logs: DataFrame, path: str, increment: str) -> bool:
    """Upsert an increment's counts into the running totals, unless its ID was already applied."""
    table = AggregateTable(logs.sparkSession, path)
    upsert_number = lit(table.upserts + 1)
    updates = metric_counts(logs).withColumns(
        {"first_upsert": upsert_number, "last_upsert": upsert_number}
    )
    merge_exprs = {
        "count": "sum(count)",
        "first_upsert": "min(first_upsert)",
        "last_upsert": "max(last_upsert)",
    }
    return table.upsert(
        updates, ["metric", "label"], merge_exprs, IncrementId(increment)
    )


def read_running_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the running totals, with the ``change`` that the latest increment made to each row."""
    table = AggregateTable(spark, path)
    change_type = (
        when(col("first_upsert") == table.upserts, "inserted")
        .when(col("last_upsert") == table.upserts, "updated")
        .otherwise("unchanged")
    )
    return table.read().select("metric", "label", "count", change_type.alias("change"))


def _replace_metric_folders(
    counts: DataFrame, output_path: str, metadata: CommitMetadata | None = None
) -> None:
    """Write all three metrics in one pass and replace the existing folders together.

    Each row's label goes into the key column for its metric. The other two key columns are null
    and omitted from the JSON, so each folder contains only its own key.
    """
    key_columns = [
        when(col("metric") == metric, col("label")).alias(key)
        for metric, key in METRIC_KEYS.items()
    ]
    rows = counts.select(*counts.drop("label", "count").columns, *key_columns, "count")
    with replacing(counts.sparkSession, output_path) as staging:
        writer = rows.write.partitionBy("metric").option("timeZone", "UTC")
        writer.json(staging.uri, ignoreNullFields=True)
        for metric in METRIC_KEYS:
            staging.make_folder(f"metric={metric}")
            staging.rename(f"metric={metric}", metric)
        if metadata:
            write_commit_metadata(staging, metadata)
