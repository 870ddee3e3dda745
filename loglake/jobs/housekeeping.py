"""Find unused paths in a lake. No job deletes them; cleanup is left to the storage owner."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglake.layout import Lake
from loglake.sources.landing import COMPACT, LOAD, LandingZone
from loglake.sources.outputs import (
    RunFolder,
    list_stale_staging_folders,
    list_replaced_folders,
)
from loglake.sources.storage import Storage, join
from loglake.sources.tables import COMMIT_LOG_DIR, open_table

# No write is expected to take this long.
STAGING_TTL = timedelta(days=1)


def find_unused_paths(
    spark: SparkSession, lake: Lake, topic: str, staging_ttl: timedelta = STAGING_TTL
) -> DataFrame:
    """The ``kind`` and ``path`` of each retired landing file, superseded folder and failed draft.

    A reader that began before a change may still be using them, so give it time to finish.
    """
    root = Storage(spark, lake.root)
    zone = LandingZone(spark, lake.landing(topic).path)
    table_paths = [lake.table, lake.sketches, lake.membership]
    view_paths = [
        join(root.uri, name)
        for name in root.matches("{live/*,live/*/batch,live/*/stream}")
    ]
    run_folders = [
        lake.merged,
        lake.run_log,
        lake.running_metrics,
        lake.registry,
        *view_paths,
    ]
    metrics_paths = [lake.metrics, join(lake.metrics, "by")]
    datasets = [
        zone,
        *(open_table(spark, path) for path in table_paths),
        *(RunFolder(spark, path, thinned=True) for path in run_folders),
    ]
    superseded = [
        folder for dataset in datasets for folder in dataset.superseded_folders()
    ]
    superseded += [
        folder
        for path in metrics_paths
        for folder in list_replaced_folders(spark, path)
    ]
    output_paths = [
        *run_folders,
        *metrics_paths,
        *(join(path, COMMIT_LOG_DIR) for path in table_paths + view_paths),
        *(zone.taken_by(job).path for job in (COMPACT, LOAD)),
    ]
    stale_staging = [
        folder
        for path in output_paths
        for folder in list_stale_staging_folders(spark, path, staging_ttl)
    ]
    kinds = ["superseded folder"] * len(superseded) + ["failed draft"] * len(
        stale_staging
    )
    columns = [
        pa.array(column, pa.string()) for column in (kinds, superseded + stale_staging)
    ]
    retired = zone.retired_files().select(lit("retired file").alias("kind"), "path")
    return retired.union(spark.createDataFrame(pa.table(columns, ["kind", "path"])))
