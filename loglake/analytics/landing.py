"""Reports on a landing directory, based on its file listing, commit log and JSON lines.

``files`` has ``file_name``, ``size_bytes`` and ``modified_at``. ``commits`` has ``file_name`` and
``size_bytes``, and may contain duplicates. ``lines`` has ``file_name`` and ``json_line``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    inline_outer,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from loglake.functions.json_lines import field_types
from loglake.functions.time import HOUR, slot_index, utc_day
from loglake.operators.ordering import with_sum_before

# Each hour's files are split into this many shards to compute cumulative sizes in parallel.
_SHARDS = 256


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines and files for each top-level field and JSON type.

    Lines that are not a complete JSON object are ignored. Duplicate keys use the first value.
    """
    return (
        lines.withColumn("fields", field_types(col("json_line")))
        .select("file_name", inline_outer("fields"))
        .filter(col("field").isNotNull())
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def audit_files(files: DataFrame, commits: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``status`` of each file: uncommitted, missing, resized, empty or ok."""
    listed_bytes = col("listed_bytes")
    committed_bytes = col("committed_bytes")
    status = (
        when(committed_bytes.isNull(), "uncommitted")
        .when(listed_bytes.isNull(), "missing")
        .when(listed_bytes != committed_bytes, "resized")
        .when(listed_bytes == 0, "empty")
        .otherwise("ok")
    )
    commit_sizes = commits.groupBy("file_name").agg(
        F.max("size_bytes").alias("committed_bytes")
    )
    return (
        files.select("file_name", col("size_bytes").alias("listed_bytes"))
        .join(commit_sizes, "file_name", "full")
        .join(lines.groupBy("file_name").count(), "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            listed_bytes,
            committed_bytes,
            zeroifnull("count").alias("line_count"),
        )
    )


def plan_compaction(
    files: DataFrame, commits: DataFrame, target_bytes: int
) -> DataFrame:
    """Assign each day's committed files to compaction groups of about ``target_bytes``.

    A day's files are ordered by hour. A file's group is the cumulative size of the preceding files
    divided by the target, rounded down, so no group exceeds the target by more than one file.
    """
    committed_files = files.join(commits, "file_name", "left_semi")
    dated_files = committed_files.withColumn("day", utc_day("modified_at"))
    shard = pmod(xxhash64("file_name"), lit(_SHARDS))
    block = slot_index("modified_at", HOUR) * _SHARDS + shard
    group_no = call_function("div", col("sum_before"), lit(target_bytes))
    return with_sum_before(
        dated_files, ["day"], block, ["file_name"], "size_bytes"
    ).select("file_name", "day", "size_bytes", group_no.alias("group_no"))
