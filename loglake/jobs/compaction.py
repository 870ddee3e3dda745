"""Compact the landing zone's small files into fewer, larger files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when

from loglake.functions.json_lines import is_object
from loglake.sources.folders import CORRUPT_LINE, parse_json_lines
from loglake.sources.landing import COMPACT, LandedFiles, LandingZone
from loglake.sources.outputs import RunFolder

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_landing(
    spark: SparkSession,
    landing: str,
    merged_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    without_table: bool = False,
    missing_rows: int = 0,
) -> None:
    """Compact new landing files into the merged JSON folder, without a shuffle.

    Lines are copied as is, with all their fields; malformed lines become ``{}``. A run with no new
    files writes nothing. A compacted landing file is retired once it has also been loaded into the
    lake table, or immediately if ``without_table`` is set.
    """
    output = RunFolder(spark, merged_path)

    def write_batch(files: LandedFiles) -> None:
        line = col("json_line")
        staging = output.new_draft()
        malformed_col = files.tally.flag
        # Carriage returns can only occur between tokens, but many readers treat them as newlines.
        output_line = when(col(malformed_col), "{}").otherwise(replace(line, lit("\r")))
        lines = files.lines.withColumn(malformed_col, ~is_object(line)).select(
            malformed_col, output_line
        )
        file_count = math.ceil(files.size_bytes / target_bytes) or 1
        files.tally.counting(lines.coalesce(file_count)).write.text(staging.uri)
        for name in staging.matches("part-*.txt"):
            staging.rename(name, f"{name.removesuffix('.txt')}.json")
        output.publish(staging, files.tally.added_to(files.notes))

    LandingZone(spark, landing).take_new_files(
        COMPACT, output, write_batch, without_table, missing_rows
    )


def read_merged(
    spark: SparkSession, merged_path: str, keep_further: bool = False
) -> DataFrame:
    """Read all compacted rows, each with the ``run_no`` of the compaction that wrote it."""
    lines = RunFolder(spark, merged_path, "text").read("json_line string, run_no int")
    return parse_json_lines(lines, keep_further=keep_further, keep=["run_no"]).drop(
        CORRUPT_LINE
    )
