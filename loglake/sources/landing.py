"""The landing zone: the JSON Lines folder written by the ingest stream and consumed by batch jobs.

Spark's file sink keeps a commit log in the folder, and Spark's readers honour it, so files from
failed attempts are never visible. In a folder without a commit log, every file counts as committed.

The compaction and load jobs each read the folder as a checkpointed file stream, so a run opens only
new files and records just those under ``_taken``. A file consumed by both jobs is *retired*. This
module does not delete it: ``retired_files`` lists it for external cleanup.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loglake.functions.json_lines import is_blank
from loglake.schemas import LOG_FIELDS, LOG_SCHEMA, empty_dataframe
from loglake.session import cached
from loglake.sources.folders import parse_json_lines, read_lines
from loglake.sources.outputs import (
    IncrementId,
    CommitMetadata,
    Output,
    RunFolder,
    WriteMetrics,
)
from loglake.sources.storage import Storage, join, literal_path
from loglake.streaming.runner import process_available_batches

COMPACT, LOAD = "compact", "load"

_CONSUMED_FILES_SCHEMA = "file_name string, sole_consumer boolean"
_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_SOURCE_OPTIONS = {
    # Identify files by name, so that moving the lake does not cause them to be reprocessed.
    "fileNameOnly": "true",
    # Disable partition discovery, which fails on files from a previous location.
    "recursiveFileLookup": "true",
    # By default Spark skips files that are a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class LandedFiles:
    """The non-blank ``lines`` of a batch of landing files, and the ``notes`` to commit with them.

    The job also flags malformed lines for ``tally`` and adds its totals to the commit metadata.
    """

    lines: DataFrame
    size_bytes: int
    delivery: IncrementId
    notes: CommitMetadata
    tally: WriteMetrics


class LandingZone:
    """Reads a landing folder's committed files and tracks which jobs have consumed them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._storage = Storage(spark, path)
        self.path = self._storage.uri
        self._name = posixpath.basename(self.path)

    def read(self) -> DataFrame:
        """Read all committed files that are not retired. Malformed lines become all-null rows."""
        paths = [self.path] if self._storage.exists() else []
        if self.taken_by(COMPACT).runs:
            # Only paths are collected, and no more than Spark already holds to plan the scan.
            remaining_df = self._files().join(
                self._released(), "file_name", "left_anti"
            )
            paths = remaining_df.select("path").toArrow()["path"].to_pylist()
        if not paths:
            return empty_dataframe(self._spark, LOG_SCHEMA)
        return parse_json_lines(read_lines(self._spark, *paths)).select(*LOG_FIELDS)

    def take_new_files(
        self,
        job: str,
        store: Output,
        write_batch: Callable[[LandedFiles], None],
        sole_consumer: bool = False,
        missing_rows: int = 0,
    ) -> None:
        """Write new committed files to ``store`` exactly once, using ``write_batch``.

        A new store receives all files, including retired ones. Spark skips deleted files, so this
        raises if the store ends up more than ``missing_rows`` rows short of what another store has
        consumed. The stream's checkpoint is kept inside the store.
        """
        if not self._storage.exists():
            return
        location = self._checked_location(store)
        expected_rows = max(self._progress())

        def process_batch(batch_df: DataFrame, increment: IncrementId) -> None:
            consumer_log = self.taken_by(job)
            with cached(batch_df) as files_df:
                if not increment.is_in(store):
                    lines_df, size_bytes = _read_lines_and_size(files_df)
                    metrics = WriteMetrics(
                        self._totals_note, "_malformed", self.rows_taken(store)
                    )
                    write_batch(
                        LandedFiles(
                            lines_df,
                            size_bytes,
                            increment,
                            {**increment.note, **location},
                            metrics,
                        )
                    )
                # After a restart this may record the same files again, which is harmless.
                consumed_df = files_df.select(
                    "file_name", lit(sole_consumer).alias("sole_consumer")
                )
                consumed_rows = max(
                    self.rows_taken(store)[0] + missing_rows,
                    consumer_log.notes.get("rows", 0),
                )
                consumer_log.append(consumed_df.coalesce(1), {"rows": consumed_rows})

        reader = self._spark.readStream.options(**_SOURCE_OPTIONS)
        stream_df = _select_file_metadata(
            reader.load(literal_path(self.path), "binaryFile", _BINARY_FILES_SCHEMA)
        )
        process_available_batches(
            stream_df,
            join(store.path, "_checkpoints", self._name),
            process_batch,
            f"landing {self._name}",
        )
        if (missing := expected_rows - self.rows_taken(store)[0]) > missing_rows:
            raise FileNotFoundError(
                f"{store.path} lacks {missing} rows whose landing files were cleared away;"
                " add them from the other store if you need them, and accept them as missing"
            )

    def taken_by(self, job: str) -> RunFolder:
        """Return a job's consumer log, which lists each ``file_name`` consumed in each run."""
        return RunFolder(self._spark, join(self.path, "_taken", job), thinned=True)

    def rows_taken(self, store: Output) -> list[int]:
        """Return the total and malformed counts of rows a store has consumed from this folder."""
        return store.notes.get(self._totals_note, [0, 0])

    def waiting_rows(self) -> int:
        """Return the number of rows consumed by one of the two jobs but not yet by the other."""
        compacted_rows, loaded_rows = self._progress()
        return abs(compacted_rows - loaded_rows)

    def retired_files(self) -> DataFrame:
        """Return the ``path`` of each existing file that is no longer needed by any job."""
        return (
            self._files()
            .join(self._released(), "file_name", "left_semi")
            .select("path")
        )

    def superseded_folders(self) -> list[str]:
        """List the oldest runs of each consumer log whose landing files have all been deleted."""
        folders = []
        for consumer_log in map(self.taken_by, (COMPACT, LOAD)):
            existing_df = consumer_log.read("file_name string, run_no int").join(
                self._files(), "file_name"
            )
            (oldest_run,) = existing_df.agg(F.min("run_no")).first()
            folders += consumer_log.first_runs((oldest_run or consumer_log.runs) - 1)
        return folders

    @property
    def _totals_note(self) -> str:
        return f"rows from {self._name}"

    def _files(self) -> DataFrame:
        """List the ``path`` and ``file_name`` of existing committed files without opening them."""
        if not self._storage.exists():
            return empty_dataframe(self._spark, "path string, file_name string")
        reader = self._spark.read.format("binaryFile").option(
            "ignoreMissingFiles", "true"
        )
        return reader.load(literal_path(self.path)).select(
            "path", "_metadata.file_name"
        )

    def _released(self) -> DataFrame:
        """Return the ``file_name`` of each file that all of its consumers have processed."""
        compacted_df, loaded_df = (
            self.taken_by(job).read(_CONSUMED_FILES_SCHEMA) for job in (COMPACT, LOAD)
        )
        no_pending_load_df = loaded_df.union(compacted_df.filter("sole_consumer"))
        return compacted_df.select("file_name").intersect(
            no_pending_load_df.select("file_name")
        )

    def _progress(self) -> list[int]:
        return [self.taken_by(job).notes.get("rows", 0) for job in (COMPACT, LOAD)]

    def _checked_location(self, store: Output) -> CommitMetadata:
        """Validate this folder's location and layout, and return the location as commit metadata.

        Recording it prevents file names from being confused with those of another folder.
        """
        if self._storage.exists("_spark_metadata"):
            if literal_path(self.path) != self.path:
                raise ValueError(
                    f"Spark ignores the commit log in a path like {self.path}"
                )
        elif self._storage.matches("[^_.]*/[^_.]*"):
            raise ValueError(
                f"{self.path} must hold its files directly, not in subfolders"
            )
        key = f"location of {self._name}"
        current_paths = [self.path, posixpath.relpath(self.path, store.path)]
        if not set(current_paths) & set(
            recorded_paths := store.notes.get(key, current_paths)
        ):
            raise ValueError(
                f"{store.path} follows {recorded_paths[0]}, another folder of the same name"
            )
        return {key: current_paths}


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    """Select each file's path, name and size. Omitting the content avoids opening the files."""
    return files_df.select("path", "_metadata.file_name", "_metadata.file_size")


def _read_lines_and_size(files_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-blank lines of a micro-batch's files and the total file size in bytes."""
    # One row per file is collected, no more than the stream already holds to track them.
    spark = files_df.sparkSession
    listing = files_df.toArrow().to_pydict()
    # Avoid launching one listing task per path. This only affects the stream's cloned session.
    spark.conf.set(_LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)
    paths = listing["path"]
    lines_df = (
        read_lines(spark, *paths)
        if paths
        else empty_dataframe(spark, "json_line string")
    )
    return lines_df.filter(~is_blank(lines_df.json_line)), sum(listing["file_size"])
