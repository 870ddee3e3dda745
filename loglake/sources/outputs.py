"""Output folders that any tool can read and that never expose partial writes.

Spark writes to a staging folder, which readers skip, and a single rename then publishes it. Like
streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from loglake.schemas import empty_dataframe
from loglake.sources.storage import Storage, join, literal_path

CommitMetadata = Mapping[str, Any]

_STAGING_PREFIX = "_draft-"
_REPLACED_FOLDER = "_replaced"
_ATTACHMENTS_FOLDER = "_attachments"
# No extension, so that globs for data files do not match it.
_METADATA_FILE = "_NOTES"


class ConcurrentModificationError(RuntimeError):
    """Another job modified an output after it was opened. Nothing was committed; retry the job."""


class Output:
    """A destination that stores rows along with the progress of the jobs that write them.

    ``notes`` holds small JSON commit metadata, such as the last increment applied. It is committed
    atomically with the rows, which lets a job resume without losing or repeating work.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._storage = Storage(spark, path)
        self.path = self._storage.uri
        self.notes: CommitMetadata = {}

    def attach(self, key: str, df: DataFrame) -> CommitMetadata:
        """Store data that is too large for commit metadata and return an entry pointing to it.

        The attachment takes effect once that entry is committed.
        """
        folder = join(_ATTACHMENTS_FOLDER, _timestamped_name())
        df.write.parquet(join(self.path, folder))
        return {key: folder}

    def attachment(self, key: str, schema: str) -> DataFrame:
        """Read the rows attached under ``key``, or return an empty DataFrame if there are none."""
        if key not in self.notes:
            return empty_dataframe(self.spark, schema)
        folder = join(self.path, self.notes[key])
        return self.spark.read.schema(schema).parquet(literal_path(folder))

    def superseded_folders(self) -> list[str]:
        """List the folders made obsolete by later writes, excluding writes still in progress."""
        attachments = self._storage.matches(join(_ATTACHMENTS_FOLDER, "*"))
        current = [folder for folder in attachments if folder in self.notes.values()]
        older = [folder for folder in attachments if folder < max(current, default="")]
        return [join(self.path, folder) for folder in older if folder not in current]


@dataclass(frozen=True)
class IncrementId:
    """Identifies a batch of input, so that writes to an output can be idempotent.

    Numbers are scoped to one ``origin``, such as the query id in a stream's checkpoint.
    """

    source: str
    number: int = 0
    origin: str = ""

    @property
    def note(self) -> CommitMetadata:
        """The metadata to commit with the increment's rows."""
        return {self._subject: [self.origin, self.number]}

    def is_in(self, output: Output) -> bool:
        """Return whether this increment has already been committed to ``output``.

        Only a source's latest increment can be replayed. A different origin or an earlier number
        raises: the source was reset, and continuing would silently lose or duplicate rows.
        """
        origin, latest = output.notes.get(self._subject, [self.origin, -1])
        if origin != self.origin or latest > self.number:
            raise ValueError(
                f"{output.path} does not fit its source; was a checkpoint reset?"
            )
        return latest == self.number

    @property
    def _subject(self) -> str:
        return f"applied {self.source}"


class WriteMetrics:
    """Observes the total and flagged row counts of a single write.

    ``flag`` names a boolean column that is not stored. Counts are added to ``previous_totals``.
    """

    def __init__(self, key: str, flag: str, previous_totals: list[int]):
        self.flag = flag
        self._subject = key
        self._before = previous_totals
        self._counts = Observation()

    def counting(self, df: DataFrame) -> DataFrame:
        """Observe ``df`` and drop the flag column. Write the result without another shuffle.

        Spark counts a retried task exactly once only in the final stage of a job.
        """
        counts = F.count("*").alias("rows"), count_if(self.flag).alias("flagged")
        return df.observe(self._counts, *counts).drop(self.flag)

    def added_to(self, metadata: CommitMetadata | None) -> CommitMetadata:
        """Return ``metadata`` with the updated totals. Blocks until the observed write finishes."""
        (row_count, flagged_count), observed = self._before, self._counts.get
        return {
            **(metadata or {}),
            self._subject: [
                row_count + observed["rows"],
                flagged_count + observed["flagged"],
            ],
        }


class RunFolder(Output):
    """A folder with one partition per job run: ``run_no=1``, ``run_no=2``, ...

    The oldest runs may be deleted, but the latest must stay: it holds the commit metadata. Set
    ``thinned`` if runs are routinely pruned, so that the folder can be opened while they are being
    deleted, in any order.
    """

    _RUN = "run_no={}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        thinned: bool = False,
    ):
        super().__init__(spark, path)
        self.file_format = file_format
        self.runs = self._storage.last_numbered(self._RUN, with_gaps=thinned)
        self.notes = self.notes_of(self.runs)

    @property
    def latest_run(self) -> str:
        """The name of the latest run's subfolder."""
        return self._RUN.format(self.runs)

    @property
    def folded_runs(self) -> int:
        """The number of initial runs superseded by a later run."""
        return self.notes.get("folded runs", 0)

    def notes_of(self, run: int) -> CommitMetadata:
        """Return the commit metadata as of a run, or an empty mapping if there is no such run."""
        return read_commit_metadata(self._storage, self._RUN.format(run))

    def append(
        self, df: DataFrame | None, metadata: CommitMetadata | None = None
    ) -> None:
        """Commit ``df`` and ``metadata`` as the next run. If ``df`` is None, write no data."""
        staging = self.new_draft()
        if df is not None:
            df.write.save(staging.uri, self.file_format, timeZone="UTC")
        self.publish(staging, metadata)

    def new_draft(self) -> Storage:
        """Return a new staging folder for a run, without creating it."""
        return self._storage.folder(_staging_name())

    def publish(
        self,
        staging: Storage,
        metadata: CommitMetadata | None = None,
        supersede: bool = False,
    ) -> None:
        """Commit ``staging`` as the next run. With ``supersede``, reads skip all earlier runs."""
        merged_metadata = {
            **self.notes,
            **(metadata or {}),
            **({"folded runs": self.runs} if supersede else {}),
        }
        write_commit_metadata(staging, merged_metadata)
        try:
            self._storage.rename(
                staging.uri.rpartition("/")[2], self._RUN.format(self.runs + 1)
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"another job has written to {self.path}"
            ) from error
        self.runs, self.notes = self.runs + 1, merged_metadata

    def read(self, schema: str) -> DataFrame:
        """Read all runs that have not been superseded. ``schema`` may include ``run_no``."""
        if not self.runs:
            return empty_dataframe(self.spark, schema)
        current_runs = (
            self._RUN.format(run + 1) for run in range(self.folded_runs, self.runs)
        )
        paths = (
            [join(self.path, name) for name in current_runs]
            if self.folded_runs
            else [self.path]
        )
        reader = self.spark.read.option("basePath", self.path)
        df = reader.load(list(map(literal_path, paths)), self.file_format, schema)
        return df.select(*StructType.fromDDL(schema).names)

    def superseded_folders(self) -> list[str]:
        return self.first_runs(self.folded_runs) + super().superseded_folders()

    def first_runs(self, count: int) -> list[str]:
        """List the folders that still exist for the first ``count`` runs."""
        names = self._storage.matches(self._RUN.format("*"))
        return [
            join(self.path, name)
            for name in names
            if int(name.partition("=")[2]) <= count
        ]


def write_commit_metadata(folder: Storage, metadata: CommitMetadata) -> None:
    """Write metadata to a staging folder, so that it takes effect when the folder is published."""
    folder.write_text(_METADATA_FILE, json.dumps(metadata))


def read_commit_metadata(parent: Storage, folder: str) -> CommitMetadata:
    """Read a published folder's metadata. The result is empty if the folder or file is missing."""
    name = join(folder, _METADATA_FILE)
    return json.loads(parent.read_text(name)) if parent.exists(name) else {}


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[Storage]:
    """Yield a staging folder that replaces the folder at ``path`` if the block succeeds.

    The previous contents move to a timestamped folder under the sibling ``_replaced`` folder.
    ``path`` is briefly missing between the two renames, but never holds a mix of old and new data.
    """
    parent_uri, _, name = Storage(spark, path).uri.rpartition("/")
    parent = Storage(spark, f"{parent_uri}/")
    staging_name = _staging_name()
    yield parent.folder(staging_name)
    if parent.exists(name):
        parent.rename(name, join(_REPLACED_FOLDER, name, _timestamped_name()))
    parent.rename(staging_name, name)


def overwrite_folder(df: DataFrame, path: str, file_format: str = "json") -> None:
    """Replace the entire contents of a folder with ``df``."""
    with replacing(df.sparkSession, path) as staging:
        df.write.save(staging.uri, file_format, timeZone="UTC")


def list_replaced_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the previous versions of overwritten folders in ``parent``."""
    replaced = Storage(spark, join(parent, _REPLACED_FOLDER))
    return [join(replaced.uri, name) for name in replaced.matches("*/*")]


def list_stale_staging_folders(
    spark: SparkSession, folder: str, max_age: timedelta
) -> list[str]:
    """List the staging folders in ``folder`` that are older than ``max_age``."""
    storage = Storage(spark, folder)
    cutoff = _STAGING_PREFIX + _timestamped_name(-max_age)
    return [
        join(storage.uri, name)
        for name in storage.matches(f"{_STAGING_PREFIX}*")
        if name < cutoff
    ]


def _staging_name() -> str:
    return _STAGING_PREFIX + _timestamped_name()


def _timestamped_name(offset: timedelta = timedelta(0)) -> str:
    return f"{datetime.now(UTC) + offset:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
