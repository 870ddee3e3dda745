"""Path-based columnar tables: plain Parquet folders, or Delta tables if Delta Lake is installed.

``spark.read.parquet(path)`` returns exactly the current rows of a Parquet table. Spark's own append
and overwrite can leave partial writes behind, so each change is written to a staging folder first,
and only complete files are moved into place. Replaced files are moved aside, never deleted.

Each change adds a numbered entry, with the job's commit metadata, to the commit log in
``_changes``. Readers do not need the commit log. It lets a job resume after an interruption.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection
from contextlib import suppress
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import StructType

from loglake.schemas import empty_dataframe, require_same_columns
from loglake.sources.outputs import (
    IncrementId,
    CommitMetadata,
    Output,
    RunFolder,
    WriteMetrics,
)
from loglake.sources.storage import Storage, join, literal_path

TABLE_FORMATS = ("parquet", "delta")

# Partition column values as strings, with None for null.
Partitions = Collection[str | None]

COMMIT_LOG_DIR = "_changes"
_VISIBLE_FILE_GLOB = "[^_.]*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(Output, ABC):
    """A single-writer table. The first write determines its schema and partitioning."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path)
        self._receipts = RunFolder(spark, join(self.path, COMMIT_LOG_DIR))
        self.notes = self._receipts.notes
        self.partition_by = partition_by
        self.schema: StructType | None = None

    @property
    def exists(self) -> bool:
        """Whether the table has been written to."""
        return self.schema is not None

    @property
    def version(self) -> list:
        """The latest commit's number and id, for ``appended_since``. Can be stored as metadata."""
        return [self._receipts.runs, self.notes.get("change")]

    def read(self, schema_if_absent: StructType | str | None = None) -> DataFrame:
        """Read the table. A missing table raises, or reads as empty if a schema is given."""
        if self.exists:
            return self._read()
        if schema_if_absent is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return empty_dataframe(self.spark, schema_if_absent)

    def appended_since(self, version: list) -> DataFrame | None:
        """Return the rows appended since ``version``, or None if they may not cover all changes."""
        return None

    @abstractmethod
    def partitions(self) -> set[str]:
        """Return the non-null values of the partition column as strings."""

    @abstractmethod
    def append(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        increment: IncrementId | None = None,
        tally: WriteMetrics | None = None,
    ) -> None:
        """Append rows, optionally from a stream's ``increment``, creating the table if needed.

        With ``tally``, the rows must include its flag column, and its totals are added to the
        commit metadata.
        """

    @abstractmethod
    def replace(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""

    @abstractmethod
    def replace_partitions(
        self,
        values: Partitions,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving all others untouched."""

    @abstractmethod
    def consolidate(self, target_bytes: int) -> None:
        """Compact the small files left by frequent appends, without changing any rows."""

    @abstractmethod
    def _read(self) -> DataFrame:
        """Read the table, which must exist."""

    def _writer(
        self, rows: DataFrame, tally: WriteMetrics | None = None
    ) -> DataFrameWriter:
        if self.exists:
            flag_columns = [tally.flag] if tally else []
            require_same_columns(
                rows.drop(*flag_columns).schema, self.schema, self.path
            )
            rows = rows.select(*flag_columns, *self.schema.names)
        if self.partition_by is not None:
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            rows = rows.hint("rebalance", self.partition_by)
        writer = (tally.counting(rows) if tally else rows).write
        return (
            writer
            if self.partition_by is None
            else writer.partitionBy(self.partition_by)
        )

    def _file_receipt(
        self,
        staging: Storage,
        rows: DataFrame,
        metadata: CommitMetadata | None,
        **commit_info,
    ) -> None:
        schema = self.schema or rows.schema.toNullable()
        table_metadata = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        commit_info["change"] = uuid.uuid4().hex
        self._receipts.publish(
            staging, {**(metadata or {}), **table_metadata, **commit_info}
        )
        self.schema, self.notes = schema, self._receipts.notes


class ParquetTable(Table):
    """A plain Parquet folder created by any tool, unpartitioned or partitioned by one column.

    A change is committed once its commit log entry is published. If the job is interrupted while
    moving files, the next job to open the table completes the remaining moves.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path, partition_by)
        if self.notes:
            self._move_files()
            self.schema = StructType.fromJson(self.notes["schema"])
            self.partition_by = self.notes["partition_by"]
        elif self._storage.exists("_versions"):
            raise ValueError(
                f"{self.path} has an outdated layout that mixes old and current rows"
            )
        elif entries := self._storage.matches(_VISIBLE_FILE_GLOB):
            self.schema = spark.read.parquet(literal_path(self.path)).schema
            self.partition_by = (
                entries[0].partition("=")[0] if "=" in entries[0] else None
            )

    def appended_since(self, version: list) -> DataFrame | None:
        commit_number, commit_id = version
        commits = list(
            map(self._receipts.notes_of, range(commit_number, self._receipts.runs + 1))
        )
        if not commits or commits[0].get("change") != commit_id:
            return None
        if any(commit.get("removes") != [] for commit in commits[1:]):
            return None
        return self._scan(
            [join(self.path, name) for commit in commits[1:] for name in commit["adds"]]
        )

    def partitions(self) -> set[str]:
        return set(
            map(
                _parse_partition_value, self._storage.matches(f"{_VISIBLE_FILE_GLOB}=*")
            )
        ) - {None}

    def append(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        increment: IncrementId | None = None,
        tally: WriteMetrics | None = None,
    ) -> None:
        self._change(rows, [], metadata, tally=tally)

    def replace(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        self._change(rows, self._storage.matches(_VISIBLE_FILE_GLOB), metadata)

    def replace_partitions(
        self,
        values: Partitions,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        if self.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        folders = self._storage.matches(_VISIBLE_FILE_GLOB)
        self._change(
            rows,
            [f for f in folders if _parse_partition_value(f) in values],
            metadata,
            values,
        )

    def consolidate(self, target_bytes: int) -> None:
        """Compact partitions with multiple files that average under half of ``target_bytes``."""
        partition_value = (
            col(self.partition_by).cast("string") if self.partition_by else lit("all")
        )
        if not self._storage.matches(_VISIBLE_FILE_GLOB):
            return
        files_df = self.spark.read.load(literal_path(self.path), "binaryFile")
        needs_compaction = (count("*") > 1) & (avg("length") < target_bytes / 2)
        partitions_df = files_df.groupBy(partition_value.alias("value")).agg(
            needs_compaction.alias("is_crowded")
        )
        to_compact = {row.value for row in partitions_df.filter("is_crowded").collect()}
        if to_compact and self.partition_by:
            self.replace_partitions(
                to_compact,
                self._read().filter(isin_null_safe(partition_value, to_compact)),
            )
        elif to_compact:
            self.replace(self._read().hint("rebalance"))

    def superseded_folders(self) -> list[str]:
        replaced = self._storage.matches(join(COMMIT_LOG_DIR, "*", "_replaced"))
        return [
            join(self.path, name) for name in replaced
        ] + super().superseded_folders()

    def _read(self) -> DataFrame:
        return self._scan([self.path])

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths)).select(*self.schema.names)

    def _change(
        self,
        rows: DataFrame,
        removed_paths: list[str],
        metadata: CommitMetadata | None,
        allowed_partitions: Partitions | None = None,
        tally: WriteMetrics | None = None,
    ) -> None:
        if self._storage.exists("_spark_metadata"):
            raise ValueError(
                f"a stream owns {self.path}; readers would not see other changes"
            )
        staging = self._receipts.new_draft()
        self._writer(rows, tally).parquet(staging.uri)
        if tally:
            rows = rows.drop(tally.flag)
            metadata = tally.added_to(metadata)
        added_paths = staging.matches(
            join(_VISIBLE_FILE_GLOB, _VISIBLE_FILE_GLOB)
            if self.partition_by
            else _VISIBLE_FILE_GLOB
        )
        if allowed_partitions is not None and (
            unexpected := set(map(_parse_partition_value, added_paths))
            - set(allowed_partitions)
        ):
            raise ValueError(
                f"rows lie outside the partitions being replaced: {unexpected}"
            )
        self._file_receipt(
            staging, rows, metadata, removes=removed_paths, adds=added_paths
        )
        self._move_files()

    def _move_files(self) -> None:
        """Apply any pending file moves from the latest commit."""
        storage = self._storage
        commit_dir = join(COMMIT_LOG_DIR, self._receipts.latest_run)
        if storage.exists(commit_dir, "_done"):
            return
        moves = [
            (name, join(commit_dir, "_replaced", name))
            for name in self.notes["removes"]
        ]
        moves += [(join(commit_dir, name), name) for name in self.notes["adds"]]
        for source, target in moves:
            # The target exists if an earlier attempt or a concurrent reader already made this move.
            with suppress(FileExistsError):
                storage.rename(source, target)
        storage.make_folder(join(commit_dir, "_done"))


class DeltaTable(Table):
    """A Delta Lake table; the session must have Delta's connector and SQL extension.

    The commit log entry is written after Delta's own commit. If a load is interrupted between the
    two, Delta recognises the replayed increment by its transaction id.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path, partition_by)
        if detect_table_format(spark, path) == "delta":
            self.schema = self._read().schema
            self.partition_by = (
                partition_by if partition_by in self.schema.names else None
            )

    def partitions(self) -> set[str]:
        values_df = (
            self._read().select(col(self.partition_by).cast("string")).distinct()
        )
        return {value for (value,) in values_df.dropna().collect()}

    def append(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        increment: IncrementId | None = None,
        tally: WriteMetrics | None = None,
    ) -> None:
        if tally:
            # Delta skips the write for a replayed increment, so count the rows in a separate pass.
            tally.counting(rows).write.format("noop").mode("append").save()
            rows = rows.drop(tally.flag)
            metadata = tally.added_to(metadata)
        txn_options = (
            {"txnAppId": increment.origin, "txnVersion": increment.number}
            if increment
            else {}
        )
        self._save(rows, "append", metadata, **txn_options)

    def replace(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        self._save(rows, "overwrite", metadata)

    def replace_partitions(
        self,
        values: Partitions,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        values_sql = ", ".join(repr(value) for value in sorted(values))
        predicate = f"{self.partition_by} IN ({values_sql})" if values else "false"
        self._save(rows, "overwrite", metadata, replaceWhere=predicate)

    def consolidate(self, target_bytes: int) -> None:
        """Run ``OPTIMIZE``, which uses Delta's own file size settings, not ``target_bytes``."""
        self.spark.sql("OPTIMIZE delta.`" + self.path.replace("`", "``") + "`")

    def _read(self) -> DataFrame:
        return self.spark.read.load(self.path, "delta")

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        metadata: CommitMetadata | None,
        **options: str | int,
    ) -> None:
        """Write rows and log the commit. Overwritten files are tombstoned but stay on disk."""
        self._writer(rows).save(self.path, "delta", mode, **options)
        self._file_receipt(self._receipts.new_draft(), rows, metadata)


def open_table(
    spark: SparkSession,
    path: str,
    table_format: str = "parquet",
    partition_by: str | None = None,
) -> Table:
    """Open the table at ``path``. Format and partitioning apply only if it does not exist yet."""
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"a table's format is one of {TABLE_FORMATS}, not {table_format!r}"
        )
    table_class = (
        DeltaTable
        if (detect_table_format(spark, path) or table_format) == "delta"
        else ParquetTable
    )
    return table_class(spark, path, partition_by)


def detect_table_format(spark: SparkSession, path: str) -> str | None:
    """Return the format of the table at ``path``, or None if there is no table."""
    storage = Storage(spark, path)
    if storage.exists("_delta_log"):
        return "delta"
    has_commits = RunFolder(spark, join(path, COMMIT_LOG_DIR)).runs
    return "parquet" if has_commits or storage.matches(_VISIBLE_FILE_GLOB) else None


def isin_null_safe(column: Column, values: Partitions) -> Column:
    """Like ``isin``, but None matches null."""
    return column.isin(list(values)) | (column.isNull() & (None in values))


def _parse_partition_value(name: str) -> str | None:
    value = name.partition("/")[0].partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)
