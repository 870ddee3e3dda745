"""Upserts into a table of running aggregates, such as totals per IP address."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loglake.schemas import empty_dataframe
from loglake.sources.outputs import IncrementId, RunFolder

# Compaction threshold that limits how many runs a read has to merge.
MAX_UNFOLDED_RUNS = 500


def merge_by_key(
    rows: DataFrame, keys: Sequence[str], merge: Mapping[str, str]
) -> DataFrame:
    """Merge partial results by key. ``merge`` maps each non-key column to its SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in merge.items())
    )


class AggregateTable:
    """A merge-on-read table with one row per key, stored as runs of partial aggregates.

    An upsert writes a delta run with only the changed keys. Once the deltas reach the size of the
    base run, or there are too many, the next upsert compacts everything into a new base run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._runs = RunFolder(spark, path, thinned=True)

    @property
    def upserts(self) -> int:
        """The number of increments applied so far."""
        return self._runs.runs

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        """Return the current row per key. A missing table raises unless a schema is given."""
        if self.upserts:
            return merge_by_key(
                self._parts(), self._runs.notes["keys"], self._runs.notes["merge"]
            )
        if fallback_schema is None:
            raise FileNotFoundError(f"there is no table at {self._runs.path}")
        return empty_dataframe(self._runs.spark, fallback_schema)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge: Mapping[str, str],
        increment: IncrementId,
    ) -> bool:
        """Merge ``changes`` into the stored rows using ``merge_by_key``.

        Key matching is null-safe. Returns False and leaves the table unchanged if the increment
        has already been applied.
        """
        runs = self._runs
        if increment.is_in(runs):
            return False
        base_bytes, delta_bytes = runs.notes.get("bytes", [0, 0])
        should_compact = (
            delta_bytes >= base_bytes
            or runs.runs - runs.folded_runs >= MAX_UNFOLDED_RUNS
        )
        if should_compact and self.upserts:
            changes = changes.unionByName(self._parts())
        merged = merge_by_key(changes, keys, merge)
        staging = runs.new_draft()
        merged.write.parquet(staging.uri)
        sizes = (
            [staging.size(), 0]
            if should_compact
            else [base_bytes, delta_bytes + staging.size()]
        )
        metadata = {
            "keys": keys,
            "merge": merge,
            "schema": merged.schema.toNullable().toDDL(),
        }
        runs.publish(
            staging, {**increment.note, **metadata, "bytes": sizes}, should_compact
        )
        return True

    def _parts(self) -> DataFrame:
        return self._runs.read(self._runs.notes["schema"])
