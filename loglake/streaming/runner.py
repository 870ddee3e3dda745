"""Helpers for starting streaming queries and awaiting their termination.

Every ``start_...`` function in this package takes ``every``, the micro-batch trigger interval in
seconds, and returns its running queries. Without ``every``, queries use the ``availableNow``
trigger: they process all available data and then stop.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglake.layout import StreamOutput
from loglake.session import get_state_partition_count
from loglake.sources.outputs import IncrementId, CommitMetadata, RunFolder
from loglake.sources.storage import Storage

logger = logging.getLogger(__name__)

# Default streaming configuration. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Per-IP state outgrows the heap; keep it on disk and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to reduce skew from high-traffic IPs.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns subprocesses for every file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = Lock()


def append_to_folder(
    df: DataFrame,
    output: StreamOutput,
    file_format: str,
    every: int | None = None,
    **options: str | int,
) -> StreamingQuery:
    """Append a stream to a folder with exactly-once semantics across restarts."""
    spark = df.sparkSession
    is_new_checkpoint = not Storage(spark, output.checkpoint).exists("offsets")
    if is_new_checkpoint and Storage(spark, output.path).matches(
        "_spark_metadata/[0-9]*"
    ):
        # Spark's file sink would skip every batch ID it has already committed.
        raise ValueError(
            f"{output.path} does not fit its source; was a checkpoint reset?"
        )
    writer = df.writeStream.format(file_format).options(path=output.path, **options)
    return _start_query(
        spark, writer.option("timeZone", "UTC"), output.checkpoint, every
    )


def start_foreach_batch(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, IncrementId], object],
    every: int | None = None,
    output_mode: str = "append",
    source: str = "stream",
) -> StreamingQuery:
    """Call ``handler`` per micro-batch. After a crash, the last batch replays with the same ID."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = Storage(batch_df.sparkSession, checkpoint).read_text("metadata")
        handler(batch_df, IncrementId(source, batch_id, json.loads(metadata)["id"]))

    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return _start_query(df.sparkSession, writer, checkpoint, every)


def process_available_batches(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, IncrementId], object],
    source: str,
) -> None:
    """Process all available data synchronously, re-raising handler exceptions unwrapped."""
    errors: list[Exception] = []

    def handle_and_capture_error(
        batch_df: DataFrame, increment_id: IncrementId
    ) -> None:
        try:
            handler(batch_df, increment_id)
        except Exception as error:
            errors.append(error)
            raise

    try:
        await_all(
            [
                start_foreach_batch(
                    df, checkpoint, handle_and_capture_error, source=source
                )
            ]
        )
    except StreamingQueryException as query_error:
        raise (errors[0] if errors else query_error) from None


def append_each_batch(
    df: DataFrame,
    output: StreamOutput,
    append_fn: Callable[
        [RunFolder, DataFrame, CommitMetadata], None
    ] = RunFolder.append,
    every: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to a ``RunFolder`` exactly once, using ``append_fn``.

    The callback receives the folder, the batch, and the metadata it must commit with its output.
    """

    def handle_batch(batch_df: DataFrame, increment_id: IncrementId) -> None:
        folder = RunFolder(batch_df.sparkSession, output.path)
        if increment_id.is_in(folder):
            # Spark commits streaming state only when the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            append_fn(folder, batch_df, increment_id.note)

    return start_foreach_batch(df, output.checkpoint, handle_batch, every, output_mode)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
    if logger.isEnabledFor(logging.INFO):
        for query in queries:
            if dropped_count := count_dropped_late_rows(query):
                logger.info(
                    "stream %s dropped at least %d late rows", query.id, dropped_count
                )


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count rows dropped by the watermark in recent micro-batches, after partial aggregation."""
    return sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: int | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    with _apply_stream_defaults(spark, checkpoint):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _apply_stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply the defaults while a query starts and copies the session configuration."""
    defaults = {
        **STREAM_DEFAULTS,
        **(LOCAL_DISK_DEFAULTS if Storage(spark, checkpoint).is_local else {}),
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark)),
    }
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
