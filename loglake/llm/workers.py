"""Utilities for running this package's numpy and Arrow code inside Spark tasks."""

import ctypes
import io
import platform
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import loglake
from loglake.llm.arrays import SLICE_BYTES
from loglake.session import create_scratch_folder
from loglake.sources.storage import Storage, join

# Takes the record batches of one partition; yields lists of columns in schema order.
BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterable[list]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and distribute this package to the executors.

    Unless the session sets its own limit, Arrow batches are capped just below ``SLICE_BYTES``.
    Spark's default of 64 MB is buffered several times over on either side of every task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)
    _ship_library(spark)


def release_memory() -> None:
    """Return freed memory to the OS. Reused worker processes would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # numpy allocates through the C library, and only glibc provides malloc_trim.
    if platform.system() == "Linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(df: DataFrame, task: BatchTask, schema: str) -> DataFrame:
    """Run ``task`` with ``mapInArrow``, casting the columns it yields to ``schema``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext, so executors do not need it installed."""
    package_dir = Path(loglake.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Storage(spark, create_scratch_folder(spark, "code"))
    folder.write_bytes("loglake-source.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(join(folder.uri, "loglake-source.zip"))
    _contexts_with_library.add(spark.sparkContext)
