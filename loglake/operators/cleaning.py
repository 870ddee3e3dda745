"""Removal of incomplete, duplicate and already stored log rows.

Connections have no id, so two real hits in the same second look like duplicates. Jobs therefore
deduplicate only when that is their stated purpose.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from loglake.operators.grouping import reduce_by_key, estimate_tasks_and_hot_keys
from loglake.schemas import LOG_FIELDS


def drop_incomplete(logs: DataFrame) -> DataFrame:
    """Drop rows with a null in any log field. Empty strings do not count as missing."""
    return logs.filter(reduce(and_, (col(name).isNotNull() for name in LOG_FIELDS)))


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Return the distinct log rows, using exact string comparison and null-safe equality."""
    return deduplicate_by_log_fields(logs.select(*LOG_FIELDS))


def deduplicate_by_log_fields(logs: DataFrame) -> DataFrame:
    """Deduplicate on the log fields, keeping an arbitrary row per key with all its columns."""
    num_tasks, (is_hot_key,) = estimate_tasks_and_hot_keys(logs, LOG_FIELDS)
    return reduce_by_key(
        logs,
        LOG_FIELDS,
        lambda df: df.dropDuplicates(LOG_FIELDS),
        num_tasks,
        is_hot_key,
    )


def clean(logs: DataFrame) -> DataFrame:
    """Drop incomplete log rows and deduplicate the rest."""
    return deduplicate_logs(drop_incomplete(logs))


def row_hash(columns: Sequence[str] = LOG_FIELDS) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(*columns, *(col(name).isNull() for name in columns))
