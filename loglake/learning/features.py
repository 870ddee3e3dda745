"""Behavioural features and training data preparation shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    pmod,
    var_pop,
    when,
    zeroifnull,
)

from loglake.functions.time import DAY, HOUR, WINDOW, slot_index

# The UTC hours before this one count as night.
NIGHT_END_HOUR = 6

EXAMPLES_PER_TASK = 100_000


def behaviour_features(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate timestamped ``events`` into behavioural features for each key.

    The columns are ``connections``, ``distinct_agents``, ``active_days``, ``peak_count`` (the
    maximum in any 10-minute window) and ``night_count``. A single scan counts events per window,
    per day and per agent; a second, much smaller aggregation then rolls those counts up by key.
    """
    bucketed = events.withColumns(
        {
            "slot": slot_index("event_time", WINDOW),
            "day_no": slot_index("event_time", DAY),
        }
    )
    dimensions = ("slot", "day_no", "agent")
    counts = bucketed.groupingSets(
        [[*keys, name] for name in dimensions], *keys, *dimensions
    ).count()
    window_count = when(col("slot").isNotNull(), col("count"))
    night_count = when(is_night(col("slot"), WINDOW), col("count")).otherwise(0)
    return counts.groupBy(*keys).agg(
        F.sum(window_count).alias("connections"),
        count("agent").alias("distinct_agents"),
        count("day_no").alias("active_days"),
        F.max(window_count).alias("peak_count"),
        F.sum(night_count).alias("night_count"),
    )


def log_moments(columns: Sequence[str]) -> Column:
    """Aggregate the mean and variance of ``ln(1 + x)`` for each column, or 0 for empty input."""
    log_values = map(log1p, columns)
    return array(
        *(array(zeroifnull(avg(x)), zeroifnull(var_pop(x))) for x in log_values)
    )


def repartition_deterministically(
    df: DataFrame, num_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``num_rows`` training examples using only their unique key.

    MLlib's random sampling depends on partitioning and row order. Without this, a model would vary
    with cluster size and with any data that changes the row layout, even held-out data.
    """
    return df.repartition(
        num_rows // EXAMPLES_PER_TASK + 1, *keys
    ).sortWithinPartitions(*keys)


def is_night(slot: Column, slot_seconds: int) -> Column:
    """Return whether a slot of the given length starts during the night."""
    return pmod(slot * slot_seconds, lit(DAY)) < NIGHT_END_HOUR * HOUR
