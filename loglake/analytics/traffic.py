"""Traffic over time: daily counts, time series, spikes and outages.

Every report first aggregates the logs to one row per 10-minute slot or day, so the cost of later
sorts and window functions scales with the time range rather than the traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    zeroifnull,
)

from loglake.functions.time import (
    DAY,
    HOUR,
    MICROS,
    WINDOW,
    local_date,
    slot_index,
    slot_start,
)
from loglake.operators.joins import broadcast_if_few
from loglake.operators.ordering import rows_after_gaps, with_trailing_sum
from loglake.operators.records import (
    format_day,
    filter_valid_event_time,
    with_event_time,
)
from loglake.session import materialize_and_aggregate

SLOTS_PER_HOUR = HOUR // WINDOW
SLOTS_PER_DAY = DAY // WINDOW


def counts_by_local_day(logs: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count connections per calendar ``day`` in ``zone``; rows with no event time get a null day."""
    daily_counts = (
        with_event_time(logs)
        .groupBy(local_date("event_time", zone).alias("day"))
        .count()
    )
    return format_day(daily_counts)


def filled_series(logs: DataFrame) -> DataFrame:
    """Return zero-filled window counts with an hourly moving average and a daily running total.

    Days with no traffic are omitted.
    """
    slot_counts = with_trailing_sum(
        _zero_filled_slot_counts(logs),
        [],
        "slot",
        "count",
        reach=SLOTS_PER_HOUR,
        block_size=SLOTS_PER_DAY,
    )
    return slot_counts.select(
        slot_start(col("slot"), WINDOW).alias("window_start"),
        "count",
        (col("trailing_sum") / SLOTS_PER_HOUR).alias("hour_mean"),
        F.sum("count")
        .over(Window.partitionBy("block").orderBy("slot"))
        .alias("day_total"),
    )


def spikes(logs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Detect windows whose traffic is far above the baseline for their time of day.

    ``usual`` is the median across days and ``spread`` is the median absolute deviation (MAD), so
    the baseline is robust to the spikes themselves.
    """
    time_of_day_window = Window.partitionBy(pmod("slot", lit(SLOTS_PER_DAY)))
    deviation = col("count") - col("usual")
    return (
        _zero_filled_slot_counts(logs)
        .withColumn("usual", median("count").over(time_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(time_of_day_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter(col("score") > threshold)
        .select(slot_start(col("slot"), WINDOW).alias("window_start"), "*")
        .drop("slot")
    )


def spike_sources(logs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the most frequent value and its ``share`` per spike and ``field`` (ip or agent).

    A large share suggests a single source; many ``distinct_values`` suggest distributed traffic.
    Ties go to the lexicographically smallest value. Nulls count only towards the window total.
    """
    spike_windows, num_spikes = materialize_and_aggregate(
        spikes(logs, threshold).select("window_start", "count"), F.count("*")
    )
    window_start = slot_start(slot_index("event_time", WINDOW), WINDOW)
    top_count = -col("leader.negated_count")
    return (
        filter_valid_event_time(logs)
        .withColumn("window_start", window_start)
        .join(broadcast_if_few(spike_windows, num_spikes), "window_start")
        .unpivot(["window_start", "count"], ["ip", "agent"], "field", "value")
        .filter(col("value").isNotNull())
        .groupBy("window_start", "count", "field", "value")
        .agg((-F.count("*")).alias("negated_count"))
        .groupBy("window_start", "count", "field")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min(struct("negated_count", "value")).alias("leader"),
        )
        .withColumns(
            {"top_value": col("leader.value"), "share": top_count / col("count")}
        )
        .drop("leader")
    )


def silences(logs: DataFrame, longer_than: int = WINDOW) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds with no connections."""
    # Such a gap cannot fit inside a slot of that length, so only each slot's min and max matter.
    event_micros = unix_micros("event_time")
    active_slots = (
        filter_valid_event_time(logs)
        .groupBy(slot_index("event_time", longer_than).alias("slot"))
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
    )
    block = shiftright("slot", 12)
    return rows_after_gaps(
        active_slots, [], block, "first", "last", longer_than * MICROS
    ).select(
        timestamp_micros("previous").alias("last_before"),
        timestamp_micros("first").alias("first_after"),
        ((col("first") - col("previous")) / MICROS).alias("seconds"),
    )


def _zero_filled_slot_counts(logs: DataFrame) -> DataFrame:
    """Return the ``count`` for every ``slot`` of each day with traffic, using 0 for empty slots."""
    slot_counts = (
        filter_valid_event_time(logs)
        .groupBy(slot_index("event_time", WINDOW).alias("slot"))
        .count()
    )
    day_start_slot = col("slot") - pmod("slot", lit(SLOTS_PER_DAY))
    counts_by_day = slot_counts.groupBy(day_start_slot.alias("first")).agg(
        map_from_entries(collect_list(struct("slot", "count"))).alias(
            "at_most_144_counts"
        )
    )
    slot = explode(sequence("first", col("first") + (SLOTS_PER_DAY - 1)))
    count = zeroifnull(try_element_at("at_most_144_counts", col("slot")))
    return counts_by_day.withColumn("slot", slot).select("slot", count.alias("count"))
