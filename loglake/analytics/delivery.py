"""Completeness and latency reports for records delivered by the topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    unix_micros,
    when,
)

from loglake.functions.time import (
    DAY,
    HOUR,
    LATENESS,
    MICROS,
    MINUTE,
    WINDOW,
    slot_end_micros,
    slot_index,
    slot_start,
)
from loglake.operators.joins import skew_aware_join
from loglake.operators.ordering import rows_after_gaps, with_max_before
from loglake.operators.ranking import exact_percentiles
from loglake.operators.records import (
    parse_records,
    filter_valid_ip_events,
    filter_valid_event_time,
)
from loglake.session import materialize

# Candidate watermark delays, in minutes.
WATERMARK_DELAYS = (0, 1, 10, 60, 360, 1440)

# Inclusive upper bounds of the resend delay buckets, in seconds.
RESEND_DELAYS = (1, 10, MINUTE, 10 * MINUTE, HOUR, DAY)

# A topic partition is searched for gaps in independent blocks of 2**18 offsets.
OFFSET_BLOCK_BITS = 18


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges within each topic partition, and when records resumed."""
    offsets = records.select("partition_id", "msg_offset", "broker_time")
    block = shiftright("msg_offset", OFFSET_BLOCK_BITS)
    after_gaps = rows_after_gaps(
        offsets, ["partition_id"], block, "msg_offset", "msg_offset", 1
    )
    return after_gaps.select(
        "partition_id",
        (col("previous") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - col("previous") - 1).alias("missing_count"),
        col("broker_time").alias("resumed_at"),
    )


def delay_profile(records: DataFrame) -> DataFrame:
    """Compute exact event-to-broker latency percentiles, in milliseconds, per arrival hour."""
    delay_micros = unix_micros("broker_time") - unix_micros("event_time")
    delay_ms = call_function(
        "div", delay_micros - pmod(delay_micros, lit(1000)), lit(1000)
    )
    histogram = materialize(
        _parse_arrivals(records)
        .groupBy(slot_index("broker_time", HOUR).alias("hour"), delay_ms.alias("delay"))
        .count()
    )
    totals = histogram.groupBy("hour").agg(
        F.sum("count").alias("records"),
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias("early"),
        F.max("delay").alias("max_ms"),
    )
    percentiles = (50, 95, 99)
    return totals.join(
        exact_percentiles(histogram, "hour", "delay", percentiles), "hour"
    ).select(
        slot_start(col("hour"), HOUR).alias("hour_start"),
        "records",
        "early",
        *(col(f"p{pct}").alias(f"p{pct}_ms") for pct in percentiles),
        "max_ms",
    )


def lateness_tradeoff(
    records: DataFrame, allowances: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count the records the windowed metrics would drop for each watermark delay, in minutes.

    Records that reach the broker in the same clock minute form one delivery batch. A record is
    dropped if its window ends at or before the watermark: the maximum event time of earlier
    batches minus the delay.
    """
    window_counts = materialize(
        _parse_arrivals(records)
        .groupBy(
            slot_index("broker_time", MINUTE).alias("delivery"),
            slot_end_micros("event_time", WINDOW).alias("window_end"),
        )
        .agg(
            count("*").alias("records"),
            F.max(unix_micros("event_time")).alias("newest"),
        )
    )
    watermark_delay = col("delay_minutes").cast("bigint") * (MINUTE * MICROS)
    is_dropped = is_window_closed(col("window_end"), col("max_before"), watermark_delay)
    dropped_count = when(is_dropped, col("records")).otherwise(0)
    # A zero-count row ensures every delay appears in the output even if the topic is empty.
    placeholder_row = records.sparkSession.range(1).select(col("id").alias("records"))
    return (
        skew_aware_join(
            window_counts, max_event_time_before_delivery(window_counts), "delivery"
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("delay_minutes", explode(lit(list(allowances))))
        .groupBy("delay_minutes")
        .agg(
            F.sum(col("records") - dropped_count).alias("kept"),
            F.sum(dropped_count).alias("dropped"),
            count_distinct(when(is_dropped, col("window_end"))).alias(
                "windows_affected"
            ),
        )
    )


def fast_clocks(records: DataFrame, lateness: int = LATENESS) -> DataFrame:
    """Report clock skew for IPs that sent event times later than the broker arrival time.

    The watermark is global, so a single record more than ``lateness`` ahead closes windows that
    are still receiving data from other IPs; ``closing_records`` counts such records.
    """
    clock_skew = unix_micros("event_time") - unix_micros("broker_time")
    return (
        filter_valid_ip_events(parse_records(records, keep=["broker_time"]))
        .groupBy("ip")
        .agg(
            count("*").alias("records"),
            count_if(clock_skew > 0).alias("early_records"),
            count_if(clock_skew > lateness * MICROS).alias("closing_records"),
            (F.max(clock_skew) / MICROS).alias("max_seconds_ahead"),
            F.max(when(clock_skew > 0, col("broker_time"))).alias("last_early_arrival"),
        )
        .filter(col("early_records") > 0)
    )


def resend_delays(
    records: DataFrame, bounds: Sequence[int] = RESEND_DELAYS
) -> DataFrame:
    """Bucket duplicate payloads by time since first arrival, to help size deduplication state.

    Returns one row per non-empty bucket. ``within_seconds`` is null beyond the largest bound.
    """
    non_null_records = records.filter(col("value").isNotNull())
    arrivals = non_null_records.groupBy(
        "value", unix_micros("broker_time").alias("arrival")
    ).count()
    duplicates = (
        arrivals.groupBy("value")
        .agg(F.min("arrival").alias("first"), F.sum("count").alias("copies"))
        .filter(col("copies") > 1)
    )
    delay = col("arrival") - col("first")
    bucket = coalesce(
        *(when(delay <= bound * MICROS, bound) for bound in sorted(bounds))
    )
    return (
        skew_aware_join(arrivals, duplicates, "value")
        .filter((delay > 0) | (col("count") > 1))
        .withColumn("resends", col("count") - (delay == 0).cast("int"))
        .groupBy(bucket.alias("within_seconds"))
        .agg(
            F.sum("resends").alias("resends"), count_distinct("value").alias("payloads")
        )
    )


def max_event_time_before_delivery(window_counts: DataFrame) -> DataFrame:
    """Return ``max_before`` per ``delivery``: the maximum ``newest`` of all earlier deliveries."""
    deliveries = window_counts.groupBy("delivery").agg(F.max("newest").alias("newest"))
    block = shiftright("delivery", 12)
    return with_max_before(deliveries, [], block, ["delivery"], "newest").drop("newest")


def is_window_closed(
    window_end: Column, max_event_time: Column, watermark_delay: Column | int
) -> Column:
    """Check whether a window ends at or before the watermark. All arguments are in microseconds."""
    return window_end <= max_event_time - watermark_delay


def _parse_arrivals(records: DataFrame) -> DataFrame:
    return filter_valid_event_time(parse_records(records, keep=["broker_time"]))
