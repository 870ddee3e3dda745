"""Per-IP connection timing: sessionization, peak rates and regularity.

To avoid skew, a hot IP's connections are never sorted in a single task. They are pre-aggregated
by time slot, so a gateway with a third of all rows has no more slots than any always-active IP.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lit,
    percentile,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from loglake.functions.time import DAY, MICROS, MINUTE, WINDOW, slot_index, slot_start
from loglake.operators.grouping import count_rows, spread, estimate_tasks_and_hot_keys
from loglake.operators.joins import skew_aware_join, split_hot_keys
from loglake.operators.ordering import with_trailing_sum
from loglake.operators.records import filter_valid_ip_events
from loglake.operators.verdicts import with_sender
from loglake.session import materialize

SESSION_GAP = 30 * MINUTE

# Maximum number of pre-aggregated rows per IP to sort in a single task.
MAX_PIECES = 100_000

# An IP is a hot key above this fraction of a task's rows, which keeps partitioning by IP balanced.
BUSY_SHARE = 0.05

# A gap counts as regular if it is within this many seconds of the IP's median gap.
REGULARITY_TOLERANCE = 2

# Candidate rate limits, in connections per clock minute.
RATE_LIMITS = (2, 5, 10, 20, 60)


def ip_sessions(
    logs: DataFrame, gap: int = SESSION_GAP, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Sessionize connections by IP, ending a session after more than ``gap`` idle seconds.

    Logs are pre-aggregated by IP, time slot and agent. Most IPs have few resulting rows and need
    only one more shuffle. For hot IPs with too many rows for one task, only the time slots are
    sorted, and each slot's session is then joined back to the pre-aggregated rows.
    """
    normal_df, hot_df = split_hot_keys(
        materialize(_aggregate_slot_activity(logs, gap, "agent")), "ip", max_pieces
    )
    hot_slots = hot_df.groupBy("ip", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    session_starts = _with_session_start(hot_slots, gap).select(
        "ip", "slot", "session_start"
    )
    normal_sessions = _session_totals(_with_session_start(normal_df, gap))
    return normal_sessions.unionByName(
        _session_totals(skew_aware_join(hot_df, session_starts, ["ip", "slot"]))
    )


def concurrent_sessions(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count active, started and ended sessions per 10-minute window."""
    session_spans = (
        _with_session_start(_aggregate_slot_activity(logs, gap), gap)
        .groupBy("ip", "session_start")
        .agg(slot_index(F.max("last"), WINDOW).alias("last_window"))
        .groupBy(
            slot_index("session_start", WINDOW).alias("first_window"), "last_window"
        )
        .count()
    )

    def count_sessions_at(boundary_col: str) -> Column:
        return F.sum(
            when(col("window") == col(boundary_col), col("count")).otherwise(0)
        )

    return (
        session_spans.withColumn(
            "window", explode(sequence("first_window", "last_window"))
        )
        .groupBy(slot_start(col("window"), WINDOW).alias("window_start"))
        .agg(
            F.sum("count").alias("sessions"),
            count_sessions_at("first_window").alias("started"),
            count_sessions_at("last_window").alias("ended"),
        )
    )


def rate_limit_tradeoff(
    logs: DataFrame, labels: DataFrame, limits: Sequence[int] = RATE_LIMITS
) -> DataFrame:
    """Count the bot and human connections each limit (per IP and clock minute) would reject."""
    rate_histogram = (
        filter_valid_ip_events(logs)
        .groupBy("ip", slot_index("event_time", MINUTE))
        .agg(count("*").alias("rate"))
        .groupBy("ip", "rate")
        .agg(count("*").alias("minutes"))
    )
    excess = greatest(col("rate") - col("limit_per_minute"), lit(0))
    ip_totals = (
        rate_histogram.withColumn("limit_per_minute", explode(lit(list(limits))))
        .groupBy("ip", "limit_per_minute")
        .agg(
            F.sum(col("rate") * col("minutes")).alias("connections"),
            F.sum(excess * col("minutes")).alias("refused"),
        )
    )
    return (
        with_sender(ip_totals, labels)
        .groupBy("limit_per_minute", "sender")
        .agg(
            count("*").alias("ips"),
            count_if(col("refused") > 0).alias("limited_ips"),
            F.sum("connections").alias("connections"),
            F.sum("refused").alias("refused"),
        )
    )


def rate_profile(logs: DataFrame) -> DataFrame:
    """Compute peak rate and regularity for each IP with at least two connections.

    Event times are truncated to whole seconds. ``peak_per_minute`` is the maximum connection count
    in a sliding 60-second window, ``median_gap`` is the exact median time between connections, and
    ``regular_share`` is the fraction of gaps close to that median.

    Most IPs have few connections and need a single shuffle. Only hot IPs are pre-aggregated by
    second and then by day before being shuffled by IP.
    """
    events = filter_valid_ip_events(logs).select(
        "ip", unix_seconds("event_time").alias("second")
    )
    num_tasks, (is_hot_ip, is_burst) = estimate_tasks_and_hot_keys(
        events, ["ip"], ["ip", "second"], share=BUSY_SHARE
    )
    normal_gaps = _with_median_gap(
        _compute_gap_rows(events.filter(~is_hot_ip), num_tasks)
    )
    hot_gaps = _with_median_gap(
        _gap_histogram(events.filter(is_hot_ip), num_tasks, is_burst)
    )
    is_regular = F.abs(col("gap") - col("median_gap")) <= REGULARITY_TOLERANCE
    regular_gap_count = F.sum(col("times") * is_regular.cast("int"))
    return (
        normal_gaps.unionByName(hot_gaps)
        .groupBy("ip")
        .agg(
            (F.sum("times") + 1).alias("connections"),
            F.max("peak").alias("peak_per_minute"),
            F.max("median_gap").alias("median_gap"),
            (regular_gap_count / F.sum("times")).alias("regular_share"),
        )
    )


def _aggregate_slot_activity(logs: DataFrame, gap: int, *extra_keys: str) -> DataFrame:
    """Aggregate by IP and ``gap``-second slot, so all rows in a group belong to one session."""
    return (
        filter_valid_ip_events(logs)
        .groupBy("ip", slot_index("event_time", gap).alias("slot"), *extra_keys)
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            count("*").alias("connections"),
        )
    )


def _with_session_start(intervals: DataFrame, gap: int) -> DataFrame:
    """Add ``session_start`` to activity intervals running from ``first`` to ``last``.

    Intervals may overlap, but must not contain an idle period longer than ``gap``.
    """
    ip_window = Window.partitionBy("ip").orderBy("first")
    previous_end = F.max("last").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first") - unix_micros("latest_before")
    new_session_start = when(
        idle_micros.isNull() | (idle_micros > gap * MICROS), col("first")
    )
    with_previous_end = intervals.withColumn("latest_before", previous_end)
    return with_previous_end.withColumn(
        "session_start", F.max(new_session_start).over(ip_window)
    )


def _session_totals(slot_activity: DataFrame) -> DataFrame:
    return slot_activity.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("connections").alias("connections"),
        count_distinct("agent").alias("distinct_agents"),
    )


def _with_median_gap(gaps: DataFrame) -> DataFrame:
    """Add each IP's exact ``median_gap``.

    The aggregation buffer holds one counter per distinct gap: under 8,000 per IP for a year of logs.
    """
    median = percentile("gap", 0.5, col("times"))
    return gaps.withColumn("median_gap", median.over(Window.partitionBy("ip")))


def _compute_gap_rows(events: DataFrame, num_tasks: int) -> DataFrame:
    """Return one row per gap in the ``_gap_histogram`` schema, using one shuffle and one sort."""
    partitioned_events = spread(events, ["ip"], num_tasks).withColumn(
        "times", lit(1).cast("bigint")
    )
    # Ordering by block first reuses the sort order from the trailing sum.
    ip_window = Window.partitionBy("ip").orderBy("block", "second")
    return (
        with_trailing_sum(
            partitioned_events, ["ip"], "second", "times", MINUTE, block_size=DAY
        )
        .withColumn("gap", col("second") - lag("second").over(ip_window))
        .filter(col("gap").isNotNull())
        .select("ip", col("trailing_sum").alias("peak"), "gap", "times")
    )


def _gap_histogram(events: DataFrame, num_tasks: int, is_burst: Column) -> DataFrame:
    """Compute the frequency (``times``) and ``peak`` rate for each ``gap``, per IP and day.

    Gaps within a day sum to less than a day, so there are at most 417 distinct values.
    ``is_burst`` flags the (IP, second) keys with too many rows for a single task.
    """
    counts_per_second = count_rows(events, num_tasks, is_burst)
    ip_day_window = Window.partitionBy("ip", "block").orderBy("second")
    daily_gaps = (
        with_trailing_sum(
            counts_per_second,
            ["ip"],
            "second",
            "count",
            MINUTE,
            block_size=DAY,
            tasks=num_tasks,
        )
        .withColumn("gap", col("second") - lag("second").over(ip_day_window))
        .groupBy("ip", "block", "gap")
        .agg(
            count("*").alias("times"),
            F.sum(col("count") - 1).alias("same_second"),
            F.max("trailing_sum").alias("peak"),
            F.max("second").alias("latest"),
        )
    )
    # Each day's first gap is still null; measure it from the last active second of earlier days.
    ip_window = Window.partitionBy("ip").orderBy("block")
    previous_days_window = ip_window.rangeBetween(Window.unboundedPreceding, -1)
    gap = coalesce("gap", col("latest") - F.max("latest").over(previous_days_window))
    histogram_entries = array(
        struct("gap", "times"),
        struct(lit(0).cast("bigint").alias("gap"), col("same_second").alias("times")),
    )
    gaps = daily_gaps.select("ip", "block", "latest", "peak", inline(histogram_entries))
    return (
        spread(gaps.filter(col("times") > 0), ["ip"], num_tasks)
        .select("ip", "peak", gap.alias("gap"), "times")
        .filter(col("gap").isNotNull())
    )
