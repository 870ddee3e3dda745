"""Reconciliation between pipeline stages, to detect missing or duplicated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, unix_micros, when

from loglake.analytics.delivery import is_window_closed, max_event_time_before_delivery
from loglake.functions.time import LATENESS, MICROS, WINDOW, slot_end_micros, utc_date
from loglake.operators.counts import pivot_counts
from loglake.operators.joins import broadcast_if_few, skew_aware_join
from loglake.operators.records import with_event_time
from loglake.schemas import LOG_FIELDS
from loglake.session import materialize, materialize_and_aggregate


def reconcile_stages(topic: DataFrame, landed: DataFrame, lake: DataFrame) -> DataFrame:
    """Count missing and duplicated log rows per day across the topic, landing zone and lake.

    Rows have no id, so the occurrence counts of each distinct row are compared. Days without
    landed rows need no row-level comparison, so most of the lake is counted but never shuffled.
    """
    landed = materialize(_select_dated_rows(landed))
    dates = landed.select(col("date").alias("landed_date")).distinct()
    landed_dates = broadcast_if_few(
        dates.withColumn("compared", lit(True)), dates.count()
    )

    def prepare_for_comparison(logs: DataFrame) -> DataFrame:
        df = _select_dated_rows(logs).join(
            landed_dates, expr("date <=> landed_date"), "left"
        )
        return df.withColumns(
            {name: when(df.compared, df[name]) for name in LOG_FIELDS}
        )

    stages = {
        "topic_rows": prepare_for_comparison(topic),
        "landed_rows": landed,
        "lake_rows": prepare_for_comparison(lake),
    }
    stage_counts = pivot_counts(stages, ["date", *LOG_FIELDS])

    def count_excess(left_col: str, right_col: str) -> Column:
        return greatest(col(left_col) - col(right_col), lit(0))

    reloaded = when(
        col("landed_rows") > 0, count_excess("lake_rows", "landed_rows")
    ).otherwise(0)
    return stage_counts.groupBy(col("date").cast("string").alias("day")).agg(
        *(F.sum(name).alias(name) for name in stages),
        F.sum(count_excess("topic_rows", "landed_rows")).alias("not_landed"),
        F.sum(count_excess("landed_rows", "lake_rows")).alias("not_loaded"),
        F.sum(reloaded).alias("reloaded"),
    )


def explain_stream_shortfall(
    logs: DataFrame, stream_output: DataFrame, lateness: int = LATENESS
) -> DataFrame:
    """Break down, per agent, why streaming window counts fall short of the batch count.

    ``logs`` includes each row's ``delivery`` batch number, and ``stream_output`` is the stream's
    per-agent output. The three causes (``no_time``, ``late`` and ``still_open``) are derived from
    the logs alone, so they and ``stream_count`` sum to ``batch_count`` only if the stream lost no
    other records.
    """
    window_end = slot_end_micros("event_time", WINDOW).alias("window_end")
    window_counts, max_event_time = materialize_and_aggregate(
        with_event_time(logs)
        .groupBy("delivery", window_end, "agent")
        .agg(
            count("*").alias("count"), F.max(unix_micros("event_time")).alias("newest")
        ),
        F.max("newest"),
    )
    watermark_delay = lateness * MICROS
    is_late = is_window_closed(col("window_end"), col("max_before"), watermark_delay)
    is_open = ~is_window_closed(
        col("window_end"), lit(max_event_time).cast("bigint"), watermark_delay
    )
    counts_by_category = {
        "batch_count": window_counts,
        "no_time": window_counts.filter(col("window_end").isNull()),
        "late": skew_aware_join(
            window_counts, max_event_time_before_delivery(window_counts), "delivery"
        ).filter(is_late),
        "stream_count": stream_output,
        "still_open": window_counts.filter(is_open),
    }
    return pivot_counts(counts_by_category, ["agent"])


def _select_dated_rows(logs: DataFrame) -> DataFrame:
    date = utc_date("event_time").alias("date")
    return with_event_time(logs).select(date, *LOG_FIELDS, lit(1).alias("count"))
