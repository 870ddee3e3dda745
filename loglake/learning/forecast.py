"""Hourly traffic forecasting from daily and weekly seasonality and a linear trend.

The model is ``shape(hour of day, weekday or weekend) * level(day)``. The seasonal profile,
``shape``, is a median over the training days, so it is robust to spikes and outages. The level is a
linear fit to each training day's median ratio to that profile.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    greatest,
    inline,
    lit,
    median,
    pmod,
    regr_intercept,
    regr_slope,
    struct,
    weekday,
    when,
)

from loglake.functions.time import DAY, HOUR, WEEK, slot_index, slot_start
from loglake.operators.records import filter_date_range, filter_valid_event_time
from loglake.session import materialize

HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR
_SATURDAY = 5


def forecast_next_week(logs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Train on the UTC days ``first_day`` through ``last_day`` and forecast the next 168 hours.

    Each hour has its ``forecast``, its ``actual`` count and the count from the ``week_before``,
    which serves as the seasonal naive baseline.
    """
    if last_day < first_day:
        raise ValueError(f"the training period {first_day} to {last_day} is empty")
    start = _first_hour(first_day)
    end = _first_hour(last_day) + HOURS_PER_DAY
    earliest = min(start, end - HOURS_PER_WEEK)
    hourly_counts = materialize(_hourly_counts(logs, earliest, end + HOURS_PER_WEEK))
    training = hourly_counts.filter(col("hour").between(start, end - 1))
    profile = _seasonal_profile(training)
    intercept, slope = _fit_trend(training.join(profile, ["hour_of_day", "weekend"]))
    level = greatest(intercept + slope * col("day_no"), lit(0.0))
    week_before = hourly_counts.select(
        (col("hour") + HOURS_PER_WEEK).alias("hour"), col("count").alias("week_before")
    )
    return (
        hourly_counts.filter(col("hour") >= end)
        .join(profile, ["hour_of_day", "weekend"])
        .join(week_before, "hour")
        .select(
            slot_start(col("hour"), HOUR).alias("hour_start"),
            col("count").alias("actual"),
            "week_before",
            (col("shape") * level).alias("forecast"),
        )
    )


def _hourly_counts(logs: DataFrame, start: int, end: int) -> DataFrame:
    """Return the zero-filled ``count`` and calendar features of each hour in ``[start, end)``."""
    hour = col("hour")
    logs_in_range = filter_date_range(logs, _date_of(start), _date_of(end - 1))
    events = filter_valid_event_time(logs_in_range).select(
        slot_index("event_time", HOUR).alias("hour"), lit(1).alias("count")
    )
    hour_spine = logs.sparkSession.range(start, end, numPartitions=1).select(
        "id", lit(0)
    )
    day_no = floor(hour / HOURS_PER_DAY).cast("int")
    calendar = {
        "day_no": day_no,
        "hour_of_day": pmod(hour, lit(HOURS_PER_DAY)),
        "weekend": weekday(date_from_unix_date(day_no)) >= _SATURDAY,
    }
    counts = events.union(hour_spine).groupBy("hour").agg(F.sum("count").alias("count"))
    return counts.withColumns(calendar)


def _seasonal_profile(training: DataFrame) -> DataFrame:
    """Return the median count per hour and day type. A missing day type falls back to the other."""
    medians = [
        struct(
            lit(weekend).alias("weekend"),
            coalesce(
                median(when(col("weekend") == weekend, col("count"))), median("count")
            ).alias("shape"),
        )
        for weekend in (False, True)
    ]
    by_hour = training.groupBy("hour_of_day").agg(array(*medians).alias("usual"))
    return by_hour.select("hour_of_day", inline("usual"))


def _fit_trend(counts_with_profile: DataFrame) -> tuple[float, float]:
    """Return the intercept and slope of the daily level, or (1, 0) with too few days to fit."""
    ratio = (col("count") + 1) / (col("shape") + 1)
    levels = counts_with_profile.groupBy("day_no").agg(median(ratio).alias("level"))
    trend = levels.agg(
        regr_intercept("level", "day_no"), regr_slope("level", "day_no")
    ).first()
    return (1.0, 0.0) if None in tuple(trend) else tuple(trend)


def _first_hour(day: date) -> int:
    return (day - _date_of(0)).days * HOURS_PER_DAY


def _date_of(hour: int) -> date:
    return date.fromordinal(date(1970, 1, 1).toordinal() + hour // HOURS_PER_DAY)
