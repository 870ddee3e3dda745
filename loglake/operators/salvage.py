"""Repairs for quarantined records whose sender made one of a few well-known mistakes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    timestamp_seconds,
    when,
)

from loglake.functions.evaluation import evaluate_once
from loglake.functions.time import event_time, format_utc
from loglake.schemas import LOG_FIELDS, TOPIC_POSITION

_EPOCH_SECONDS = r"^\d{10}\z"
_DAY_FIRST_DATE = r"^(\d\d)/(\d\d)/(\d{4})"


def repair_records(quarantined: DataFrame) -> DataFrame:
    """Each quarantined record with the first ``repair`` that makes a valid log row of it.

    The row's time is in the usual spelling. Where no repair helps, it and the fields are null.
    """
    timestamp, ip, agent = map(col, LOG_FIELDS)
    epoch = when(timestamp.rlike(_EPOCH_SECONDS), timestamp.try_cast("bigint"))
    by_semicolon = split(timestamp, ";")
    readings = {
        "replaced_bad_bytes": (timestamp, ip, agent),
        "epoch_time": (format_utc(timestamp_seconds(epoch)), ip, agent),
        "day_first_time": (
            regexp_replace(timestamp, _DAY_FIRST_DATE, "$3-$2-$1"),
            ip,
            agent,
        ),
        "swapped_fields": (ip, timestamp, agent),
        "semicolons": tuple(
            get(by_semicolon, place) for place in range(len(LOG_FIELDS))
        ),
    }
    repaired = coalesce(
        *(_repair_if_valid(name, *fields) for name, fields in readings.items())
    )
    return quarantined.withColumn("row", evaluate_once(repaired)).select(
        *TOPIC_POSITION,
        "status",
        "row.repair",
        format_utc("row.time").alias("timestamp"),
        "row.ip",
        "row.agent",
    )


def _repair_if_valid(
    repair: str, timestamp: Column, ip: Column, agent: Column
) -> Column:
    time = event_time(timestamp)
    fields = {"repair": lit(repair), "time": time, "ip": ip, "agent": agent}
    row = struct(*(value.alias(name) for name, value in fields.items()))
    return when(time.isNotNull() & (ip != "") & (agent != ""), row)
