"""Wire format of a connection record: ``timestamp,ip,agent`` in UTF-8, with no quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    split,
    when,
)

from loglake.functions.time import normalize_timestamp
from loglake.schemas import LOG_FIELDS

SEPARATOR = ","
VALID = "ok"


def decode_payload(value: Column) -> Column:
    """Decode a payload as UTF-8. Invalid bytes become U+FFFD instead of failing the job."""
    return make_valid_utf8(value.cast("string"))


def split_payload(value: Column, keep_agent_commas: bool = False) -> Column:
    """Split a payload into untrimmed fields.

    The agent is truncated at its first comma unless ``keep_agent_commas`` is set.
    """
    split_limit = len(LOG_FIELDS) if keep_agent_commas else len(LOG_FIELDS) + 1
    return split(decode_payload(value), SEPARATOR, split_limit)


def encode_payload(timestamp: Column, ip: Column, agent: Column) -> Column:
    """Serialize a connection record to bytes.

    Parseable timestamps are normalized to UTC, and nulls become empty fields.
    """
    fields = [
        coalesce(field, lit(""))
        for field in (normalize_timestamp(timestamp), ip, agent)
    ]
    return concat_ws(SEPARATOR, *fields).cast("binary")


def record_status(
    value: Column, ip: Column, agent: Column, event_time: Column
) -> Column:
    """Return the first validation error for a parsed record, or ``VALID``."""
    return (
        when(_is_null_or_empty(value), "empty")
        .when(~is_valid_utf8(value.cast("string")), "bad_encoding")
        .when(_is_null_or_empty(ip) | _is_null_or_empty(agent), "missing_field")
        .when(event_time.isNull(), "bad_time")
        .otherwise(VALID)
    )


def _is_null_or_empty(field: Column) -> Column:
    return field.isNull() | (octet_length(field) == 0)
