"""Mask the IP addresses of human users, which are personal data, in the lake table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    map_from_entries,
    regexp_extract_all,
    split,
    struct,
    zip_with,
)

from loglake.functions.addresses import (
    ADDRESS_IN_TEXT,
    canonical_ip,
    long_to_ipv4,
    ipv4_to_long,
    network_address,
)
from loglake.functions.evaluation import evaluate_once
from loglake.operators.joins import broadcast_if_few
from loglake.operators.verdicts import PERSON, get_latest_verdicts
from loglake.schemas import LOG_FIELDS
from loglake.session import materialize_and_aggregate
from loglake.sources.tables import Table

MASK_PREFIX_LENGTH = 24
MASKED = "masked"


def mask_personal_addresses(table: Table, labels: DataFrame) -> None:
    """Rewrite the table, masking every IP address whose latest verdict is ``PERSON``.

    IPv4 addresses become their /24 network, and all others the string ``masked``. All
    representations of an address share their verdicts and are masked, even when embedded in a
    field of a misparsed line. No rows are removed. Superseded files still contain the unmasked
    addresses until they are deleted.
    """
    logs = table.read()
    verdicts = get_latest_verdicts(labels.withColumn("ip", _normalize_address("ip")))
    network = long_to_ipv4(
        network_address(ipv4_to_long(col("ip")), lit(MASK_PREFIX_LENGTH))
    )
    personal_ips = verdicts.filter(col("sender") == PERSON).select(
        col("ip").alias("address"), coalesce(network, lit(MASKED)).alias("mask")
    )
    masks, mask_count = materialize_and_aggregate(
        _build_ip_masks(logs, personal_ips).unionByName(
            _build_embedded_ip_masks(logs, personal_ips)
        ),
        count("*"),
    )
    for field in LOG_FIELDS:
        field_masks = masks.filter(col("field") == field).select(
            col("text").alias(field), "masked"
        )
        joined = logs.join(broadcast_if_few(field_masks, mask_count), field, "left")
        logs = joined.withColumn(field, coalesce("masked", field)).drop("masked")
    table.replace(logs)


def _normalize_address(column_name: str) -> Column:
    return evaluate_once(coalesce(canonical_ip(col(column_name)), column_name))


def _build_ip_masks(logs: DataFrame, personal_ips: DataFrame) -> DataFrame:
    """Build a ``text`` to ``masked`` lookup for ``ip`` values that match a personal address."""
    raw_ips = logs.select(col("ip").alias("text")).distinct()
    matched = raw_ips.withColumn("address", _normalize_address("text")).join(
        personal_ips, "address"
    )
    return matched.select(lit("ip").alias("field"), "text", col("mask").alias("masked"))


def _build_embedded_ip_masks(logs: DataFrame, personal_ips: DataFrame) -> DataFrame:
    """Build a ``text`` to ``masked`` lookup for all other values that embed a personal address."""
    text = col("text")
    embedded_ips = regexp_extract_all(text, lit(ADDRESS_IN_TEXT), 0)
    masked_segments = zip_with(
        split(text, ADDRESS_IN_TEXT),
        embedded_ips,
        lambda prefix, ip: concat_ws("", prefix, coalesce(col("masks")[ip], ip)),
    )
    return (
        logs.unpivot([], list(LOG_FIELDS), "field", "text")
        .filter(text.rlike(ADDRESS_IN_TEXT))
        .distinct()
        .join(_build_ip_masks(logs, personal_ips), ["field", "text"], "left_anti")
        .withColumn("spelling", explode(array_distinct(embedded_ips)))
        .withColumn("address", _normalize_address("spelling"))
        .join(personal_ips, "address")
        .groupBy("field", "text")
        .agg(map_from_entries(collect_list(struct("spelling", "mask"))).alias("masks"))
        .select("field", "text", array_join(masked_segments, "").alias("masked"))
    )
