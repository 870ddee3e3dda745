"""IPv4 traffic by network. Logs are aggregated by IP first, so each distinct IP is parsed once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from loglake.functions.addresses import (
    IPV4_BITS,
    long_to_ipv4,
    ipv4_to_long,
    network_address,
)
from loglake.functions.evaluation import evaluate_once
from loglake.operators.joins import skew_aware_join
from loglake.session import materialize_and_aggregate

_BLOCK_LENGTH = 24
_REPORTED_PREFIXES_TYPE = "array<struct<prefix_length: int, network: bigint, total_count: bigint, own_count: bigint>>"


def subnet_counts(
    logs: DataFrame, prefix_lengths: Sequence[int] = (8, 16, 24)
) -> DataFrame:
    """Count connections and distinct IPs per subnet for the given prefix lengths."""
    return (
        _explode_networks(_address_counts(logs), prefix_lengths)
        .groupBy("prefix_length", "network")
        .agg(F.sum("count").alias("count"), count("*").alias("distinct_ips"))
        .withColumn("network", long_to_ipv4(col("network")))
    )


def heavy_prefixes(logs: DataFrame, one_in: int = 100) -> DataFrame:
    """Find the most specific networks that each have at least ``1 / one_in`` of the connections.

    These are hierarchical heavy hitters: a prefix's ``own_count`` excludes connections covered by
    a longer reported prefix. Only prefixes whose total meets the threshold are candidates, and
    each of the 33 lengths has at most ``one_in`` of them, so the final step processes a small
    array regardless of traffic volume.
    """
    address_counts, total = materialize_and_aggregate(
        _address_counts(logs), F.sum("count")
    )
    min_count = max(1, -(-(total or 0) // one_in))
    candidates = _frequent_prefixes(address_counts, min_count)

    def append_if_heavy(reported: Column, prefix: Column) -> Column:
        length = prefix.prefix_length
        subnets = F.filter(
            reported, lambda sub: network_address(sub.network, length) == prefix.network
        )
        own_count = aggregate(
            subnets, prefix.total_count, lambda acc, sub: acc - sub.own_count
        )
        extended = array_append(reported, prefix.withField("own_count", own_count))
        return when(own_count >= min_count, extended).otherwise(reported)

    longest_first = sort_array(collect_list(struct(*candidates.columns)), asc=False)
    return (
        candidates.agg(longest_first.alias("prefixes"))
        .select(
            inline(
                aggregate(
                    "prefixes", array().cast(_REPORTED_PREFIXES_TYPE), append_if_heavy
                )
            )
        )
        .withColumn("network", long_to_ipv4(col("network")))
        .select("network", "prefix_length", "own_count", "total_count")
    )


def _frequent_prefixes(address_counts: DataFrame, min_count: int) -> DataFrame:
    """Return every prefix whose ``total_count`` is at least ``min_count``.

    Short prefixes are aggregated from /24 blocks. A longer prefix can meet the threshold only if
    its block does, so individual addresses are exploded only within those few blocks.
    """
    block = network_address(col("address"), lit(_BLOCK_LENGTH))
    blocks = address_counts.groupBy(block.alias("block")).agg(
        F.sum("count").alias("count")
    )
    heavy_blocks = blocks.filter(col("count") >= min_count)
    candidates = skew_aware_join(
        address_counts.withColumn("block", block), heavy_blocks, "block", "left_semi"
    )
    short_prefixes = _explode_networks(
        blocks.withColumnRenamed("block", "address"), range(_BLOCK_LENGTH + 1)
    )
    long_prefixes = _explode_networks(
        candidates.drop("block"), range(_BLOCK_LENGTH + 1, IPV4_BITS + 1)
    )
    return (
        short_prefixes.unionByName(long_prefixes)
        .groupBy("prefix_length", "network")
        .agg(F.sum("count").alias("total_count"))
        .filter(col("total_count") >= min_count)
    )


def _address_counts(logs: DataFrame) -> DataFrame:
    address = evaluate_once(ipv4_to_long(col("ip"))).alias("address")
    return (
        logs.groupBy("ip")
        .count()
        .select(address, "count")
        .filter(col("address").isNotNull())
    )


def _explode_networks(addresses: DataFrame, prefix_lengths: Sequence[int]) -> DataFrame:
    exploded = addresses.withColumn("prefix_length", explode(lit(list(prefix_lengths))))
    return exploded.withColumn(
        "network", network_address(col("address"), col("prefix_length"))
    )
