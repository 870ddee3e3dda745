"""IP address expressions: normalization, IPv4 integer conversion and network prefixes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    shiftleft,
    shiftright,
    split,
    when,
)

from loglake.functions.evaluation import let_bind
from loglake.functions.time import ASCII_SPACE

IPV4_BITS = 32

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED_QUAD = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)

_IPV6_GROUPS = 8
_OPTIONAL_HEX_GROUPS = r"([0-9a-f]{1,4}(:[0-9a-f]{1,4}){0,6})?"
_IPV6_EXPANDED = r"^[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}\z"
_IPV6_COMPRESSED = rf"^{_OPTIONAL_HEX_GROUPS}::{_OPTIONAL_HEX_GROUPS}\z"

# Matches candidate IP addresses in free text, but not times of day.
ADDRESS_IN_TEXT = (
    r"(?i)(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
    r"|(?<![0-9a-f:])(?=[0-9a-f:]{0,39}::|(?:[0-9a-f]++:){7})[0-9a-f:]++"
)

_WITH_PORT = r"^(?:\[(.*)\](?::\d+)?|([\d.]+):\d+)\z"
_LEADING_ZEROS = r"\b0+\B"


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a long, or return null if it is invalid, padded or has a port."""
    octets = split(ip, r"\.")
    ip_long = sum(
        shiftleft(get(octets, index).try_cast("bigint"), shift)
        for index, shift in enumerate(_OCTET_SHIFTS)
    )
    return when(ip.rlike(_DOTTED_QUAD), ip_long)


def network_address(ip_long: Column, prefix_length: Column) -> Column:
    """Return the network address by clearing the host bits."""
    host_bits = IPV4_BITS - prefix_length
    return call_function(
        "shiftleft", call_function("shiftright", ip_long, host_bits), host_bits
    )


def long_to_ipv4(ip_long: Column) -> Column:
    """Convert a long to dotted-quad IPv4 notation, preserving nulls."""
    octets = [shiftright(ip_long, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS]
    return when(
        ip_long.isNotNull(), concat_ws(".", *(octet.cast("string") for octet in octets))
    )


def canonical_ip(ip: Column) -> Column:
    """Normalize an IPv4 or IPv6 address to its canonical form, or return null if it is invalid.

    Accepts surrounding whitespace, a port, uppercase letters and leading zeros.
    """
    without_port = regexp_replace(
        lower(btrim(ip, lit(ASCII_SPACE))), _WITH_PORT, "$1$2"
    )

    def canonicalize(address: Column) -> Column:
        return when(address.rlike(_DOTTED_QUAD), address).otherwise(
            let_bind(_expand_ipv6(address), _compress_ipv6)
        )

    return let_bind(regexp_replace(without_port, _LEADING_ZEROS, ""), canonicalize)


def _expand_ipv6(ipv6: Column) -> Column:
    """Expand an IPv6 address to all eight groups, or return null if it is invalid."""
    num_omitted_groups = _IPV6_GROUPS - regexp_count(ipv6, lit("[0-9a-f]+"))
    zero_groups = concat(lit(":"), repeat(lit("0:"), num_omitted_groups))
    expanded = btrim(replace(ipv6, lit("::"), zero_groups), lit(":"))
    is_compressed = ipv6.rlike(_IPV6_COMPRESSED) & (num_omitted_groups > 0)
    return when(ipv6.rlike(_IPV6_EXPANDED), ipv6).when(is_compressed, expanded)


def _compress_ipv6(groups: Column) -> Column:
    """Replace the first longest run of two or more zero groups with ``::`` (RFC 5952)."""
    colon_padded = concat(lit(":"), groups, lit(":"))
    candidates = [
        when(
            colon_padded.contains(":0" * length + ":"),
            regexp_replace(
                groups, rf"^(.*?)(?:^|:)0(?::0){{{length - 1}}}(?::|\z)", "$1::"
            ),
        )
        for length in range(_IPV6_GROUPS, 1, -1)
    ]
    return coalesce(*candidates, groups)
