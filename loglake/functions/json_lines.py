"""Strict, lossless parsing of a single JSON Lines record.

Spark's parser stops after the first value, so two concatenated lines would parse as one, and it
reformats numbers. *Tagging* the line first avoids both: every string is prefixed with ``s``, and
every number becomes a string prefixed with ``n``. Numbers are then preserved verbatim, a value's
first character identifies its type, and an untagged end sentinel cannot collide with the input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_from_entries,
    map_keys,
    regexp_replace,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

from loglake.functions.evaluation import let_bind
from loglake.functions.time import ASCII_SPACE
from loglake.schemas import LOG_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for JSON strings (after the opening quote) and numbers, per RFC 8259.
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_REST_OF_STRING})*+)({_NUMBER})(?!\s*+:)'
_TYPE_BY_FIRST_CHARACTER = {"s": "string", "n": "number", "[": "array", "{": "object"}

# A plain line is what ingest writes for most records: the log fields, in order, without escapes.
_PLAIN_MEMBERS = ",".join(rf'"{name}":"[^"\\\x00-\x1f]*+"' for name in LOG_FIELDS)
_PLAIN_LINE = rf"^\{{{_PLAIN_MEMBERS}\}}\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.startswith("{") & (ltrim(line, lit(ASCII_SPACE)) == "")


def is_object(line: Column) -> Column:
    """Check whether a line is exactly one JSON object."""
    return line.rlike(_PLAIN_LINE) | parse_tagged_members(line).isNotNull()


def split_plain_line(line: Column) -> Column:
    """Split a plain line on double quotes. Return null for any other line."""
    return when(line.rlike(_PLAIN_LINE), split(line, '"'))


def get_plain_field(tokens: Column, position: int) -> Column:
    """Return the value of the field at ``position`` from the output of ``split_plain_line``."""
    return get(tokens, 4 * position + 3)


def parse_tagged_members(line: Column) -> Column:
    """Parse a line into a map of tagged keys and values; null unless it is one JSON object."""

    def get_single_object(values: Column) -> Column:
        return when(get(values, 1)["end"].isNotNull(), get(values, 0))

    strings_tagged = regexp_replace(line, rf'\G([^"]*+")({_REST_OF_STRING})', "$1s$2")
    tagged = regexp_replace(strings_tagged, _NEXT_NUMBER, '$1"n$2"')
    with_sentinel = concat(lit("["), tagged, lit(',{"end":"end"}]'))
    return let_bind(
        from_json(with_sentinel, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
        get_single_object,
    )


def get_member_text(members: Column, name: str) -> Column:
    """Look up a ``parse_tagged_members`` value: strings unescaped, other types as JSON text."""
    return _untag_value(members[f"s{name}"])


def get_extra_members(members: Column) -> Column:
    """Return a map of non-null members other than the log fields, with nested keys sorted."""

    def is_extra(name: Column) -> Column:
        return (
            ~name.isin([f"s{field}" for field in LOG_FIELDS])
            & members[name].isNotNull()
        )

    def build_entry(name: Column) -> Column:
        sorted_json = when(
            members[name].contains("{"), to_json(try_parse_json(members[name]))
        )
        return struct(
            _strip_tag(name), _untag_value(coalesce(sorted_json, members[name]))
        )

    return map_from_entries(
        transform(F.filter(_distinct_keys(members), is_extra), build_entry)
    )


def field_types(line: Column) -> Column:
    """List each top-level ``field`` and its ``json_type``; null unless the line is one object.

    For duplicate keys, the first value is used.
    """

    def build_entry(name: Column, type_name: Column) -> Column:
        return struct(name.alias("field"), type_name.alias("json_type"))

    def build_entries(members: Column) -> Column:
        return transform(
            _distinct_keys(members),
            lambda name: build_entry(_strip_tag(name), _json_type(members[name])),
        )

    plain_line_types = array(
        *(build_entry(lit(name), lit("string")) for name in LOG_FIELDS)
    )
    return when(line.rlike(_PLAIN_LINE), plain_line_types).otherwise(
        let_bind(parse_tagged_members(line), build_entries)
    )


def _distinct_keys(members: Column) -> Column:
    return array_distinct(map_keys(members))


def _strip_tag(text: Column) -> Column:
    return substr(text, lit(2))


def _untag_value(value: Column) -> Column:
    nested_tag_pattern = rf'"n([^"]*+)"|(")s({_REST_OF_STRING})'
    is_tagged = value.startswith("s") | value.startswith("n")
    return when(is_tagged, _strip_tag(value)).otherwise(
        regexp_replace(value, nested_tag_pattern, "$1$2$3")
    )


def _json_type(value: Column) -> Column:
    json_type = when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("boolean")
