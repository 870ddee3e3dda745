"""Column expressions for parsing user agent strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

_PRODUCT_AND_MAJOR = r"^ *([A-Za-z]+)/([0-9]+)"


def agent_product(agent: Column) -> Column:
    """Extract the lowercase product name from a prefix like ``Name/12``, or return null."""
    return lower(_part(agent, 1))


def agent_major(agent: Column) -> Column:
    """Extract the major version as a string from a prefix like ``Name/12``, or return null."""
    return _part(agent, 2)


def _part(agent: Column, group_index: int) -> Column:
    return nullif(regexp_extract(agent, _PRODUCT_AND_MAJOR, group_index), lit(""))
