"""Mergeable, bounded-size sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def address_sketch(ip: Column) -> Column:
    """Aggregate a group's non-null IP addresses into a HyperLogLog sketch."""
    # Hash first: the sketch would skip empty strings, which count as an address here.
    return hll_sketch_agg(when(ip.isNotNull(), xxhash64(ip)), SKETCH_PRECISION)
