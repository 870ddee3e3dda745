"""SQL expression helpers for array prefix scans and account number checksum validation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    floor,
    greatest,
    lit,
    log2,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    when,
)

from loglake.functions.evaluation import let_bind


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in ``O(n log n)`` (Hillis and Steele).

    Appending to an array inside ``aggregate`` would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let_bind(values, scan)


def extract_digits(text: Column) -> Column:
    """Return only the ASCII digits in ``text``."""
    return regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""

    def luhn_term(character: Column, i: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(text: Column) -> Column:
    """Return whether the uppercase letters and digits in ``text`` pass the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(
        regexp_replace(text, "[^A-Z0-9]+", ""), "^(.{4})(.*)", "$2$1"
    )
    return aggregate(split(rotated, ""), lit(0), update_remainder).eqNullSafe(1)
