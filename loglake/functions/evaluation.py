"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of downstream filters and projections.

    Predicate pushdown copies a projected expression into any filter that references it, doubling
    the cost of parsing. Spark does not push such filters into a generator, so this wraps ``expr``
    in one that yields exactly one value per row. Filters on other columns are still pushed down to
    the scan. Use the result only as a top-level column in ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def let_bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it.

    Spark's subexpression elimination does not apply inside conditional branches.
    """
    return get(transform(array(expr), func), 0)
