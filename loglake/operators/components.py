"""Connected components by alternating star operations (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and the number of edges never grows. Neighbourhoods are aggregated with ``min`` rather than
collected, so a node may have any degree.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from loglake.operators.joins import skew_aware_join
from loglake.session import materialize, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with the smallest node in its ``component``.

    ``edges`` must have two columns of the same orderable type, without nulls.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("child"), least(*endpoint_cols).alias("parent")
    )
    with ExitStack() as stack:
        current_edges = stack.enter_context(
            staged(oriented.filter(col("child") != col("parent")))
        )
        changed = True
        while changed:
            grouped_edges = _small_star(_large_star(current_edges)).groupBy(
                "child", "parent"
            )
            # Release the previous iteration's data as soon as the new result is staged.
            with stack.pop_all():
                current_edges = stack.enter_context(
                    staged(grouped_edges.agg(bool_or("moved").alias("moved")))
                )
            (changed,) = current_edges.agg(bool_or("moved")).first()
        current_edges = materialize(current_edges)
    roots = current_edges.select(col("parent").alias("child"), "parent").distinct()
    return (
        current_edges.select("child", "parent").union(roots).toDF("node", "component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every child to the smallest neighbour of its parent."""
    return skew_aware_join(
        edges, _get_min_parents(edges, "parent"), "parent", "left"
    ).select(
        "child",
        coalesce("smallest", "parent").alias("parent"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every child and its other parents to the child's smallest parent."""
    is_non_min_parent = col("parent") != col("smallest")
    return skew_aware_join(edges, _get_min_parents(edges, "child"), "child").select(
        when(is_non_min_parent, col("parent")).otherwise(col("child")).alias("child"),
        col("smallest").alias("parent"),
        (col("moved") | is_non_min_parent).alias("moved"),
    )


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )
