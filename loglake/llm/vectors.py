"""Helpers for vector DataFrames, which have at least ``vec_id`` and ``embedding`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size


def select_ids_and_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id``, cast to long, and ``embedding``."""
    return vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def is_valid_vector() -> Column:
    """Return a never-null predicate for rows with an id and only finite vector components."""
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return col("vec_id").isNotNull() & coalesce(all_finite, lit(False))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension (at least 1)."""
    count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dimension or 1
