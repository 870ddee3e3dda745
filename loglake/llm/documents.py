"""Helpers for document tables, which have a ``doc_id``, a ``text`` and any additional columns.

Both columns may contain duplicates and nulls. Results are joined back to rows on the id and a hash
of the text, so rows that match on both are treated identically.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY = ("doc_order", "text_hash")

_NULL_ID_SORT_KEY = 2**63 - 1


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which sort documents by id with nulls last."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return [sort_key.alias("doc_order"), xxhash64(text_or_empty()).alias("text_hash")]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_by_key(
    docs: DataFrame, keyed_df: DataFrame, how: str, struct_name: str | None = None
) -> DataFrame:
    """Join documents to ``keyed_df`` on ``DOCUMENT_KEY``, nesting its columns in ``struct_name``."""
    struct_name = struct_name or temp_column_name()
    conditions = [
        key == col(struct_name)[field]
        for key, field in zip(document_key(), DOCUMENT_KEY)
    ]
    return docs.join(keyed_df.select(struct("*").alias(struct_name)), conditions, how)
