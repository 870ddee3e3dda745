"""Sample data and DataFrame helpers for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  a test,\tisn't it?  We'll see...\r\n  indented \u00a0 and\u2003 wide \n",
    "ΟΔΟΣ İstanbul e\u0301 a\u0323\u0307 \u1112\u1161\u11ab 漢字 🙂🙂 \ufeff\x00\x1c \x85 end",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "1234567890 3.14 !!!'s ?'re x.,!?y",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "line line_no lines doc_order text_hash fingerprint group count ids start length offset score"
    " rank spans toxic n_removed component_id block leaf kept features node"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return table(spark, rows, schema).repartition(num_partitions)


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type=pa.float32()
) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` rows."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return table(spark, rows, schema).repartition(2)


def table(spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must tolerate: conflicting names, a dotted name and a map."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.dotted name"]
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case and very long texts, duplicate rows and IDs, and null IDs."""
    long_text = make_random_text(random.Random(0), 30_000)
    duplicates = [(50, "twice"), (50, "twice"), (51, "one text"), (51, "another text")]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, long_text),
        *duplicates,
        (None, "no id"),
        (None, None),
    ]


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` space-separated words from random syllables."""
    syllables = "ka lo mi ne su ta ri vo be da fu gé pa zo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def label_connected_components(node_ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the smallest ID in its connected component."""
    labels, max_id = np.array(node_ids), max(node_ids)
    while True:
        new_labels = np.minimum(labels, np.where(adjacency, labels, max_id).min(axis=1))
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels
