"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory described in
``loglake.llm.corpus``, and processes the full output of the previous stage. All but the last
preserve their input columns, including extra columns of any name, and recompute ``n_chars`` if they
modify the text. Texts are never truncated, nulls in other columns pass through, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loglake.llm.corpus import read_table
from loglake.llm.documents import temp_column_name
from loglake.llm.line_dedup import drop_duplicate_lines
from loglake.llm.packing import pack_documents
from loglake.llm.pii.redaction import redact_pii
from loglake.llm.queries import BYTE_TOKENIZER, fit_toxicity_chain
from loglake.llm.simhash import drop_near_duplicates
from loglake.llm.tokenization import read_tokenizer
from loglake.llm.toxicity import drop_toxic
from loglake.session import materialize, open_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the corpus labels.

    Only the text is classified, so duplicate rows and rows with a null id get no special handling.
    Null and empty texts have no predictive words. A document with probability exactly 0.5 is kept.
    """
    return drop_toxic(docs, fit_toxicity_chain(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line.

    Documents left empty are handled by the next stage. Null text stays null. Null ids sort last, a
    hash of the text breaks ties between equal ids, and rows with the same id and text get the same
    result.
    """
    removed_col = temp_column_name()
    return _recompute_n_chars(
        drop_duplicate_lines(docs, max_edits=1, count_column=removed_col).drop(
            removed_col
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHashes of 4-word shingles are within Hamming distance 4.

    Each group keeps a single row with the smallest id. Null and empty texts also form a group. A
    row with a null id is kept only if its group has no row with an id.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags that identify its type.

    All rows are kept, including duplicates. Null text stays null, and overlapping spans are merged
    into one tag.
    """
    return _recompute_n_chars(redact_pii(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their token ids into sequences of 1,024.

    All rows are packed, including duplicates. A null or empty text yields only the end token.
    """
    return pack_documents(docs, read_tokenizer(BYTE_TOKENIZER), capacity=1024, end_id=0)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packed chunks.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an
    executor never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("--corpus", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(open_session("corpus pipeline"), options.corpus).write.parquet(options.output)
