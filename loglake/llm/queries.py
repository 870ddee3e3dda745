"""Named queries that run each operator with production settings on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from loglake.llm import bpe, simhash
from loglake.llm.classifier_chain import ClassifierChain
from loglake.llm.corpus import read_table
from loglake.llm.embedding_dedup import find_near_duplicate_vectors
from loglake.llm.html.extraction import extract_main_text
from loglake.llm.line_dedup import drop_duplicate_lines
from loglake.llm.packing import pack_documents
from loglake.llm.pii.candidates import STANDARD_KINDS
from loglake.llm.pii.redaction import detect_pii
from loglake.llm.token_files import read_token_files, write_token_files
from loglake.llm.tokenization import read_tokenizer
from loglake.llm.top_k import top_k
from loglake.llm.toxicity import fit_toxicity, score_toxicity, build_language_categories
from loglake.session import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Brute-force DuckDB reference query for exact_top_k.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def exact_top_k(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, quantised to 1/256."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(256 * value))

    vectors = read_table(spark, corpus, "embeddings")
    vectors = vectors.withColumn("embedding", transform("embedding", quantise))
    return top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, exclude_own=True
    )


def html_extraction(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, corpus, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def fit_toxicity_chain(spark: SparkSession, corpus: str) -> ClassifierChain:
    """Fit a classifier chain on the corpus labels: toxicity per main language, then overall."""
    docs = read_table(spark, corpus, "documents")
    return fit_toxicity(
        docs, *build_language_categories(docs, read_table(spark, corpus, "labels"))
    )


def toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity prediction, probability and per-category scores as JSON."""
    scored = score_toxicity(
        read_table(spark, corpus, "documents"), fit_toxicity_chain(spark, corpus)
    )
    return scored.select(
        "doc_id",
        (col("toxicity.toxic") > 0.5).alias("toxic"),
        col("toxicity.toxic").alias("probability"),
        to_json("toxicity").alias("categories"),
    )


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    docs = read_table(spark, corpus, "documents")
    decimal_ids = array_join(col("ids").cast("array<string>"), " ")
    return bpe.encode(docs, read_tokenizer(WORD_TOKENIZER), decode_again=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, duplicate group and keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus, "embeddings"), min_cosine=0.9
    )


def token_files(spark: SparkSession, corpus: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, corpus, "documents")
    write_token_files(docs, folder, read_tokenizer(BYTE_TOKENIZER), end_id=0)
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line from each document."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    return drop_duplicate_lines(docs, max_edits=1)


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the standard-format spans."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STANDARD_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    docs = read_table(spark, corpus, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sequence_packing(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the chunks with their checksums."""
    docs = read_table(spark, corpus, "documents")
    chunks = pack_documents(
        docs, read_tokenizer(BYTE_TOKENIZER), capacity=1024, end_id=0
    )
    crc = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )
