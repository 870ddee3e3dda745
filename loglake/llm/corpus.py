"""Reader for a corpus stored as a directory of Parquet tables.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic: binary (0 or 1) labels for a subset of the documents
pages       page_id, url, html
embeddings  vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession

from loglake.sources.storage import Storage, join, literal_path

_ID_COLUMNS = {"pages": "page_id", "embeddings": "vec_id"}
# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, corpus_path: str, name: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned so that it uses multiple cores."""
    file_name = f"{name}.parquet"
    df = spark.read.parquet(literal_path(join(corpus_path, file_name)))
    storage = Storage(spark, corpus_path)
    if (
        storage.is_file(file_name)
        and (size := storage.size(file_name)) <= _ROW_GROUP_BYTES
    ):
        num_partitions = min(
            spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
        )
        if num_partitions > 1:
            id_column = _ID_COLUMNS.get(name, "doc_id")
            return df.repartition(num_partitions, id_column).sortWithinPartitions(
                id_column
            )
    return df
