"""Scoring and filtering documents for toxicity with a classifier chain."""

import pickle
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from loglake.llm.arrays import byte_slices
from loglake.llm.classifier_chain import ClassifierChain, fit_chain
from loglake.llm.documents import select_id_and_text, text_or_empty
from loglake.llm.word_bags import WordBags
from loglake.llm.workers import map_batches, prepare_workers

_TRAINING_SLICE_BYTES = 1 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    folds: int = 3,
    max_examples: int = 8000,
    max_example_bytes: int = 48 << 20,
) -> ClassifierChain:
    """Fit a classifier chain. ``categories`` maps names to 0/1 or boolean columns of ``labels``.

    List specific categories first and the overall label last. Training uses a deterministic random
    sample of untruncated labelled documents, capped by ``max_examples`` and ``max_example_bytes``.
    Duplicate texts share a fold. Null labels are unknown, and conflicting labels resolve to
    positive. Labels without a document are ignored. With no examples, every probability is 0.5.
    """
    category_names = list(categories)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        yield [pa.array([pickle.dumps(_fit_chain(batches, category_names))])]

    # The sample is bounded, so train in a single task and collect only the small model.
    examples = _sample_training_examples(
        docs, labels, categories, folds, max_examples, max_example_bytes
    )
    model_rows = map_batches(examples.coalesce(1), fit, "chain binary").collect()
    return (
        pickle.loads(model_rows[0].chain)
        if model_rows
        else _fit_chain([], category_names)
    )


def build_language_categories(
    docs: DataFrame, labels: DataFrame, max_languages: int = 8
) -> tuple[DataFrame, dict[str, Column]]:
    """Build labels and categories for ``fit_toxicity`` when ``toxic`` is the only label.

    Abusive vocabulary differs by ``lang``, so the languages with the most toxic documents become
    categories such as ``toxic_en``, which are null for other languages. The overall label is last.
    """
    toxic_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("toxic"))
    labels_with_lang = toxic_labels.join(
        docs.select("doc_id", "lang").distinct(), "doc_id"
    )
    counts = (
        labels_with_lang.filter(col("toxic") & col("lang").isNotNull())
        .groupBy("lang")
        .count()
    )
    language_categories = {
        f"toxic_{row.lang}": when(col("lang") == row.lang, col("toxic"))
        for row in counts.orderBy(desc("count"), "lang").take(max_languages)
    }
    return labels_with_lang, language_categories | {"toxic": col("toxic")}


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``toxicity``, a struct with the probability of each category, without a shuffle.

    Texts are never truncated. Null and empty texts score the same as a text with no informative
    words. The score depends only on the text, so ids may be null or duplicated.
    All rows and columns are preserved, except that an existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", _predict_probabilities(docs.sparkSession, chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows whose toxicity score for ``category`` is at most ``threshold``."""
    return docs.filter(
        _predict_probabilities(docs.sparkSession, chain)[category] <= threshold
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    folds: int,
    max_examples: int,
    max_example_bytes: int,
) -> DataFrame:
    """Sample labelled documents and return their ``text``, ``answers`` (targets) and ``fold``."""
    targets = [
        F.max(label.cast("boolean")).cast("double") for label in categories.values()
    ]
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(array(*targets).alias("answers"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    sort_keys = [sample_key, xxhash64("text")]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
        .filter(col("bytes") <= max_example_bytes)
        .select("text", "answers", pmod(xxhash64("text"), lit(folds)).alias("fold"))
    )


def _fit_chain(
    examples: Iterable[pa.RecordBatch], categories: list[str]
) -> ClassifierChain:
    """Convert each batch to bag-of-words features as it arrives, then fit the chain."""
    bags = [WordBags.of(pa.array([], pa.string()))]
    targets = [[]]
    folds = [[]]
    for batch in examples:
        texts = batch["text"]
        bags += [
            WordBags.of(texts[row_slice])
            for row_slice in byte_slices(texts, _TRAINING_SLICE_BYTES)
        ]
        targets.append(
            batch["answers"].flatten().to_numpy(zero_copy_only=False, writable=True)
        )
        folds.append(batch["fold"].to_numpy().copy())
    target_columns = np.concatenate(targets).reshape(-1, len(categories)).T
    return fit_chain(bags, dict(zip(categories, target_columns)), np.concatenate(folds))


def _predict_probabilities(spark: SparkSession, chain: ClassifierChain) -> Column:
    prepare_workers(spark)

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in chain.links]))
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.empty((len(chain.links), len(texts)))
        for row_slice in byte_slices(texts):
            scores[:, row_slice] = chain.predict(WordBags.of(texts[row_slice])).T
        return pa.StructArray.from_arrays(list(scores), list(chain.links))

    return toxicity(text_or_empty())
