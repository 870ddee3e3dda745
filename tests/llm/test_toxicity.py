"""Tests for the toxicity classifier chain: label dependencies and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loglake.llm import queries
from loglake.llm.classifier_chain import fit_category_classifier, predict_out_of_fold
from loglake.llm.corpus import read_table
from loglake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    build_language_categories,
)
from loglake.llm.word_bags import WordBags
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    make_random_text,
    table,
    with_conflicting_columns,
)

# Synthetic word stems that represent two toxicity categories.
STEMS = {"insult": "grumpf", "threat": "xylth"}
CATEGORIES = [*STEMS, "toxic"]
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(CATEGORIES, pa.bool_())}
)


def make_labelled_posts(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    rng, posts, labels = random.Random(seed), [], []
    for doc_id in range(count):
        flags = [rng.random() < 0.15 for _ in STEMS]
        toxic_words = [
            stem + make_random_text(rng, 1)
            for stem, flag in zip(STEMS.values(), flags)
            if flag
        ]
        posts.append(
            (
                doc_id,
                " ".join([make_random_text(rng, rng.randint(10, 40)), *toxic_words]),
            )
        )
        labels.append((doc_id, *flags, any(flags)))
    return posts, labels


def fit(spark, posts, labels, **kwargs):
    categories = {name: col(name) for name in CATEGORIES}
    docs_df = with_conflicting_columns(make_documents_df(spark, posts))
    return fit_toxicity(
        docs_df, table(spark, labels, LABEL_SCHEMA), categories, **kwargs
    )


@pytest.fixture(scope="module")
def chain(spark):
    posts, labels = make_labelled_posts(0, 600)
    edge_case_labels = [
        (0, None, None, None),
        (None, True, True, True),
        (9999, True, True, True),
    ]
    edge_case_labels.append((700, False, None, False))
    return fit(spark, [*posts, posts[1], (700, None)], labels + edge_case_labels)


def test_tokenization_ignores_case_and_punctuation():
    bags = WordBags.of(pa.array(["Été, “ÉTÉ”!été-x", None, " ... "]))
    assert bags.text.tolist() == [0, 0]
    assert sorted(bags.value**2) == pytest.approx([0.25, 0.75])


def test_per_category_accuracy_on_unseen_posts(spark, chain):
    posts, labels = make_labelled_posts(1, 400)
    scored_rows = (
        score_toxicity(make_documents_df(spark, posts), chain)
        .orderBy("doc_id")
        .collect()
    )
    predictions = np.array([row.toxicity for row in scored_rows]) > 0.5
    assert (predictions == np.array(labels)[:, 1:]).mean(axis=0).min() >= 0.99


def test_final_classifier_uses_earlier_categories_as_features(chain):
    assert [len(classifier.earlier_weights) for classifier in chain.links.values()] == [
        0,
        1,
        2,
    ]
    assert (chain.links["toxic"].earlier_weights > 1).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    rng = random.Random(0)
    bags = [WordBags.of(pa.array([make_random_text(rng, 20) for _ in range(200)]))]
    random_labels = np.array([rng.randint(0, 1) for _ in range(200)], float)
    chain_features = np.empty((200, 0))
    in_sample = fit_category_classifier(bags, chain_features, random_labels).predict(
        bags, chain_features
    )
    out_of_fold = predict_out_of_fold(
        bags, chain_features, random_labels, np.arange(200) % 4
    )
    assert ((in_sample > 0.5) == random_labels).mean() > 0.9
    assert ((out_of_fold > 0.5) == random_labels).mean() < 0.6


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_text(spark, chain):
    toxic_rows = [
        (60, make_random_text(random.Random(2), 20_000) + " Grumpfo!" * 1000),
        (None, "xyltha"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + toxic_rows)
    )
    filtered_df = drop_toxic(docs_df, chain)
    assert filtered_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        make_edge_case_rows()
    )
    assert drop_toxic(make_documents_df(spark, []), chain).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, False, False, False)]])
def test_drops_nothing_without_toxic_training_examples(spark, labels):
    posts = [(1, "hello"), (2, "grumpf")]
    assert (
        drop_toxic(make_documents_df(spark, posts), fit(spark, posts, labels)).count()
        == 2
    )


def test_recall_and_precision_on_held_out_labels(spark, data_root):
    corpus = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_toxicity(
        docs_df, *build_language_categories(docs_df, labels_df.filter(~is_held_out))
    )
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), model
    )
    counts = Counter(
        map(tuple, scored_df.select("toxic", col("toxicity.toxic") > 0.5).collect())
    )
    assert counts[1, True] >= 0.9 * (counts[1, True] + counts[1, False])
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts[0, True])


def test_query_classifies_every_document(spark, corpus):
    predictions = queries.toxicity(spark, corpus).collect()
    assert len({row.doc_id for row in predictions}) == 200
    assert all(row.toxic == (row.probability > 0.5) for row in predictions)
