"""End-to-end tests covering every corpus pipeline stage. All test documents are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from loglake.llm.corpus import read_table
from loglake.session import materialize
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)


def as_documents(df):
    return df.withColumns(
        {"lang": lit("en"), "source": lit(None).cast("string"), "n_chars": expr("-1L")}
    )


def test_pipeline_cleans_and_packs_documents(spark, tmp_path, byte_tokenizer):
    rng = random.Random(0)
    clean_texts = {doc_id: make_random_text(rng, 40) for doc_id in range(60)} | {
        60: make_random_text(rng, 5000)
    }
    toxic_texts = {
        doc_id: f"{make_random_text(rng, 20)} grumpf" for doc_id in range(100, 130)
    }
    dirty_texts = {
        200: f"{clean_texts[0]}!\nsomething new",
        201: f"{clean_texts[60]} and more",
        202: "write to kim@example.com today",
    }
    docs_df = as_documents(
        make_documents_df(spark, (clean_texts | toxic_texts | dirty_texts).items())
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = docs_df.filter("doc_id < 120").selectExpr(
        "doc_id", "int(doc_id >= 100) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    ids_by_doc: dict[int, list[int]] = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {
        200: "something new",
        202: "write to [EMAIL] today",
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_stages_preserve_schema_on_edge_case_input(spark, corpus, rows):
    docs_df = with_conflicting_columns(as_documents(make_documents_df(spark, rows)))
    expected_dtypes = docs_df.dtypes
    assert expected_dtypes[:5] == read_table(spark, corpus, "documents").dtypes
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == expected_dtypes
    assert docs_df.filter("NOT n_chars <=> length(text)").count() == 0
    assert (
        packing_stage(spark, docs_df, corpus).filter("start = 0").count()
        == docs_df.count()
    )
