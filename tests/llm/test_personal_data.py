"""Test PII detection and redaction in native Spark. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from loglake.llm import queries
from loglake.llm.boosting import fit_boosted_trees, sigmoid
from loglake.llm.pii.examples import generate_examples
from loglake.llm.pii.model import fit_platt_scaling
from loglake.llm.pii.redaction import detect_pii, redact_pii
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = list(map(int, re.findall("[0-9]", match[0])))
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            if {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                spans.append((kind, *match.span()))
    return spans


def format_spans(spans) -> str:
    sorted_spans = sorted(
        spans, key=lambda span: (list(REFERENCE_PATTERNS).index(span[0]), span)
    )
    return ",".join("{}:{}:{}".format(*span) for span in sorted_spans)


def redact_texts(spark, texts: list[str]) -> list[str]:
    rows = redact_pii(make_documents_df(spark, enumerate(texts))).collect()
    return [row.text for row in sorted(rows)]


def test_spans_flagged_certain_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"@.._+-() \n0125aé🙂", "255", "256", "007", ".1.2", "a@b.c"]
    fragments += ["4111 1111 ", "11111111"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+1 4111111111111111",
        "1.2.3.4@a.b",
    ]
    actual = detect_pii(make_documents_df(spark, enumerate(texts))).collect()
    for row in actual:
        assert [
            tuple(span[:3]) for span in row.spans if span.certain
        ] == find_reference_spans(row.text)
    assert len({span.kind for row in actual for span in row.spans if span.certain}) == 4


def test_redacts_based_on_format_and_context(spark):
    expected_redactions = {
        "🙂 kim@example.com, 192.0.2.7 or +1 (202) 555-0100.": "🙂 [EMAIL], [IP] or [PHONE].",
        "Pay with 4111 1111 1111 1111 or 3782 822463 10005.": "Pay with [CARD] or [CARD].",
        "Ask kim [at] example [dot] org or renée.k@example.org": "Ask [EMAIL] or [EMAIL]",
        "Try (202) 555-0100 first": "Try [PHONE] first",
        "So +1 (202) 555-0100 4111111111111111 192.0.2.7 then": "So [PHONE] [CARD] [IP] then",
        "So 192.0.2.77 4111111111111111 then": "So [IP] [CARD] then",
        "Her phone: 2025550100": "Her phone: [PHONE]",
        "SSN 219099999 and also 123-45-6789": "SSN [NATIONAL_ID] and also [NATIONAL_ID]",
        "Send it to DE89 3704 0044 0532 0130 00 today": "Send it to [IBAN] today",
        "Kim was born on 12.03.1985.": "Kim was born on [BIRTH_DATE].",
        "They live at 221 Example Street now": "They live at [ADDRESS] now",
        "Seen from 2001:db8::8a2e:7334 twice": "Seen from [IP] twice",
        "+1 202 192.0.2.77@example.com": "[PHONE]",
        "\N{BOM}a@b.c\N{BOM}": "\N{BOM}[EMAIL]\N{BOM}",
    }
    non_pii_texts = [
        "Your order 2025550100 has shipped",
        "The bridge opened on 12.03.1985.",
        "Licensed under version 2.0, build 10.0.19041.1234, at 12:30:45",
        "ISBN 978-3-16-148410-0 sold 1 250 000 copies in 1999-2004 at 19.99 each",
        "The 12 Angry Men met at noon.Then they left",
        "checksum 1beb58b8af68854f0e01b4ad4012345678901234",
    ]
    assert redact_texts(spark, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_accuracy_on_held_out_snippets(spark):
    rows = detect_pii(generate_examples(spark, 1500, seed=1), output="found").collect()
    expected, actual = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("spans", "found")
    )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_handles_long_runs_and_many_spans(spark):
    long_runs = [
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "0" * 200_000,
        "+1" + "(" * 200_000,
        "0:" * 50_000,
    ]
    long_domain = "a@b" + ".c" * 100_000
    many_emails = "é kim@example.com " * 20_000
    actual = redact_texts(spark, [*long_runs, long_domain, many_emails])
    assert [
        a == b for a, b in zip(actual, [*long_runs, "[EMAIL]", "é [EMAIL] " * 20_000])
    ] == [True] * 7


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(spark, tmp_path):
    with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in redacted_df.collect()) == Counter(
        make_edge_case_rows()
    )
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert redact_pii(docs_df.limit(0)).count() == 0


def test_boosted_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).standard_normal((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = fit_boosted_trees(
        features[:2500], labels[:2500], trees=20, depth=3, feature_share=1
    )
    log_odds = model.log_odds(features[2500:])
    assert ((log_odds > 0) == labels[2500:]).mean() > 0.95
    features_df = spark.createDataFrame(pa.table({"x": list(features[2500:])}))
    sql_log_odds = [
        row[0] for row in features_df.select(expr(model.sql("x"))).collect()
    ]
    assert sql_log_odds == pytest.approx(log_odds)


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(true_log_odds)
    coefficients = fit_platt_scaling(4 * true_log_odds + 2, labels)
    assert coefficients == pytest.approx((0.25, -0.5), abs=0.04)


def test_query_counts_and_digests(spark, data_root):
    expected = set()
    for row in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        spans = find_reference_spans(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        # The model should only add valid card numbers that are adjacent to another number.
        matches = re.finditer(r"\b[0-9]{16}\b", row["text"])
        card_spans = {
            ("card", *match.span())
            for match in matches
            if find_reference_spans(match[0])
        }
        expected.add(
            (row["doc_id"], *counts, digest, format_spans({*spans, *card_spans}))
        )
    actual = queries.personal_data(spark, str(data_root / "sf0.01")).collect()
    assert set(map(tuple, actual)) == expected
