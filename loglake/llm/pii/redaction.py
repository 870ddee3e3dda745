"""PII span detection and redaction.

Each row is processed independently with built-in expressions, with no Python task, join or shuffle.
Ids may therefore be null or duplicated, empty input gives empty output, and all rows and columns
are preserved. Texts are scanned in full, in time roughly linear in their length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    greatest,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from loglake.functions.evaluation import let_bind, evaluate_once
from loglake.llm.documents import temp_column_name, text_or_empty
from loglake.llm.pii.candidates import KINDS, find_candidates
from loglake.llm.pii.expressions import prefix_scan
from loglake.llm.pii.features import extract_span_features
from loglake.llm.pii.model import SpanModel, default_span_model

# Java strips one leading byte-order mark on decode, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, output: str = "spans"
) -> DataFrame:
    """Add or replace the column ``output`` with an array of the PII spans found in ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``. Spans in a standard format are marked ``certain`` and always kept, even if they
    overlap. Other candidates are kept if they meet their kind's threshold and are not nested in
    another span. Spans are sorted by kind in ``KINDS`` order, then by start. Null and empty texts
    have no spans.
    """
    model = model or default_span_model(docs.sparkSession)

    def add_features(candidate: Column) -> Column:
        return struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            ),
            when(~candidate["certain"], extract_span_features(candidate)).alias(
                "features"
            ),
        )

    candidates_col = temp_column_name()
    probabilities = expr(
        f"transform({candidates_col}, c -> if(c.certain, 1D, {model.probability_sql('c.features')}))"
    )
    scored = zip_with(
        candidates_col, probabilities, lambda span, p: span.withField("probability", p)
    )
    selected = F.filter(
        scored, lambda span: span["probability"] >= model.threshold(span["kind"])
    )
    return (
        docs.withColumn(
            candidates_col,
            evaluate_once(transform(find_candidates(text_or_empty()), add_features)),
        )
        .withColumn(
            output, evaluate_once(_sort_spans_by_kind(_drop_nested_spans(selected)))
        )
        .drop(candidates_col)
    )


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace the spans that ``detect_pii`` finds in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. Null text stays null.
    """
    spans_col = temp_column_name()
    redacted = coalesce(
        when(size(spans_col) > 0, _redact(text_or_empty(), col(spans_col))), "text"
    )
    return (
        detect_pii(docs, model, spans_col).withColumn("text", redacted).drop(spans_col)
    )


def _sort_spans_with_max_end(spans: Column) -> Column:
    """Sort spans and pair each ``span`` with ``reached``, the maximum end of all preceding spans.

    Spans are sorted by start, longest first. A trailing sentinel holds a null span and the overall
    maximum end.
    """

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    def with_max_end(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)
        return zip_with(
            sorted_spans,
            max_ends,
            lambda span, end: struct(span.alias("span"), end.alias("reached")),
        )

    return let_bind(sort_array(transform(spans, with_sort_key))["span"], with_max_end)


def _drop_nested_spans(spans: Column) -> Column:
    def should_keep(entry: Column) -> Column:
        return entry["span"]["certain"] | (entry["span"]["end"] > entry["reached"])

    return F.filter(_sort_spans_with_max_end(spans), should_keep)["span"]


def _sort_spans_by_kind(spans: Column) -> Column:
    def with_kind_name(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "end", "probability", "certain")
        )
        return struct(lit(list(KINDS))[span["kind"]].alias("kind"), *fields)

    return transform(sort_array(spans), with_kind_name)


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Uses UTF-32 because each UTF-8 slice would scan from the start."""

    def replace_spans(utf32_bytes: Column) -> Column:
        def build_segment(entry: Column) -> Column:
            span, prev_end = entry["span"], entry["reached"]
            start = coalesce(span["start"], shiftright(length(utf32_bytes), 2))
            gap_bytes = substring(utf32_bytes, 4 * prev_end + 1, 4 * (start - prev_end))
            gap_text = decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(start >= prev_end, concat_ws("", gap_text, tag))

        return array_join(transform(_sort_spans_with_max_end(spans), build_segment), "")

    return let_bind(encode(text, "UTF-32"), replace_spans)
