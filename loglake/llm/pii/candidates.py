"""High-recall generators of candidate PII spans, which may overlap.

Four generators match standard formats, and a match that passes validation is treated as definite
PII. All other matches are only candidates. Patterns use anchors or possessive quantifiers where
needed, so they run in linear time and constant stack space on very long runs of letters or digits.
"""

from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from loglake.functions.evaluation import let_bind
from loglake.llm.pii.expressions import extract_digits, passes_luhn, prefix_scan

STANDARD_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STANDARD_KINDS, "national_id", "iban", "birth_date", "address")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 16


class CandidatePattern(NamedTuple):
    """A regex for one kind of PII, run only on text that passes the prefilter named by ``sign``."""

    kind: str
    sign: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: length(extract_digits(match)).between(min_digits, max_digits)


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"
_STARTS = r"(?<![\p{L}0-9_])"
_ENDS = r"(?![\p{L}0-9_])"
_NAME = r"\p{Lu}[\p{L}'-]{1,24}+"

GENERATORS = (
    CandidatePattern(
        "email",
        "at sign",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidatePattern(
        "email",
        "at sign",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++){1,8}+",
    ),
    CandidatePattern(
        "email",
        "spelled at",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}{{1,64}}+"
        rf"{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
    ),
    CandidatePattern(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}(?![0-9])){{3}}+$"),
    ),
    CandidatePattern(
        "card",
        "digit",
        "[0-9](?:[ -]?+[0-9])++",
        lambda match: _has_digits(16, 19)(match) & passes_luhn(extract_digits(match)),
    ),
    CandidatePattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(8, 15)),
    CandidatePattern(
        "card",
        "digit",
        rf"(?=[0-9]){_STARTS}(?:[0-9]{{13,19}}+"
        rf"|[0-9]{{4}}(?:(?:[ .-][0-9]{{4}}){{3}}|[ .-][0-9]{{6}}[ .-][0-9]{{4,5}})){_ENDS}",
    ),
    CandidatePattern(
        "phone",
        "digit",
        rf"(?=[0-9(]){_STARTS}(?:(?:\([0-9]{{2,5}}\) ?|[0-9]{{1,5}}[ ./-])[0-9]{{2,8}}"
        rf"(?:[ .-][0-9]{{2,5}}){{0,4}}|[0-9]{{7,13}}){_ENDS}",
    ),
    # Unlike the other two phone patterns, this stops after one number even if another follows.
    CandidatePattern(
        "phone",
        "digit",
        rf"(?:\+[0-9]{{1,3}} ?)?\([0-9]{{3}}\) ?[0-9]{{3}}[ .-][0-9]{{4}}{_ENDS}",
    ),
    CandidatePattern(
        "national_id",
        "digit",
        rf"(?=[0-9]){_STARTS}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_ENDS}",
    ),
    CandidatePattern(
        "iban",
        "digit",
        rf"(?=[A-Z]){_STARTS}[A-Z]{{2}}[0-9]{{2}}"
        rf"(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_ENDS}",
    ),
    CandidatePattern(
        "birth_date",
        "digit",
        rf"(?=[0-9A-Z]){_STARTS}(?:[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{1,4}}"
        rf"|[0-9]{{1,2}}\.? \p{{L}}{{3,10}}+ [0-9]{{4}}"
        rf"|[A-Z][a-z]{{2,8}}+ [0-9]{{1,2}}, [0-9]{{4}}){_ENDS}",
    ),
    CandidatePattern(
        "address", "digit", rf"(?=[0-9]){_STARTS}[0-9]{{1,5}}(?: {_NAME}){{2,4}}{_ENDS}"
    ),
    CandidatePattern(
        "ip",
        "colon",
        r"(?<![\p{L}0-9_:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\p{L}0-9_:])",
    ),
)

# Cheap checks that skip a pattern on text it cannot match.
_PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "at sign": lambda text: text.contains("@"),
    "spelled at": lambda text: text.rlike(r"[@\])}]|\.[\w-]| (?:dot|DOT) "),
    "digit": lambda text: text.rlike("[0-9]"),
    "colon": lambda text: text.contains(":"),
}


def find_candidates(text: Column) -> Column:
    """Find each generator's leftmost non-overlapping matches in ``text``, which must not be null.

    Returns an array of structs: ``generator`` and ``kind`` indices, ``start`` and ``end`` offsets
    in code points, the ``match``, a ``certain`` flag, and the context ``before`` and ``after`` it.
    """
    searches = []
    for prefilter, group in groupby(enumerate(GENERATORS), lambda item: item[1].sign):
        matches = [
            _extract_matches(text, index, generator) for index, generator in group
        ]
        searches.append(
            when(_PREFILTERS[prefilter](text), array(*matches)).otherwise(array())
        )
    matched_searches = F.filter(concat(*searches), lambda search: search.isNotNull())
    return flatten(transform(matched_searches, _compute_match_offsets))


def _extract_matches(
    text: Column, generator_index: int, generator: CandidatePattern
) -> Column:
    """Return one generator's matches and the gaps around them, or null if nothing matches."""

    def build_result(matches: Column) -> Column:
        result = struct(
            lit(generator_index).alias("generator"),
            lit(KINDS.index(generator.kind)).alias("kind"),
            matches.alias("matches"),
            transform(matches, generator.check or (lambda _: lit(False))).alias(
                "certain"
            ),
            split(text, generator.pattern).alias("gaps"),
        )
        return when(size(matches) > 0, result)

    return let_bind(regexp_extract_all(text, lit(generator.pattern), 0), build_result)


def _compute_match_offsets(search: Column) -> Column:
    """Compute offsets from cumulative match and gap lengths, since Spark does not expose them."""
    matches, gaps = search["matches"], search["gaps"]
    strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))

    def build_candidate(end: Column, i: Column) -> Column:
        return struct(
            search["generator"].alias("generator"),
            search["kind"].alias("kind"),
            (end - length(matches[i])).alias("start"),
            end.alias("end"),
            matches[i].alias("match"),
            search["certain"][i].alias("certain"),
            right(gaps[i], lit(_CONTEXT_BEFORE)).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_AFTER)).alias("after"),
        )

    return transform(prefix_scan(strides, lambda acc, x: acc + x), build_candidate)
