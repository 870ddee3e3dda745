"""Format and context features for candidate PII spans, as SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, length, lit, regexp_count, regexp_like

from loglake.llm.pii.candidates import GENERATORS, KINDS
from loglake.llm.pii.expressions import extract_digits, passes_luhn, passes_mod97

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "contact, correo, courriel, e-mail, email, mail, reach, write to",
    "ip": "client, connected from, host, ip, ip address, ipv6, logged in from",
    "card": "amex, card, card number, carte, credit card, kreditkarte, mastercard, tarjeta, visa",
    "phone": "call, cell, fax, mobile, phone, reach, tel, telefon, telephone, teléfono, téléphone",
    "national_id": "national id, social security number, ssn, tax id",
    "iban": "account, bank, compte, cuenta, iban, konto",
    "birth_date": "birthday, born, date of birth, dob, geboren, nacimiento, naissance",
    "address": "address, adresse, deliver to, live at, lives at, resides at, ship to",
}
# Keywords that precede non-PII numbers, and units that follow them.
NON_PII_KEYWORDS = (
    "build, chapter, code, invoice, isbn, item, model, order, page, part, price, published, ref,"
    " release, score, serial, sku, ticket, total, tracking, updated, version, website"
)
UNITS = "bytes, copies, dollars, eur, euros, items, kg, km, people, points, units, usd, views"
STREET_SUFFIXES = (
    "Ave, Avenue, Blvd, Boulevard, Court, Drive, Lane, Place, Rd, Road, St, Street, Way"
)
TOP_LEVEL_DOMAINS = "com, de, edu, es, example, fr, gov, info, io, net, org, uk"


def _keyword_pattern(keywords: str) -> str:
    return rf"(?<!\p{{L}})(?:{keywords.replace(', ', '|')})(?!\p{{L}})"


def _preceding_keyword_pattern(keywords: str) -> str:
    """Build a regex for text ending in a keyword followed by at most two short words."""
    return rf"(?iu){_keyword_pattern(keywords)}(?:\P{{L}}++\p{{L}}{{1,6}}+){{0,2}}[^\p{{L}}0-9]*+\z"


# The most common format for each kind of PII.
_COMMON_FORMAT_PATTERNS = {
    "email": rf"(?i){_keyword_pattern(TOP_LEVEL_DOMAINS)}$",
    "ip": r"(?i)^[23f][0-9a-f]{3}(?=:)(?:(?::[0-9a-f]+){7}$|.*::)",
    "card": r"^(?:3[47](?:\D?\d){13}|[2456](?:\D?\d){15})$",
    "phone": r"^(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\(?0\d(?:\D{0,2}\d){8,10})$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "iban": r"^(?:\w ?){15,34}$",
    "birth_date": r"^(?:19|20)\d\d|(?:19|20)\d\d$",
    "address": _keyword_pattern(STREET_SUFFIXES),
}
_MATCH_PATTERNS = (
    r"^\(?0",
    r"[\[({]",
    "-",
    r"\.",
    " ",
    "/",
    "@",
    "(?i) dot ",
    r"\d{6}",
)
# A match adjacent to more digits is a fragment of a longer value.
_BEFORE_PATTERNS = (
    _preceding_keyword_pattern(NON_PII_KEYWORDS),
    r"[$€£#] ?\z",
    r"\w[.:/-]\z",
    r"\d[ ,]\z",
)
_AFTER_PATTERNS = (
    rf"(?i)^ ?(?:[%€]|{_keyword_pattern(UNITS)})",
    r"^[.:/-]\w",
    r"^[ ,]\d",
)


def extract_span_features(candidate: Column) -> Column:
    """Return the integer feature array for one span from ``find_candidates``."""
    match, before, after = (candidate[field] for field in ("match", "before", "after"))
    context_pattern = array(
        *(lit(_preceding_keyword_pattern(CONTEXT_KEYWORDS[kind])) for kind in KINDS)
    )[candidate["kind"]]
    format_pattern = array(*(lit(_COMMON_FORMAT_PATTERNS[kind]) for kind in KINDS))[
        candidate["kind"]
    ]
    features = [
        candidate["kind"],
        *(candidate["generator"] == i for i in range(len(GENERATORS))),
        length(match),
        length(extract_digits(match)),
        regexp_count(match, lit("[0-9]+")),
        passes_luhn(extract_digits(match)),
        passes_mod97(match),
        regexp_like(match, format_pattern),
        *(match.rlike(pattern) for pattern in _MATCH_PATTERNS),
        regexp_like(before, context_pattern),
        *(before.rlike(pattern) for pattern in _BEFORE_PATTERNS),
        *(after.rlike(pattern) for pattern in _AFTER_PATTERNS),
    ]
    return array(*(feature.cast("int") for feature in features))
