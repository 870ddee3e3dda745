"""Synthetic labelled snippets for training when no annotated text is available.

All values are randomly generated. Half of the snippets contain PII; the rest contain hard
negatives such as order numbers, versions, prices, times and ordinary dates.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from loglake.llm.pii.features import (
    CONTEXT_KEYWORDS,
    TOP_LEVEL_DOMAINS,
    NON_PII_KEYWORDS,
    STREET_SUFFIXES,
    UNITS,
)

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholders: # is any digit, N a digit from 2 to 9, ~ a hex digit. See _fill_template for <name>.
# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "<word> [at] <word> [dot] <domain>",
        "<word>.<word>(at)<word>.<domain>",
        "<word>## at <word> dot <domain>",
        "<word> @ <word>.<domain>",
        "<word>é<word>@<word>.<domain>",
    ],
    "ip": [
        "2001:db8::~~~~",
        "2~~~:~~~~:~~:~::~~~",
        "2~~~:~~~:~~~~:~~~~:~:~~~~:~~~:~~~~",
        "fd~~::~",
    ],
    "card": [
        "37## ###### ####<luhn>",
        "34############<luhn>",
        "4##############<luhn>",
        "5### #### #### ###<luhn>",
        "4###.####.####.###<luhn>",
    ],
    "phone": [
        "+1 (###) N##-####",
        "(N##) N##-####",
        "(N##)N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N## #######",
        "0N#/########",
        "(0N#) #### ####",
    ],
    "national_id": ["1##-N#-N###", "4##-#N-###N"],
    "iban": [
        "DE<mod97> #### #### #### #### ##",
        "GB<mod97>ABCD##############",
        "BE<mod97>############",
    ],
    "address": [
        "N## <Word> <street>",
        "N <Word> <Word> <street>",
        "1### <Word> <street> <Word>",
    ],
}
# Formats that are PII only when the context indicates it.
_AMBIGUOUS_TEMPLATES = {
    "email": ["<word> at <word>.<domain>"],
    "card": ["4### #### #### ####", "5###############", "N###-####-####-####"],
    "phone": ["N#########", "N## ### ####", "N##-####", "N## ## ## ##", "0N#########"],
    "national_id": ["N########", "N## ## ####"],
    "birth_date": [
        "19##-0N-1#",
        "20##-1#-0N",
        "1#.0N.19##",
        "N/2#/20##",
        "0N/1#/##",
        "1# <Word> 19##",
        "<Word> N, 20##",
    ],
}
_NON_PII_TEMPLATES = [
    "19##-20##",
    "N#-N##",
    "N#.##",
    "N###.####",
    "N ### ###",
    "N.###.###.###",
    "1#.#.N####.N###",
    "## ## ## ## ## ##",
    "19## 19## 20## 20##",
    "1#:N#:##",
    "20##-0N-1# 1#:N#:##",
    "~~:~~:~~:~~:~~:~~",
    "add::face",
    "978-#-###-#####-#",
    "978##########",
    "1############",
    "N######",
    "N#################",
    "~~~~~~~~-####-####-####-~~~~~~~~~~~~",
    "+N.##",
    "+N# ###",
    "XK## #### #### ####",
    "AB##CDEF##########",
    "N# <Word> <Word>",
    "19## <Word> <Word> <Word>",
    "<word> at <word>.<word>",
    "<word> at <word> dot <word>",
    "<word> at N.##",
    "<word> @ N#.##",
]


def generate_examples(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate ``count`` rows of ``EXAMPLE_SCHEMA``, passed as a literal to avoid Python tasks."""
    rng = random.Random(seed)
    rows = lit(json.dumps([_generate_example(rng) for _ in range(count)]))
    parsed = from_json(rows, f"array<struct<{EXAMPLE_SCHEMA}>>")
    return spark.sql("SELECT 1").select(inline(parsed))


def _generate_example(rng: random.Random) -> dict:
    is_pii, draw = rng.random() < 0.5, rng.random()
    templates = (
        _UNAMBIGUOUS_TEMPLATES
        if draw < (0.6 if is_pii else 0.08)
        else _AMBIGUOUS_TEMPLATES
    )
    kind = rng.choice(
        list(templates) if is_pii or draw >= 0.08 else ["phone", "national_id"]
    )
    template = rng.choice(templates[kind])
    keywords = ""
    unit = ""
    if is_pii:
        keywords = (
            CONTEXT_KEYWORDS[kind]
            if templates is _AMBIGUOUS_TEMPLATES or rng.random() < 0.5
            else ""
        )
    elif templates is _UNAMBIGUOUS_TEMPLATES:
        keywords = NON_PII_KEYWORDS
    else:
        contexts = [
            ("", ""),
            ("", ""),
            (NON_PII_KEYWORDS, ""),
            ("", _random_word(UNITS, rng)),
        ]
        keywords, unit = rng.choice(contexts)
        if draw > 0.5:
            template = rng.choice(_NON_PII_TEMPLATES)
    connector = rng.choice(["", ":", " is", " no.", " me on"]) if keywords else ""
    prefix = (
        f"{_fill_template('<Word> <word> <word>', rng)} {_random_word(keywords, rng)}{connector}".rstrip()
        + " "
    )
    value = _fill_template(template, rng)
    suffix = f" {unit}" if unit else rng.choice(["", "", ".", ","])
    if is_pii and not keywords:
        # PII often appears in tabular records, directly adjacent to other numbers.
        prefix += _fill_template(rng.choice(["", "", "3##.N "]), rng)
        suffix += _fill_template(rng.choice(["", "", " N#####"]), rng)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {
        "text": f"{prefix}{value}{suffix} {_fill_template('<word>', rng)}",
        "spans": [span] * is_pii,
    }


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "~": lambda: rng.choice(string.hexdigits[:16]),
        "<word>": generate_word,
        "<Word>": lambda: generate_word().title(),
        "<domain>": lambda: _random_word(TOP_LEVEL_DOMAINS, rng),
        "<street>": lambda: _random_word(STREET_SUFFIXES, rng),
    }
    text = re.sub("|".join(generators), lambda match: generators[match[0]](), template)
    if "<luhn>" in text:
        digits = map(int, reversed(re.findall("[0-9]", text)))
        total = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        return text.replace("<luhn>", str(-total % 10))
    if "<mod97>" in text:
        country, account = text.split("<mod97>")
        number = "".join(
            str(int(char, 36)) for char in f"{account}{country}00" if char != " "
        )
        return f"{country}{98 - int(number) % 97:02}{account}"
    return text


def _random_word(words: str, rng: random.Random) -> str:
    return rng.choice(words.split(", "))
