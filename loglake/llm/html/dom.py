"""Parse the block structure of HTML pages into flat arrays.

Only block elements and their text blocks become nodes. Malformed markup is repaired much as in a
browser. Parsing is iterative and runs in linear time, so page length and depth are not limited.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

# Keywords in a tag name, class, id or role that hint at an element's purpose, by category.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination"
    " skip tabs toc toolbar topnav",
    "header": "brand hdr head header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts banner promo"
    " promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice"
    " notices notification overlay paywall popup",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses",
    "links": "more popular recommendations recommended related share sharing social tags teaser"
    " trending",
    "form": "form login newsletter search signin signup subscribe subscription",
}
# Tag groups that the model can distinguish.
TAG_KINDS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "p": "p",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
}
# A node's ``marks`` field is a bitmask over these flags.
FLAGS = [*(f"<{kind}>" for kind in TAG_KINDS), *HINT_WORDS, "hidden"]

# Element categories from the HTML standard.
_BLOCK_TAGS = {tag for tags in TAG_KINDS.values() for tag in tags.split()} | set(
    "address center details div hgroup legend search section summary".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROLS = {"button", "input", "select", "textarea"}
_HEADINGS = {f"h{level}" for level in range(1, 7)}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"td", "th", "tr", "caption", "thead", "tbody"}
    ),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HINT_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"(?i)(?<![\w:-])hidden(?![\w-])|display:\s*none|aria-hidden=.?true"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def flag_mask(*names: str) -> int:
    """Return the bitmask for the given flag names."""
    return sum(1 << FLAGS.index(name) for name in names)


@dataclass
class Nodes:
    """DOM nodes for a batch of pages in document order. Node ``n``'s subtree is ``[n, end[n])``.

    A page's root has ``parent`` -1. Text blocks are leaves, and elements have empty ``text``.
    Elements with the same tag and first class have the same ``shape``.
    """

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    shape: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    controls: list[int] = field(default_factory=list)

    def add(self, parent: int, text="", marks=0, shape="", link_chars=0) -> int:
        """Append a node without children and return its index."""
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.text.append(text)
        self.marks.append(marks)
        self.shape.append(shape)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        return len(self.parent) - 1


def parse_pages(pages: Iterable[str | None]) -> Nodes:
    """Parse full HTML pages into nodes. A null page produces only a root node."""
    nodes = Nodes()
    for page in pages:
        _PageParser(nodes).read(page or "")
    return nodes


class _PageParser:
    """Parses a single page and appends it to ``nodes``."""

    def __init__(self, nodes: Nodes):
        self._nodes = nodes
        self._open = [("", nodes.add(-1))]
        self._open_count: dict[str, int] = defaultdict(int)
        self._unread_depth = 0
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def read(self, page: str) -> None:
        pos = int(page.startswith("\ufeff"))
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag := tag.lower(), attributes)
                if tag in _RAW_TEXT_END and not attributes.endswith("/"):
                    pos = _RAW_TEXT_END[tag].search(page, pos).start()
        self._text(page[pos:])
        self._end_block()
        while self._open:
            self._close_innermost()

    def _text(self, raw: str) -> None:
        if not self._unread_depth:
            # Truncate decimal character references, since int() rejects strings of thousands of digits.
            text = (
                html.unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._link_chars += len(text) if self._in_link else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _CONTROLS:
            self._nodes.controls[self._open[-1][1]] += 1
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
            self._push(tag, self._open[-1][1])
        elif tag in _BLOCK_TAGS or self._acts_as_block(tag, attributes):
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            marks, shape = _describe_element(tag, attributes)
            self._push(
                tag, self._nodes.add(self._open[-1][1], marks=marks, shape=shape)
            )

    def _acts_as_block(self, tag: str, attributes: str) -> bool:
        """Treat a custom element as a block unless it is self-closing or follows inline text."""
        return (
            "-" in tag
            and not attributes.endswith("/")
            and not any(map(str.strip, self._pieces))
        )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_count[tag]:
            if tag not in _NON_TEXT_TAGS:
                self._end_block()
                self._in_link = False
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._open_count[tag] += 1
        self._unread_depth += tag in _NON_TEXT_TAGS

    def _close_innermost(self) -> str:
        tag, node = self._open.pop()
        self._open_count[tag] -= 1
        self._unread_depth -= tag in _NON_TEXT_TAGS
        self._nodes.end[node] = len(self._nodes.parent)
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self._nodes.add(self._open[-1][1], text, link_chars=link_chars)
            self._pieces, self._link_chars = [], 0


_TAG_FLAGS = {
    tag: f"<{kind}>" for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_WORD_FLAGS = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[int, str]:
    """Return an element's flag bitmask and shape (its tag and first class)."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _HINT_ATTRIBUTE.findall(attributes)
    }
    words = _WORD.findall(" ".join([tag, *attrs.values()]))
    flags = {
        _TAG_FLAGS.get(tag),
        *(_WORD_FLAGS.get(word.lower()) for word in words),
    } - {None}
    if _HIDDEN_ATTRIBUTE.search(attributes):
        flags.add("hidden")
    return flag_mask(*flags), " ".join([tag, *attrs.get("class", "").split()[:1]])
