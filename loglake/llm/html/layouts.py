"""Synthetic HTML pages with known main text, for training an extractor without labelled data.

The pages vary as real sites do: which components they have, where those are placed, and whether the
markup identifies them by tag, by class or not at all. Main content and boilerplate share one random
vocabulary, so a model can learn only structural features and generalises to any language.
"""

import random
from collections.abc import Iterator
from itertools import product

from loglake.llm.html.dom import HINT_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "links": "aside",
    "form": "form",
}
_NEUTRAL_NAMES = (
    "block box col container grid inner item layout page panel row wrap".split()
)
_SYLLABLES = "a an de el in ko li ma ne or pu ra si tu".split()
_WORDS = [
    "".join(parts)
    for parts in product(_SYLLABLES, ["", *_SYLLABLES], ["", *_SYLLABLES])
]


def generate_example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of ``count`` synthetic pages."""
    rng = random.Random(seed)
    for _ in range(count):
        generator = _PageGenerator(rng)
        yield generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    """Generates one page and records its main text blocks as the ground truth."""

    def __init__(self, rng: random.Random):
        self.main_blocks: list[str] = []
        self._rng = rng
        self._semantic = rng.choice([0, 0, 0.6, 1, 1])
        self._named = rng.choice([0, 0.8, 1, 1, 1])
        self._busy = rng.choice([0.15, 0.4, 0.7])
        self._paragraph_words = rng.choice([6, 25, 50, 50, 90, 200])

    def page(self) -> str:
        body = self._fragment() if self._chance(0.3) else self._site()
        return f"<html><head><title>{self._words(5)}</title></head><body>{body}</body></html>"

    def _fragment(self) -> str:
        """Generate a body with one or two components. The article may be very short or missing."""
        if self._chance(0.3):
            return self._article(wrapped=False)
        self._named, self._busy = 1, 0
        parts = [
            self._pick(
                self._menu, self._header, self._footer, self._advert, self._notice
            )()
        ]
        if self._chance(0.3):
            parts = [
                self._part(self._pick(*_SEMANTIC_TAGS, "comments"), self._words(2))
            ]
        if self._chance(0.6):
            tag = self._pick("p", "p", "br")
            num_words = self._pick(1, 3, 20)
            blocks = "".join(
                self._kept(tag, self._words(num_words)) for _ in range(self._pick(1, 2))
            )
            if self._chance(0.6):
                parts, self._named = [], self._pick(0, 1)
            parts.append(self._wrapper(blocks, "article"))
        return "".join(self._rng.sample(parts, len(parts)))

    def _site(self) -> str:
        article = self._wrapper("", "article")
        if self._chance(0.95) or not self._named:
            article = self._article(wrapped=self._chance(0.88))
        column = self._some(self._menu, self._advert) + article
        column += self._some(
            self._links, self._advert, self._comments, self._comments, self._form
        )
        if self._chance(0.6):
            column = self._wrapper(column, "main")
        middle = (
            self._some(self._sidebar)
            + column
            + self._some(self._sidebar, self._comments)
        )
        if self._chance(0.1):
            middle = f"<table><tr><td>{self._menu()}<td>{column}<td>{self._sidebar()}</table>"
        elif self._chance(0.5):
            middle = self._wrapper(middle)
        top = self._some(self._notice, self._header, self._advert)
        top += self._menu() * self._chance(0.7)
        body = (
            top
            + middle
            + self._footer() * self._chance(0.85)
            + self._some(self._notice)
        )
        if self._chance(0.08):
            body = column
        while self._chance(0.3):
            body = self._wrapper(body)
        if self._chance(0.04):
            body = f'<form id="form1"><input type="hidden">{body}</form>'
        return body

    def _article(self, wrapped: bool) -> str:
        headline = ""
        if self._chance(0.8):
            headline = self._kept(self._pick("h1", "h1", "h1", "h2"), self._words(7))
            if self._chance(0.2):
                headline += self._kept("p", self._words(6)) if self._chance(0.5) else ""
                headline = self._part("header", headline)
        body = self._article_blocks(self._pick(1, 1, 2, 3, 5, 8, 12, 25))
        while self._chance(0.12):
            section = self._kept("h2", self._words(4)) + self._article_blocks(
                self._pick(1, 2, 4)
            )
            body += f"<section>{section}</section>"
        if self._chance(0.35):
            body = self._wrapper(body)
        if self._chance(0.3):
            body += self._inset(self._links, self._comments, self._footer, self._form)
        if not wrapped:
            return headline + body
        tag = self._pick("article", "article", "article", "main")
        if self._chance(0.12):
            return headline + self._wrapper(body, tag)
        return self._wrapper(headline + body, tag)

    def _article_blocks(self, count: int) -> str:
        tag = self._pick(*["p"] * 8, "div", "br")
        blocks = []
        for i in range(count):
            if i and self._chance(0.25 * self._busy):
                blocks.append(
                    self._inset(self._advert, self._links, self._form, self._notice)
                )
            if i and self._chance(0.25):
                blocks.append(self._special_block())
            text = self._sentences(self._paragraph_words if self._chance(0.85) else 3)
            blocks.append(self._kept(tag, text))
        return "".join(blocks)

    def _special_block(self) -> str:
        def make_blocks(tag: str, num_words: int, count: int) -> str:
            return "".join(
                self._kept(tag, self._words(num_words)) for _ in range(count)
            )

        match self._pick("h2", "h3", "list", "list", "quote", "pre", "figure", "table"):
            case "list":
                return f"<ul>{make_blocks('li', self._pick(2, 6, 25), self._pick(1, 3, 6))}</ul>"
            case "quote":
                return f"<blockquote>{make_blocks(self._pick('p', 'br'), 25, 1)}</blockquote>"
            case "figure":
                return f"<figure><img src=x>{make_blocks('figcaption', 8, 1)}</figure>"
            case "table":
                rows = (
                    f"<tr>{make_blocks('td', 2, 3)}</tr>"
                    for _ in range(self._pick(1, 2, 4))
                )
                return f"<table>{''.join(rows)}</table>"
            case tag:
                return make_blocks(tag, 20 if tag == "pre" else 4, 1)

    def _kept(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if self._chance(0.25):
            start = self._rng.randrange(len(words))
            link_span = slice(start, start + self._pick(1, 2, 5))
            words[link_span] = [f'<a href="/x">{" ".join(words[link_span])}</a>']
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _inset(self, *builders) -> str:
        """Generate in-article boilerplate, always with a markup hint so it is distinguishable."""
        saved_named, self._named = self._named, 1
        boilerplate = self._pick(*builders, self._sidebar, self._hidden)()
        self._named = saved_named
        return boilerplate

    def _menu(self) -> str:
        return self._part("menu", self._link_list(1))

    def _header(self) -> str:
        tag = self._pick("div", "div", "p", "h1")
        site_name = self._pick(self._link, self._words)(2)
        tagline = f"<p>{self._words(7)}</p>" * self._chance(0.4)
        return self._part(
            "header", f"<{tag}>{site_name}</{tag}>{tagline}{self._some(self._menu)}"
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._link_list(2) * self._chance(0.4) + self._remarks()
        )

    def _sidebar(self) -> str:
        widgets = self._some(self._links, self._advert, self._form, self._menu)
        about = (
            self._title() + self._remarks() if self._chance(0.6) or not widgets else ""
        )
        return self._part("sidebar", about + widgets)

    def _advert(self) -> str:
        return self._part("advert", self._remarks() + self._link(3) * self._chance(0.4))

    def _notice(self) -> str:
        return self._part(
            "notice", self._remarks() + "<button>OK</button>" * self._chance(0.5)
        )

    def _hidden(self) -> str:
        return f'<div style="display:none">{self._remarks()}</div>'

    def _links(self) -> str:
        if self._chance(0.7):
            return self._part(
                "links", self._title() + self._link_list(self._pick(1, 6))
            )
        tag = "article" if self._chance(self._semantic / 2) else "div"
        teasers = (
            f"<{tag}><h3>{self._link(6)}</h3><p>{self._sentences(18)}</p></{tag}>"
            for _ in range(self._pick(2, 3, 4))
        )
        return self._part("links", self._title() + "".join(teasers))

    def _form(self) -> str:
        fields = f"<label>{self._words(2)}</label><input name=x><button>Go</button>"
        return self._part("form", self._remarks() * self._chance(0.6) + fields)

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article" if self._semantic else "div")
        item_attrs = self._naming("comments") if self._chance(0.7) else ""
        body_attrs = self._naming("content") if self._chance(0.3) else ""
        has_author = self._chance(0.8) or not self._named
        num_words = self._pick(10, 30, 80)
        comments = "".join(
            f"<{tag}{item_attrs}>{f'<div>{self._pick(self._link, self._words)(2)}</div>' * has_author}"
            f"<p{body_attrs}>{self._sentences(num_words)}</p></{tag}>"
            for _ in range(self._pick(1, 2, 3, 5, 9))
        )
        comment_list = f"<ol>{comments}</ol>" if tag == "li" else comments
        return self._part(
            "comments", self._title() + comment_list + self._some(self._form)
        )

    def _part(self, hint: str, inner_html: str) -> str:
        if hint in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = _SEMANTIC_TAGS[hint]
            attrs = self._naming(hint) * self._chance(0.4)
        else:
            tag = self._pick("div", "div", "div", "section")
            attrs = self._naming(hint)
            if "<" not in inner_html and attrs and self._chance(0.3):
                tag = "p"
        return f"<{tag}{attrs}>{inner_html}</{tag}>"

    def _wrapper(self, inner_html: str, semantic_tag: str = "div") -> str:
        """Wrap main content in an element whose class may refer to adjacent boilerplate."""
        tag = semantic_tag if self._chance(self._semantic) else "div"
        attrs = self._naming("content") * self._chance(0.7 if tag == "div" else 0.3)
        if (
            self._named
            and self._chance(0.05)
            and ("<h1" in inner_html or "<article" in inner_html)
        ):
            attrs = (
                f' class="page has-{self._pick("sidebar", "comments", "ads", "nav")}"'
            )
        return f"<{tag}{attrs}>{inner_html}</{tag}>"

    def _naming(self, hint: str) -> str:
        if not self._chance(self._named):
            return self._pick("", f' class="c{self._rng.randrange(999)}"')
        words = [self._pick(*HINT_WORDS[hint].split())]
        if self._chance(0.4):
            words.append(self._pick(*_NEUTRAL_NAMES, *HINT_WORDS["content"].split()))
        return f' {self._pick("class", "class", "id")}="{"-".join(words)}"'

    def _remarks(self) -> str:
        num_words = self._pick(3, 8, 15, 40)
        if self._chance(0.5):
            return self._sentences(num_words)
        return "".join(
            f"<p>{self._sentences(num_words)}</p>"
            for _ in range(self._pick(1, 1, 2, 3))
        )

    def _link_list(self, num_words: int) -> str:
        links = [self._link(num_words) for _ in range(self._rng.randint(2, 7))]
        if self._chance(0.7):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._pick(" ", " | ", "<br>").join(links)

    def _title(self) -> str:
        return f"<h3>{self._words(2)}</h3>" * self._chance(0.6)

    def _link(self, num_words: int) -> str:
        return f'<a href="/x">{self._words(num_words)}</a>'

    def _sentences(self, median_words: int) -> str:
        marks = self._pick([""], *[[*[""] * 10, ",", "."]] * 4)
        return " ".join(
            word + self._rng.choice(marks) for word in self._words(median_words).split()
        )

    def _words(self, median_words: int) -> str:
        count = max(1, round(median_words * self._rng.lognormvariate(0, 0.6)))
        return " ".join(self._rng.choices(_WORDS, k=count))

    def _some(self, *builders) -> str:
        selected = dict.fromkeys(
            builder for builder in builders if self._chance(self._busy)
        )
        return "".join(builder() for builder in selected)

    def _pick(self, *options):
        return self._rng.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
