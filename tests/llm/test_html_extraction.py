"""Test main-text extraction on hand-written and held-out pages. All page content is synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglake.llm import queries
from loglake.llm.html.dom import parse_pages
from loglake.llm.html.extraction import (
    choose_nodes,
    default_extractor,
    extract_main_text,
    fit_extractor,
    extract_page_texts,
)
from loglake.llm.html.layouts import generate_example_pages
from tests.llm.samples import table, with_conflicting_columns

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = "After two years of work, the old harbour opened again on Monday. Crowds came to watch."
SECOND_PARAGRAPH = "The new pier is twice as long as the old one, and ferries will call there every hour."
THIRD_PARAGRAPH = "Not everyone is pleased, as the fees for mooring a boat have doubled since the closure."
ASIDE = "This is a long remark that reads like prose, with commas, and yet it is not the article."
LINKS = "<a href=/>Home</a> <a href=/n>News</a> <a href=/s>Sport</a>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"

SAMPLE_PAGES = {
    "semantic": f"""<header><h1>Daily Example</h1><nav>{LINKS}</nav></header><main><article>
        <h1>{TITLE}</h1>{BODY}</article><section id=comments><h3>Comments</h3>
        <article class=comment><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named divs": f"""<div class="cookie-banner"><p>{ASIDE}</p><button>OK</button></div>
        <div id=topMenu>{LINKS}</div><div class="wrap has-sidebar"><div class="post-body">
        <h1>{TITLE}</h1>{BODY}</div><div class=sidebar><p>{ASIDE}</p></div></div>
        <div id=footer>{ASIDE}</div>""",
    "clutter inside": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class=ad-slot>{ASIDE}</div>
        <p>{SECOND_PARAGRAPH}<form><p>{ASIDE}<input></form><p>{THIRD_PARAGRAPH}<div class=share>{LINKS}</div>
        <div class=comments><div class=comment><p>{ASIDE} {ASIDE}</div></div></article>""",
    "more comments than article": f"""<nav>{LINKS}</nav><div id=content><h1>{TITLE}</h1>{BODY}</div>
        <div id=comments>{f"<div class=comment><b>Kim</b><p>{ASIDE * 3}</p></div>" * 12}</div>""",
    "nameless divs": f"""<div class=a1>{LINKS}</div><div class=b2><h1>{TITLE}</h1>{BODY}</div>
        <div class=c3><h3>Also</h3><ul><li>{LINKS}<li>{LINKS}</ul></div><div>© Example</div>""",
    "layout table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>
        {THIRD_PARAGRAPH}<tr><td>{LINKS}</table>""",
    "page in a form": f"""<form id=aspnetForm><div class=nav>{LINKS}</div><div class=story>
        <h1>{TITLE}</h1>{BODY}</div><div class=footer>{ASIDE}</div></form>""",
    "main only": f"<nav>{LINKS}</nav><main><h1>{TITLE}</h1>{BODY}</main><p class=ad>{ASIDE}",
    "paragraphs only": f"<p>{TITLE}</p>{BODY}",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


def extract_text_blocks(page: str) -> list[str]:
    return [text for text in parse_pages([page]).text if text]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p> a\n\t b&nbsp;c <b>d</b>e<p>f<br>g", ["a b c de", "f", "g"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", ["<b> &amp; ééé 1 < 2"]),
        (
            "<title>t</title><script>a='</p>'</script>x<STYLE>p{}</Style>y<!-- <p>z -->",
            ["xy"],
        ),
        ("""<p title="a>b" alt='c>d'>x</p>""", ["x"]),
        ("<div><svg><text>icon</text></svg>x<button>never closed</div>y", ["x", "y"]),
        ("</div></p>x<![if y]><?z?><!-- never closed", ["x"]),
        ("<p>a <my-icon>b</my-icon> c<p", ["a b c"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks_from_edge_case_markup(page, expected):
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize("layout", SAMPLE_PAGES)
def test_hand_written_layouts(layout):
    [text] = extract_page_texts([SAMPLE_PAGES[layout]], default_extractor())
    assert text.split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        THIRD_PARAGRAPH,
    ]


def test_single_block_pages():
    content_pages = [
        "word",
        "<p>word</p>",
        "<div>word</div>",
        "<article>word</article>",
    ]
    boilerplate_pages = [
        "<nav>word</nav>",
        "<footer>word</footer>",
        "<div class=ad>word</div>",
    ]
    assert (
        extract_page_texts(content_pages + boilerplate_pages, default_extractor())
        == ["word"] * 4 + [""] * 3
    )


def test_accuracy_on_held_out_layouts():
    pages, expected_texts = zip(*generate_example_pages(300, seed=99))
    actual, expected = (
        {(i, block) for i, text in enumerate(texts) for block in text.split("\n")}
        for texts in (extract_page_texts(pages, default_extractor()), expected_texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


@pytest.mark.parametrize("seed", range(20))
def test_choose_nodes_returns_highest_scoring_consistent_selection(seed):
    nodes = parse_pages(["<div><p>a</p>b<div></div></div><ul><li>c<li>d</ul>"])
    log_odds = np.random.default_rng(seed).standard_normal(len(nodes.parent))

    def is_consistent(mask: tuple) -> bool:
        selected = set(np.flatnonzero(mask))
        parents = {nodes.parent[node] for node in selected} - {-1}
        return parents == {node for node in selected if not nodes.text[node]}

    consistent_masks = filter(
        is_consistent, product([False, True], repeat=len(log_odds))
    )
    assert tuple(choose_nodes(nodes, log_odds)) == max(
        consistent_masks, key=log_odds.dot
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><article></article>", ""),
        (f"<article><p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH),
        (f"<article><p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH),
        (
            "<div>" * 20_000 + f"<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}",
            f"{TITLE}\n{FIRST_PARAGRAPH}",
        ),
        (
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}<p>{THIRD_PARAGRAPH}",
            "\n".join([FIRST_PARAGRAPH] * 20_000 + [THIRD_PARAGRAPH]),
        ),
        ("<a x='" * 50_000, ""),
    ]
    schema = pa.schema(
        {"html": pa.string(), "expected": pa.string(), "text": pa.int32()}
    )
    pages_df = with_conflicting_columns(table(spark, cases, schema))
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert [row.text == row.expected for row in extracted_df.collect()] == [True] * 8
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extractor_learns_from_custom_labels(spark):
    render_page = f"<article><p>{FIRST_PARAGRAPH}</article><aside>{{}}</aside>".format
    labelled_rows = [(render_page(f"note {n}"), f"note {n}") for n in range(60)]
    schema = pa.schema({"html": pa.string(), "text": pa.string()})
    model = fit_extractor(table(spark, labelled_rows, schema))
    assert extract_page_texts([render_page("note x")], model) == ["note x"]


def test_query_extracts_article_from_every_page(spark, data_root):
    expected = set()
    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page["page_id"], page["url"], text, len(text)))
    actual = queries.html_extraction(spark, str(data_root / "sf0.01")).collect()
    assert set(map(tuple, actual)) == expected
