import html
import re

import pytest

from clickodds.llm.html_blocks import Element, Page
from clickodds.llm.page_slots import select_main_blocks
from clickodds.llm.page_templates import check_classes, extract_main_text
from clickodds.llm.queries import page_main_text
from clickodds.session import create_small_df
from clickodds.sources.tables import read_table
from tests.llm.samples import CONFLICTING_COLUMNS, prose
from tests.support import data_dir, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def article(page_id):
    return [
        prose(5, page_id),
        *(prose(25, 100 * page_id + n) for n in range(2 + page_id % 3)),
    ]


def paragraphs(texts, tag="p"):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def links(seed):
    return (
        "<ul>"
        + "".join(f'<li><a href="/">{prose(4, seed + n)}</a>' for n in range(3))
        + "</ul>"
    )


def anonymous_page(page_id):
    """Build a synthetic page with no semantic markup, so extraction needs the site template."""
    title, *body = article(page_id)
    comments = "".join(
        f'<div class="k"><div class="u">{prose(1, n)}</div><p>{prose(40, 9 * page_id + n)}!</div>'
        for n in range(page_id % 5)
    )
    return (
        f'<div class="a"><h1>The Example Times</h1>{links(0)}</div>'
        f'<div class="b">{prose(90, 1)}</div>'
        f'<div class="c"><div class="d" id="p{page_id}"><h1>{title}</h1>{paragraphs(body[:1])}'
        f'<div class="e">{prose(12, 500 + page_id % 2)}</div>{paragraphs(body[1:])}'
        f"<p>Thanks for reading, and do come again.</p>{links(900 + 3 * page_id)}</div>"
        f'<div class="f">{comments}</div><div class="g">{prose(6, 300 + page_id)}</div></div>'
    )


def semantic_page(page_id):
    title, *body = article(page_id)
    return (
        f"<form><header><h1>Site</h1></header><div class='cookie-bar'>{prose(99, page_id)}</div>"
        f"<main class='has-sidebar'><article><header><h1>{title}</h1><p>By Someone</p></header>"
        f"<div>{paragraphs(body)}<aside>{prose(9, page_id)}</aside></div>"
        f"<section id=comments><article><p>{prose(200, 50 + page_id)}</article></section>"
        f"</article></main></form><form><p>{prose(30, 70 + page_id)}</form>"
        f"<footer>{prose(30, page_id)}</footer>"
    )


def columns_page(page_id, tag, heading_tag):
    """Build a page whose containers share one DOM path; only the second holds the article."""
    title, *body = article(page_id)
    sidebar = paragraphs([prose(7, 600 + page_id), prose(7, 700 + page_id)])
    return paragraphs(
        [links(0), paragraphs([title], heading_tag) + paragraphs(body), sidebar], tag
    )


def split_page(page_id):
    """Build a page with its title in the header and its body split by rotating boilerplate."""
    title, first, *rest = article(page_id)
    return (
        f'<header><p>Site</p><h1>{title}</h1></header><div id="w"><div class="t"><p>{first}</div>'
        f'<div class="v"><p>{prose(30, page_id % 2)}</div><div class="t">{paragraphs(rest)}</div>'
    )


def extract_without_template(markup):
    return [block.text for block in select_main_blocks(Page(markup), {}, set())]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>&amp;amp; <b>b</b>c&#x21; &lt;p&gt;\n 1 < 2<br>d<p>e",
            ["&amp; bc! <p> 1 < 2 d", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><!-- <p>x --><p title="a>b">c<style>p{}',
            ["c"],
        ),
        (
            "a<br> <br>b<svg><text>icon</text></svg><span hidden>x<span>y</span></span>",
            ["a", "b"],
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<tr><td>d</table>",
            list("Tabcd"),
        ),
        (
            "<div><h1>T</h1><section><h2>A</h2><p>a</section><section><p>b</section>",
            list("TAab"),
        ),
        (
            "<div id=x><h1>T</h1><div>one</div><div>two</div></div><p>no",
            ["T", "one", "two"],
        ),
        (
            "<div id=x><h1>T</h1><div><p>a<p>b</div><div><h2>C</h2><p>d</div></div>",
            list("TabCd"),
        ),
        (
            "<div class=a1><h1>T</h1><div class=a2>a</div><div class=a3>b</div></div>c",
            list("Tab"),
        ),
        ("<div>a long notice</div><article><h2>T</h2><p>a</article>", list("Ta")),
        (f"<table><tr>{columns_page(1, 'td', 'h2')}</table>", article(1)),
        (columns_page(1, "div", "h1"), article(1)),
        (
            "<nav>menu</nav><article><h1>A title</h1></article><div>elsewhere</div>",
            ["A title"],
        ),
        ('<nav>menu</nav><div class="ad">buy</div><div><a href="/">home</a></div>', []),
        ("<div>" * 20_000 + "deep</b></table>" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(14),
)
def test_extracts_main_text_without_template(markup, expected):
    assert extract_without_template(markup) == expected


@pytest.mark.parametrize(
    ("digits", "character"),
    [
        ("9" * 5000, "\ufffd"),
        ("0" * 5000, "\ufffd"),
        ("0" * 5000 + "233", "é"),
        ("128578", "🙂"),
    ],
    ids=["huge", "zero", "padded", "usual"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    assert extract_without_template(f"<p>a&#{digits};b") == [f"a{character}b"]


def test_nested_headings_avoid_repeated_ancestor_traversal(monkeypatch):
    calls, original_lineage = [], Element.lineage
    monkeypatch.setattr(
        Element,
        "lineage",
        lambda element: calls.append(element) or original_lineage(element),
    )
    assert extract_without_template("<article>" + "<div><h1>t</h1>" * 5000)[0] == "t"
    assert len(calls) < 5


def test_classes_must_be_ordered_and_nested():
    def get_valid_classes(tokens):
        class_by_token = {2: "outer", 4: "outer", 6: "inner", 8: "inner"}
        return {name for name, cycle in check_classes(tokens, class_by_token) if cycle}

    assert get_valid_classes([2, 6, 8, 99, 6, 8, 4]) == {"outer", "inner"}
    assert get_valid_classes([2, 6, 8, 8, 6, 4]) == {"outer"}
    assert get_valid_classes([2, 6, 4, 8]) == {"outer"}


def test_template_extracts_article_when_single_page_extraction_fails(spark, any_size):
    records = [
        (n, f"https://Plain.example.org:80/{n}", anonymous_page(n))
        for n in range(1, 13)
    ]
    records += [
        (n, f"http://plain.example.org/?{n}", semantic_page(n)) for n in range(13, 19)
    ]
    records += [
        (n, f"http://site{n}.example.org", semantic_page(n)) for n in range(19, 21)
    ]
    records += [
        (n, "//bare.example.org", columns_page(n, "div", "h2")) for n in range(21, 27)
    ]
    records += [(n, "split.example.org/a", split_page(n)) for n in range(27, 35)]
    actual = rows(
        extract_main_text(create_small_df(spark, records, PAGE_SCHEMA).repartition(3))
    )
    assert actual == [(n, url, "\n\n".join(article(n))) for n, url, _ in records]
    assert extract_without_template(anonymous_page(1)) != article(1)


def test_preserves_text_of_edge_case_rows_and_duplicate_pages(spark):
    long_article = [prose(20, n) for n in range(5000)]
    records = [
        (1, None, None),
        (2, "", ""),
        (3, "/", "bare text"),
        (4, None, paragraphs(long_article)),
    ]
    records += [(5, "http://copies.example.org", semantic_page(5))] * 6 + [
        (None, "x", "x")
    ]
    pages = create_small_df(spark, records, PAGE_SCHEMA)
    pages = pages.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "text"], pages["url"])
    )
    texts = [text for _, text in rows(extract_main_text(pages), "page_id", "text")]
    assert texts == [
        "",
        "",
        "bare text",
        "\n\n".join(long_article),
        *["\n\n".join(article(5))] * 6,
    ]


def test_extraction_handles_empty_input(spark):
    assert rows(extract_main_text(create_small_df(spark, [], PAGE_SCHEMA))) == []


def test_page_query_returns_all_blocks_of_each_article_element(spark):
    expected = []
    for page_id, markup in rows(
        read_table(spark, data_dir("sf0.01"), "pages"), "page_id", "html"
    ):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert (
        rows(page_main_text(spark, data_dir("sf0.01")), "page_id", "text", "n_chars")
        == expected
    )
