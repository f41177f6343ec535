"""Tests for main-text extraction, using synthetic HTML pages with known article text."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadpace.llm.html_text import (
    extract_main_text,
    extract_article_text,
    page_main_texts,
)
from tests.llm.samples import (
    PAGE_SCHEMA,
    create_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

FIRST, SECOND, THIRD, NOISE = (
    f"{generate_text(seed, 25)}, {generate_text(seed + 9, 20)}." for seed in range(4)
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
MENU_HTML = "<ul>" + "<li><a href='/'>A section of the site</a></li>" * 8 + "</ul>"
COMMENTS_HTML = f"<div><b>Someone</b><p>{NOISE}</p></div>" * 12
MARKUP_FRAGMENTS = "<p> </p> <li> <td> <tr> <div> </div> <a/href> </a> <h1> <svg> <![ <!-- < & x. <body>".split()
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{BODY_HTML}</article><aside>{NOISE}</aside></main>",
    "classes": f"<div class=cookie-notice>{NOISE}</div><div id=story>{BODY_HTML}</div><div id=sideBar><p>{NOISE}</div>",
    "no hints": f"<div>{MENU_HTML}</div><div>Buy now, or not.</div><div>{BODY_HTML}</div><div><p>All rights reserved.</p></div>",
    "opaque classes": f"<div class=w><div class=c1>{BODY_HTML}</div><div class=c2><p>{NOISE}</p>{MENU_HTML}</div></div>",
    "marked comments": f"<article>{BODY_HTML}<section class=comments>{COMMENTS_HTML}</section></article>",
    "unmarked comments": f"<div class=w><div class=a>{BODY_HTML}</div><div class=b>{COMMENTS_HTML}</div></div>",
    "inserts": f"<article>{BODY_HTML}<div class=x7>Buy now</div>{MENU_HTML}<form><p>{NOISE}</form><p hidden>{NOISE}</article>",
    "wrappers": f"<form><div class='has-sidebar'><div class=text>{BODY_HTML}</div><nav>{MENU_HTML}</nav></div></form>",
    "table": f"<table><tr><td>{MENU_HTML}<td class=middle>{BODY_HTML}<tr><td>Imprint</table>",
    "headline apart": f"<div><h1>Title</h1></div><div class=t><p>{FIRST}<p>Short.<p>{SECOND}</div><div>{MENU_HTML}</div>",
    "article header": f"<article><header><h1>Title</h1><p>By us</header><p>{FIRST}<p>Short.<p>{SECOND}</article>",
    "line breaks": f"<div class=m>{MENU_HTML}</div><div class=t><h1>Title</h1>{FIRST}<br><br>Short.<br>{SECOND}</div>",
    "twin columns": f"<div><div><p>{NOISE}</div><div>{BODY_HTML}</div><div><p>{NOISE}<p>{THIRD}<p>{NOISE}</div></div>",
    "boxes inside": f"<article>{BODY_HTML}<div class=q><p>Buy now.</div><div class=z><h3>Views</h3>{COMMENTS_HTML}</article>",
    "site title": f"<div class=a><h1>Site</h1></div><div class=b>{BODY_HTML.replace('h1', 'h2')}</div>",
    "divs for paragraphs": f"<div class=w>{MENU_HTML}<div class=t>{BODY_HTML.replace('p>', 'div>')}</div></div>",
    "sections": f"<div><h1>Title</h1><section><p>{FIRST}<p>Short.</section><section><p>{SECOND}</section></div>",
    "lead box": f"<h1>Title</h1><div class=lead><p>{FIRST}</div><div class=text><p>Short.<p>{SECOND}</div>{MENU_HTML}",
    "weak box first": f"<div><h1>Title</h1><div class=a><p>{FIRST}<p>Short.</div><div class=b><p>{SECOND}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>write('</p><p>text, text.')</script></head>"
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


def test_merges_content_blocks_across_wrappers_and_boilerplate():
    page = f"<h1>Title</h1><div class=a><div><p>{FIRST}</div></div><aside><p>{NOISE}</aside><div class=x>Buy now</div>"
    page += f"<div class=b><div><h2>Part</h2><p>{SECOND}<p>{THIRD}</div></div><div class=y>Imprint</div>"
    assert extract_article_text(page) == f"Title\n{FIRST}\nPart\n{SECOND}\n{THIRD}"


def test_preserves_and_normalizes_article_content():
    content = f"<h2>Part</h2><p> A&amp;B &#233;\n<i>t</i>&eacute;, <a href='>'>link</a> {FIRST}<ul><li>one<li>two</ul>"
    content += f"<table><tr><td>1<td>2</table><blockquote><p>{THIRD}</blockquote><!-- <p>gone --><p>&lt;b&gt;"
    expected = f"Part\nA&B é té, link {FIRST}\none\ntwo\n1\n2\n{THIRD}\n<b>"
    assert extract_article_text(f"<article>{content}</article>") == expected


def test_matches_reference_on_sample_pages(spark, medium_dir):
    def parse_article(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = table(medium_dir, "pages")
    expected = [
        (n, url, text, len(text))
        for n, url, text in zip(
            pages.page_id, pages.url, map(parse_article, pages.html)
        )
    ]
    assert sorted(page_main_texts(spark, medium_dir).collect()) == sorted(expected)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_text_without_blank_lines(fragments):
    assert "\n\n" not in extract_article_text("".join(fragments))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join([FIRST] * 5_000)
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav><footer>{NOISE}</footer>", ""),
        (4, "u", "plain 𝒸ode", "plain 𝒸ode"),
        (4, "u", "plain 𝒸ode", "plain 𝒸ode"),
        (None, "u", "<div><b>" * 20_000 + "deep", "deep"),
        (
            5,
            "u",
            f"&#{'9' * 5_000}; cut" + "<a " * 50_000,
            "\N{REPLACEMENT CHARACTER} cut",
        ),
        (6, "u", f"<p>{FIRST}" * 5_000, long_text),
    ]
    pages = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sort_rows(extract_main_text(pages).collect()) == sort_rows(expected)
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).isEmpty()
